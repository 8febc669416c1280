"""Convert a partition's texts to flat arrays of 64-bit word and n-gram hashes, in size-bounded batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkwright.kernels.arrays import spans, start_offsets

WHITESPACE = b"\x09\x0a\x0b\x0c\x0d\x20"

# Small enough that a batch's intermediate arrays fit in the CPU cache.
BATCH_BYTES = 500_000

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the row where the cumulative ``text`` size reaches ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        # Add a fixed per-row overhead so that empty texts also count towards the batch size.
        cum_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 16, dtype=np.int64
        )
        start, consumed_bytes = 0, 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(
                        cum_bytes, consumed_bytes + target_bytes - buffered_bytes
                    )
                )
                + 1,
                len(batch),
            )
            buffer.append(batch[start:stop])
            buffered_bytes += cum_bytes[stop - 1] - consumed_bytes
            start, consumed_bytes = stop, cum_bytes[stop - 1]
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def extend(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the next word."""
    return mix64(prefix_hashes * _GOLDEN_GAMMA + word_hashes)


def hash_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and the word count per text. Null texts have no words."""
    encoded = to_utf8_bytes(texts)
    translation_table = bytes(
        0x20 if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    joined = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(joined, np.uint8) != 0x20
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    return _hash_slices(joined, starts, lengths), np.diff(
        np.searchsorted(starts, text_ends), prepend=0
    )


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each slice in 8-byte chunks. ``data`` must have 8 bytes of padding after the last slice."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_chunks(positions: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (8 * np.maximum(8 - num_bytes, 0)).astype(
            np.uint64
        )

    hashes = mix64(read_chunks(starts, lengths))
    long_slices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, tail_counts)
    offsets = 8 * spans(np.ones_like(tail_counts), tail_counts)
    tail_chunks = read_chunks(starts[slice_ids] + offsets, lengths[slice_ids] - offsets)
    np.add.at(hashes, slice_ids, extend(offsets.astype(np.uint64), tail_chunks))
    return extend(lengths.astype(np.uint64), hashes)


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``n``-word shingles and the shingle count per text.

    A text with fewer than ``n`` words produces a single shingle, or none if it has no words.
    """
    word_hashes, counts = hash_words(texts)
    text_starts = start_offsets(counts + n - 1)
    padded = np.zeros(len(word_hashes) + len(counts) * (n - 1), np.uint64)
    padded[spans(text_starts, counts)] = word_hashes
    shingle_hashes = padded
    for offset in range(1, n):
        shingle_hashes = shingle_hashes[:-1] * _GOLDEN_GAMMA + padded[offset:]
    counts = np.maximum(counts - n + 1, counts > 0)
    return mix64(shingle_hashes[spans(text_starts, counts)]), counts
