"""Serialize and compress posting lists for transfer, and unpack them for one chunk of owners at a time.

A serialized list concatenates its id lengths, ids and frequent terms. Given a *vocabulary*, the terms and their
newline separators are dictionary-encoded as two-byte codes, and only out-of-vocabulary (OOV) terms are stored as text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkwright.kernels.arrays import slice_by_weight, start_offsets
from linkwright.kernels.ranking import WORDY_TAG

# The id count, the uncompressed size in bytes, and the payload, compressed only if that makes it smaller.
PACKED_SCHEMA = "size int, bytes int, packed binary"

# Bytes of posting lists that a task unpacks at a time. Ranking them uses about ten times as much memory.
BYTES_PER_SLICE = 16 << 20

# Bytes of frequent terms packed at a time. Encoding them uses about ten times as much memory.
BYTES_PER_PACKING = 1 << 20

MIN_COMPRESSION_BYTES = 128

# Approximate ratio of a list's decoded size to its dictionary-encoded size.
DECODE_EXPANSION_FACTOR = 2

# Codes are two bytes, with three values reserved for an OOV term, a newline and an empty line.
MAX_VOCABULARY = (1 << 16) - 3

_LENGTH = np.dtype("<i4")


def _build_codebook(vocabulary: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([" ", "\n", ""]), vocabulary.cast(pa.string())])


def _encode(frequent: pa.Array, vocabulary: pa.Array) -> list[bytes]:
    """Encode each list's frequent terms as a code count, the codes' low bytes, their high bytes, and the OOV terms."""
    tokens = pc.split_pattern(
        pc.replace_substring(frequent.cast(pa.string()), "\n", " \n "), " "
    )
    codes = (
        pc.index_in(tokens.flatten(), _build_codebook(vocabulary))
        .fill_null(0)
        .to_numpy()
    )
    low = codes.astype(np.uint8).tobytes()
    high = (codes >> 8).astype(np.uint8).tobytes()
    offsets = np.append(0, tokens.value_lengths().to_numpy().cumsum())
    oov_idx = np.flatnonzero(codes == 0)
    oov_terms = pc.binary_join(
        pa.ListArray.from_arrays(
            oov_idx.searchsorted(offsets), tokens.flatten().take(oov_idx)
        ),
        " ",
    )
    return [
        (end - start).to_bytes(4, "little") + low[start:end] + high[start:end] + text
        for (start, end), text in zip(
            pairwise(offsets.tolist()), oov_terms.cast(pa.binary()).to_pylist()
        )
    ]


def _decode(encoded: list[bytes], vocabulary: pa.Array) -> pa.Array:
    parts = [(raw[4:], int.from_bytes(raw[:4], "little")) for raw in encoded]
    low = np.frombuffer(b"".join(raw[:count] for raw, count in parts), np.uint8)
    high = np.frombuffer(
        b"".join(raw[count : 2 * count] for raw, count in parts), np.uint8
    )
    oov_terms = (
        b" ".join(raw[2 * count :] for raw, count in parts if len(raw) > 2 * count)
        .decode()
        .split(" ")
    )
    codes = high.astype(np.int32) << 8 | low
    codebook = _build_codebook(vocabulary)
    oov_idx = np.flatnonzero(codes == 0)
    codes[oov_idx] = len(codebook) + np.arange(len(oov_idx))
    tokens = pa.concat_arrays([codebook, pa.array(oov_terms)]).take(codes)
    token_lists = pa.ListArray.from_arrays(
        np.cumsum([0, *(count for _, count in parts)]), tokens
    )
    return pc.replace_substring(pc.binary_join(token_lists, " "), " \n ", "\n")


def pack(
    ids: pa.Array, frequent: pa.Array, vocabulary: pa.Array | None = None
) -> pa.Array:
    """Pack each posting list into a ``PACKED_SCHEMA`` struct, chunking the batch by size to limit memory use."""
    weights = (
        pc.binary_length(frequent).to_numpy()
        + _LENGTH.itemsize * pc.list_value_length(ids).to_numpy()
    )
    chunks = list(slice_by_weight(weights, BYTES_PER_PACKING)) or [slice(0)]
    return pa.concat_arrays(
        [_pack_chunk(ids[chunk], frequent[chunk], vocabulary) for chunk in chunks]
    )


def _pack_chunk(
    ids: pa.Array, frequent: pa.Array, vocabulary: pa.Array | None
) -> pa.Array:
    ids = ids.cast(pa.list_(pa.binary()))
    codec = pa.Codec("zstd")
    sizes = pc.list_value_length(ids).to_numpy()
    lengths = pc.binary_length(ids.flatten()).to_numpy().astype(_LENGTH)
    terms = (
        frequent.cast(pa.binary())
        if vocabulary is None
        else pa.array(_encode(frequent, vocabulary), pa.binary())
    )
    texts = pc.binary_join_element_wise(pc.binary_join(ids, b""), terms, b"")
    payloads = [
        lengths[start : start + size].tobytes() + text
        for start, size, text in zip(
            start_offsets(sizes).tolist(), sizes.tolist(), texts.to_pylist()
        )
    ]
    packed = [
        (
            raw
            if len(raw) < MIN_COMPRESSION_BYTES
            else min(raw, codec.compress(raw, asbytes=True), key=len)
        )
        for raw in payloads
    ]
    columns = [
        pa.array(sizes),
        pa.array(map(len, payloads), pa.int32()),
        pa.array(packed, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["size", "bytes", "packed"])


def unpack(postings: pa.Table, vocabulary: pa.Array | None = None) -> pa.Table:
    """Replace the ``packed`` column with the deserialized ``ids`` and ``frequent`` columns."""
    codec = pa.Codec("zstd")
    sizes = postings["size"].to_numpy()
    payloads = [
        (
            packed
            if len(packed) == length
            else codec.decompress(packed, length, asbytes=True)
        )
        for packed, length in zip(
            postings["packed"].to_pylist(), postings["bytes"].to_numpy().tolist()
        )
    ]
    id_starts = sizes * _LENGTH.itemsize
    list_offsets = np.append(0, sizes.cumsum())
    lengths = np.frombuffer(
        b"".join(raw[:start] for raw, start in zip(payloads, id_starts.tolist())),
        _LENGTH,
    )
    offsets = np.append(0, lengths.cumsum())
    id_ends = (id_starts + np.diff(offsets[list_offsets])).tolist()
    text = b"".join(
        raw[start:end] for raw, start, end in zip(payloads, id_starts.tolist(), id_ends)
    )
    ids = pa.LargeStringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(text)
    ).cast(pa.string())
    terms = [raw[end:] for raw, end in zip(payloads, id_ends)]
    frequent = (
        pa.array(terms, pa.binary()).view(pa.string())
        if vocabulary is None
        else _decode(terms, vocabulary)
    )
    with_ids = postings.drop_columns("packed").append_column(
        "ids", pa.ListArray.from_arrays(list_offsets, ids)
    )
    return with_ids.append_column("frequent", frequent)


def unpack_in_slices(
    owners: pa.Table,
    postings: pa.Table,
    max_bytes: int,
    vocabulary: pa.Array | None = None,
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield slices of ``owners`` with their unpacked posting lists.

    Owners are halved until their lists fit in ``max_bytes`` or only one owner remains. The few per-record
    ``WORDY_TAG`` lists are not referenced by any owner's terms, so they are included in every slice.
    """
    if not len(owners) or not len(postings):
        return
    is_per_record = pc.starts_with(postings["term"], WORDY_TAG)
    expansion = 1 if vocabulary is None else DECODE_EXPANSION_FACTOR
    if (
        len(owners) == 1
        or pc.sum(pc.if_else(is_per_record, 0, postings["bytes"])).as_py() * expansion
        <= max_bytes
    ):
        yield owners, unpack(postings, vocabulary)
        return
    for half in (slice(len(owners) // 2), slice(len(owners) // 2, None)):
        yield from unpack_in_slices(
            *_select_chunk(owners, half, postings.to_batches()), max_bytes, vocabulary
        )


def _select_chunk(
    owners: pa.Table, rows: slice, postings: Iterable[pa.RecordBatch]
) -> tuple[pa.Table, pa.Table]:
    """Return the given ``rows`` of ``owners`` and the posting lists they require."""
    chunk = owners.take(np.arange(len(owners))[rows])
    terms = chunk["terms"].combine_chunks()
    owner_keys = pc.binary_join_element_wise(
        terms.flatten(), chunk["country"].take(pc.list_parent_indices(terms)), " "
    )

    def filter_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        posting_keys = pc.binary_join_element_wise(batch["term"], batch["country"], " ")
        return batch.filter(
            pc.or_(
                pc.starts_with(batch["term"], WORDY_TAG),
                pc.is_in(posting_keys, owner_keys),
            )
        )

    return chunk, pa.Table.from_batches(map(filter_postings, postings)).combine_chunks()


def split_shard(
    shard: Iterable[tuple[pa.RecordBatch, pa.RecordBatch]], max_load: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Split a shard into chunks of owners of about ``max_load``, each with the posting lists it requires.

    Posting lists are spilled to a temporary file, so memory use scales with the chunk size, not the shard size.
    """
    with TemporaryFile() as spill_file:
        owners, writer = [], None
        for owner_batch, postings in shard:
            owners.append(owner_batch)
            writer = writer or pa.ipc.new_stream(spill_file, postings.schema)
            writer.write(postings)
        writer.close()
        owners = pa.Table.from_batches(owners).sort_by(
            [("country", "ascending"), ("heaviest", "ascending")]
        )
        for rows in slice_by_weight(owners["load"].to_numpy(), max_load):
            spill_file.seek(0)
            yield _select_chunk(owners, rows, pa.ipc.open_stream(spill_file))
