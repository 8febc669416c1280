"""Tokenize documents into chunks that fit in a training sequence."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linkwright.kernels.arrays import spans
from linkwright.llm.buffers import pack_slices, unpack_slices
from linkwright.llm.expressions import text_or_empty
from linkwright.llm.words import rebatch_by_text_size

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_BATCH_BYTES = 3_000_000
_CACHE_BYTES = 100_000_000
_ENTRY_BYTES = 150

# Latin letters with an optional leading space form one byte-level pre-token, so they can bypass the pre-tokenizer.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Byte-level models map each printable byte to the same code point, and unprintable bytes to code points from 256 up.
_UNPRINTABLE = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
_BYTE_TO_UNICODE = [
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]


def default_tokenizer_file() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into chunks of at most ``max_length`` tokens.

    Only longer documents are split, and only their first chunk can be short. Each row has ``doc_id``, ``piece``
    (zero-based chunk index), ``start`` (token offset), ``length`` and ``ids`` (unsigned, little-endian,
    ``id_bytes`` each). Raises ``ValueError`` if that width is too small for the vocabulary.

    Null or empty text produces only ``eos_id``. Null document ids are preserved, duplicate rows each get their
    own chunks, and other columns are ignored. The tokenizer file is read on the driver and broadcast.
    """
    if (
        max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), eos_id + 1)
        > 256**id_bytes
    ):
        raise ValueError(f"the ids of {tokenizer_file} do not fit {id_bytes} bytes")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            encoder = encoder or _WordCachingEncoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype(
                f"<u{id_bytes}", copy=False
            )
            yield _build_chunk_batch(
                batch["doc_id"], ids, np.diff(offsets) + 1, max_length
            )

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize, CHUNK_SCHEMA)


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Replace ``ids`` with an ``ids_crc32`` checksum, which is enough to plan sequences and verify them later."""
    return chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-sizes // max_length)
    doc_index = np.repeat(np.arange(len(sizes)), chunk_counts)
    chunk_index = spans(np.zeros_like(chunk_counts), chunk_counts)
    end = sizes[doc_index] - max_length * (chunk_counts[doc_index] - 1 - chunk_index)
    length = np.minimum(end, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pack_slices(ids, np.append(0, np.cumsum(length))),
        }
    )


class _WordCachingEncoder:
    """Encodes texts to token ids, caching the ids of each distinct word to avoid tokenizing it again.

    A plain byte-level tokenizer never merges across certain boundaries, so texts can safely be split there.
    For any other tokenizer, each text is treated as a single word.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.is_byte_level = (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(_PLAIN_WORD.fullmatch(token.content) for token in added_tokens)
        )
        self.model = self.tokenizer.model
        self.special = [token.content for token in added_tokens]
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        data, text_offsets = unpack_slices(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.is_byte_level:
            is_boundary[2:-2] = _find_safe_boundaries(data)
            # Don't split at a text's last byte, because the lookahead byte belongs to the next text.
            is_boundary[text_offsets - 1] = False
            for token in self.special:
                # Added tokens are matched before pre-tokenization, so don't split texts that contain one.
                for text_index in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[
                        text_offsets[text_index] : text_offsets[text_index + 1]
                    ] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_slices(data, boundaries).dictionary_encode()
        ids, word_offsets = unpack_slices(
            self._look_up(words.dictionary).take(words.indices), np.uint32
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, distinct_words: pa.BinaryArray) -> pa.BinaryArray:
        if self.known_bytes > _CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        cache = self.known
        words = distinct_words.to_numpy(zero_copy_only=False)
        return pa.array(
            [cache.get(word) or self._learn(word) for word in words], pa.binary()
        )

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self.is_byte_level and _PLAIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self.model.tokenize(
                    word.decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
            ]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.known[word] = packed = array("I", ids).tobytes()
        self.known_bytes += _ENTRY_BYTES + len(word) + len(packed)
        return packed


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word starts in ``data[2:-1]``, based only on neighbouring ASCII bytes.

    A word starts at a space next to a visible character, after a run of letters, and after a single line feed.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    at_space = (data[2:-1] == 0x20) & (is_visible[1:-2] | is_visible[3:])
    after_letters = is_letter[1:-2] & ~is_letter[2:-1] & (data[2:-1] < 0x80)
    after_line_feed = is_visible[:-3] & (data[1:-2] == 0x0A) & is_visible[2:-1]
    return at_space | after_letters | after_line_feed
