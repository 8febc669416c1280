"""Test token chunking against direct tokenizer output, and bin packing against the sum-of-squares definition."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkwright.llm import tokens
from linkwright.llm.packing import OpenSequences, assemble_sequences, pack_pieces
from linkwright.llm.tokens import default_tokenizer_file, tokenize_into_chunks
from linkwright.session import create_local_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def expected_chunks(rows, tokenizer_file, capacity, id_dtype="<u4"):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        ):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], id_dtype
            ).tobytes()


def assert_contiguous(placements, capacity):
    sequence_lengths = {}
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths.get(sequence, 0)
        sequence_lengths[sequence] = offset + length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunk_token_ids_match_full_text_tokenization(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 3000)
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 50_000)
    rng, parts = random.Random(3), [
        " ",
        " ",
        "  ",
        "\n",
        " ",
        " ",
        "é",
        "a",
        "7",
        "'s",
        "!",
        "<|endoftext|>",
    ]
    parts += ["\n", "'", "re", "Zß", "×", "[", "@", "`", "{", "\t", "ǅ", "中"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(2000)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        *(" a" * count for count in (62, 63, 64, 127, 128)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    path = f"{os.environ['TOKENIZER_DIR']}/{vocabulary}"
    assert_same_rows(
        tokenize_into_chunks(
            with_conflicting_columns(make_documents(spark, rows)), path, 64
        ),
        expected_chunks(rows, path, 64),
    )


def test_word_boundaries_do_not_depend_on_next_text_in_batch():
    definition = json.loads(Tokenizer.from_file(default_tokenizer_file()).to_str())
    definition["model"]["vocab"]["ĠĠ"] = 50257
    definition["model"]["merges"].append(["Ġ", "Ġ"])
    encoder = tokens._WordCachingEncoder(json.dumps(definition))
    texts = ["", "two spaces  ", "and more"]
    expected_ids = [
        token_id for text in texts for token_id in encoder.tokenizer.encode(text).ids
    ]
    assert (
        50257 in expected_ids
        and encoder.encode(pa.array(texts))[0].tolist() == expected_ids
    )


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    rng, sequences, gaps = random.Random(5), OpenSequences(20), []
    for length in (rng.randint(1, 20) for _ in range(400)):
        free_space = [*gaps, 20]
        candidates = [
            [*free_space[:i], gap - length, *free_space[i + 1 :]]
            for i, gap in enumerate(free_space)
            if gap >= length
        ]
        sequence, offset = sequences.place(length)
        assert offset == 20 - free_space[sequence]
        free_space[sequence] -= length
        gaps = free_space[: sequences.opened]
        assert free_space in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )


def test_sharded_packing_is_complete_and_efficient_with_many_duplicate_rows(spark):
    rng = random.Random(7)
    rows = [
        (i, min(int(rng.lognormvariate(6, 1)) + 1, 2048), -1) for i in range(8000)
    ] + [(0, 300, -1)] * 4000
    chunks_df = create_local_df(
        spark,
        [*rows, (1, None, -1), (2, 0, -1)],
        "doc_id long, length long, offset long",
    )
    packed = collect_rows(pack_pieces(chunks_df, pieces_per_shard=3000))
    assert Counter(row[:2] for row in packed) == Counter(row[:2] for row in rows)
    num_sequences = assert_contiguous(
        [(sequence, offset, length) for _, length, sequence, offset in packed], 2048
    )
    assert num_sequences <= 1.02 * sum(row[1] for row in rows) / 2048
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    repartitioned_df = create_local_df(
        session, rows[::-1], "doc_id long, length long, offset long"
    ).repartition(16)
    assert_same_rows(pack_pieces(repartitioned_df, pieces_per_shard=3000), packed)


def test_assembled_sequences_preserve_all_chunks(spark):
    rows = [(i % 30, generate_text(i % 30, i % 30)) for i in range(40)]
    chunks_df = with_conflicting_columns(
        tokenize_into_chunks(make_documents(spark, rows), default_tokenizer_file(), 32)
    )
    actual = []
    for _, ids, doc_ids, offsets in collect_rows(
        assemble_sequences(pack_pieces(chunks_df, 32))
    ):
        actual += zip(
            doc_ids,
            (ids[4 * start : 4 * end] for start, end in pairwise([*offsets, 32])),
        )
    assert_same_rows(
        actual,
        [
            (chunk[0], chunk[4])
            for chunk in expected_chunks(rows, default_tokenizer_file(), 32)
        ],
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(
        tokenize_into_chunks(make_documents(spark, []), default_tokenizer_file(), 8)
    ).isEmpty()


def test_raises_when_chunk_exceeds_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        OpenSequences(8).place(9)


def test_raises_when_token_ids_overflow_byte_width(spark):
    with pytest.raises(ValueError, match="do not fit"):
        tokenize_into_chunks(
            make_documents(spark, []), default_tokenizer_file(), 8, id_bytes=1
        )
