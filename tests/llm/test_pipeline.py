"""Test the five pipeline stages on a synthetic corpus. All secrets in it are fake."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from linkwright.llm.tables import store
from linkwright.llm.tokens import default_tokenizer_file
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_contiguous, expected_chunks

CLEAN_DOCS = [
    (i, generate_text(i, 80 + i), None, ["a", "b", "c", None][i % 4]) for i in range(60)
]
CLEAN_DOCS += [
    (60, generate_text(60, 9000), "en", "a"),
    (None, generate_text(61, 50), "en", "a"),
]
DOC_WITH_SECRET = (
    70,
    f"{generate_text(70, 200)} password=made-up-for-the-test",
    "en",
    "a",
)
LOW_QUALITY_DOCS = [
    (100 + i, generate_text(-i, 60).replace(" ", " | "), "en", "b") for i in range(20)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[5][1], "en", "a"),
    (201, f"{CLEAN_DOCS[9][1]} the end", "en", "c"),
    CLEAN_DOCS[7],
]
EDGE_CASE_DOCS = [(300 + i, text, "en", "a") for i, text in enumerate(EDGE_CASE_TEXTS)]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labels_df = make_labels(
        spark,
        [
            (row[0], int(row in CLEAN_DOCS))
            for row in CLEAN_DOCS[:40] + LOW_QUALITY_DOCS[:14]
        ],
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = with_conflicting_columns(
        make_documents(
            spark,
            [
                *CLEAN_DOCS,
                DOC_WITH_SECRET,
                *LOW_QUALITY_DOCS,
                *DUPLICATE_DOCS,
                *EDGE_CASE_DOCS,
            ],
        )
    )
    input_dtypes, results = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, str(tmp_path)), name)
        results.append(collect_rows(docs_df))
    *intermediate_results, packed = results
    filtered, deduplicated, redacted, mixed = (
        [row[:4] for row in rows] for rows in intermediate_results
    )

    assert_same_rows(filtered, [*CLEAN_DOCS, DOC_WITH_SECRET, *DUPLICATE_DOCS])
    assert_same_rows(deduplicated, [*CLEAN_DOCS, DOC_WITH_SECRET])
    assert_same_rows(
        redacted,
        [*CLEAN_DOCS, (70, f"{generate_text(70, 200)} password=<SECRET>", "en", "a")],
    )
    copy_counts = Counter(mixed)
    assert set(copy_counts) <= set(redacted) and set(copy_counts.values()) == {1, 2}
    expected = expected_chunks(
        [row[:2] for row in mixed], default_tokenizer_file(), 2048, "<u2"
    )
    assert_same_rows([row[:5] for row in packed], expected)
    assert_contiguous([(row[5], row[6], row[3]) for row in packed], 2048)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_labels(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_downstream_stages_handle_null_and_empty_texts(spark, tmp_path):
    make_labels(spark, [(row[0], 1) for row in CLEAN_DOCS[:9]]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [*CLEAN_DOCS[:9], *EDGE_CASE_DOCS[:4], (None, None, None, None)]
    deduplicated, redacted, mixed, packed = (
        collect_rows(stage(spark, make_documents(spark, rows), str(tmp_path)))
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    for stage_output in (deduplicated, redacted):
        assert_same_rows([row[:4] for row in stage_output], rows)
    assert set(EDGE_CASE_DOCS[:4]) <= {row[:4] for row in mixed} <= set(rows)
    expected = expected_chunks(
        [row[:2] for row in rows], default_tokenizer_file(), 2048, "<u2"
    )
    assert_same_rows([row[:5] for row in packed], expected)
