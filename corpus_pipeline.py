"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the table directory containing
``labels``. All stages except the last preserve their input columns, regardless of name, and return an
empty DataFrame for empty input. Texts are never truncated, and results do not depend on row order or
partitioning.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkwright.llm.jaccard import drop_near_duplicates
from linkwright.llm.mixing import cycled_weights, mix_sources
from linkwright.llm.packing import CAPACITY, pack_pieces
from linkwright.llm.quality_rules import filter_by_quality, learn_rules
from linkwright.llm.secrets import redact_secrets, train_scanner
from linkwright.llm.tables import read_documents, read_table, store_result
from linkwright.llm.tokens import default_tokenizer_file, tokenize_into_chunks


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or the rules learned from the labels, including null and empty texts."""
    return filter_by_quality(
        docs, learn_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, per group of exact duplicates, near-duplicates and repeated rows."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all rows. Null texts and texts without secrets are unchanged."""
    return redact_secrets(
        docs, train_scanner(docs, read_table(spark, sf_dir, "labels"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row at most twice to match source weights that cycle through 5, 2 and 1 (null source last)."""
    return mix_sources(docs, cycled_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack the chunks into sequences. Null text yields only the end token.

    Each chunk holds its 16-bit token ``ids``, which ``assemble_sequences`` concatenates for training.
    """
    return pack_pieces(
        tokenize_into_chunks(docs, default_tokenizer_file(), CAPACITY, id_bytes=2)
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet and read back by the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
