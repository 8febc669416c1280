"""Schemas and readers for the input tables, each stored as one Parquet file or folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkwright.defaults import SOURCES
from linkwright.session import union_by_name

RECORD_COLUMNS = ("entity_id", "business_name", "business_address", "country")
TRUTH_COLUMNS = ("source1_entity_id", "matched_entity_ids")
TRUTH_TABLE = "train_ground_truth"

RECORD_SCHEMA = (
    "entity_id string, business_name string, business_address string, country string"
)

SCHEMAS = {
    "train_source1": RECORD_SCHEMA,
    "train_source2": RECORD_SCHEMA,
    "train_source3": RECORD_SCHEMA,
    "test_source1": RECORD_SCHEMA,
    "test_source2": RECORD_SCHEMA,
    "test_source3": RECORD_SCHEMA,
    TRUTH_TABLE: "source1_entity_id string, matched_entity_ids string",
    "delivery_lines": "file_name string, line_no bigint, line_text string",
    "record_feed": (
        "change_id bigint, entity_id string, change_kind string, business_name string, "
        "business_address string, country string, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "score_log": "s1_id string, o_id string, proba double, scored_at timestamp_ntz",
    "matcher_nodes": (
        "node_id bigint, tree_id bigint, is_root boolean, is_leaf boolean, split_feature string, "
        "split_value double, null_goes_low boolean, low_node bigint, high_node bigint, leaf_value double"
    ),
    "encoder_grams": "gram string, weights array<float>",
}

QUARANTINED_CHANGE_SCHEMA = f"{SCHEMAS['record_feed']}, problem string"


def source_table(split: str, source: int) -> str:
    return f"{split}_source{source}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema, failing fast if it is missing."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_sources(
    spark: SparkSession, data_dir: str, split: str, sources: Sequence[int] = SOURCES
) -> DataFrame:
    """Union a split's source tables, keeping duplicates and adding a ``source`` column."""
    return union_by_name(
        read_table(spark, data_dir, source_table(split, source)).withColumn(
            "source", lit(source)
        )
        for source in sources
    )
