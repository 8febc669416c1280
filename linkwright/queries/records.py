"""Ingestion, normalisation, profiling and updates of the input records."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkwright.defaults import NOISY_SOURCES, SOURCES, SPLITS
from linkwright.operators import enrichment, normalize, profiles, truth
from linkwright.plans import maintenance, preparation
from linkwright.plans.dataset import Dataset
from linkwright.plans.workspace import Workspace
from linkwright.session import map_concurrently, union_by_name
from linkwright.sources.tables import TRUTH_TABLE, source_table


def normalize_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all six source tables to TSV, then load, normalise and store them, preserving every row."""
    workspace = Workspace(spark)
    table_keys = list(product(SPLITS, SOURCES))
    input_dir = Dataset(spark, data_dir).export_tsv(
        [source_table(*key) for key in table_keys], workspace.path("input")
    )

    def normalize_table(table_key: tuple[str, int]) -> DataFrame:
        split, source = table_key
        normalized_df = preparation.normalize(workspace, input_dir, split, source)
        return normalized_df.selectExpr(
            f"'{split}' AS split", f"{source} AS source", "*"
        )

    return union_by_name(map_concurrently(spark, normalize_table, table_keys))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each train record's name and derive its tokens, core name, legal markers and a Devanagari flag."""
    return normalize.normalize_names(
        Dataset(spark, data_dir).distinct("business_name")
    ).drop("business_name")


def normalize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each train record's address and extract its tokens and postal code candidates."""
    return normalize.normalize_addresses(
        Dataset(spark, data_dir).distinct("business_address")
    ).drop("business_address")


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered lines using each file's header; store valid rows and quarantine the rest with a status."""
    return maintenance.ingest(
        Workspace(spark), Dataset(spark, data_dir).table("delivery_lines")
    )


def truth_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the ground truth match lists into one row per true pair."""
    return Dataset(spark, data_dir).true_pairs()


def truth_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ground truth IDs that are unknown, duplicated, assigned to multiple masters or linked across countries."""
    data = Dataset(spark, data_dir)
    return truth.audit_truth(data.table(TRUTH_TABLE), data.distinct("country"))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicates, missing values, script, postal codes and extreme lengths per split, source and country."""
    data = Dataset(spark, data_dir)
    raw_records = union_by_name(
        data.rows(split).withColumn("split", lit(split)) for split in SPLITS
    )
    return profiles.source_profile(raw_records, ["split", "source", "country"])


def country_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the country partitions of each split and noisy source, with master and noisy record counts."""
    data = Dataset(spark, data_dir)
    return union_by_name(
        profiles.country_blocks(data.distinct("country", split=split)).selectExpr(
            f"'{split}' AS split", "*"
        )
        for split in SPLITS
    )


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent name and address tokens across all sources using fixed-size sketches."""
    data = Dataset(spark, data_dir)
    return profiles.dominant_tokens(
        normalize.normalize_records(union_by_name(map(data.rows, SPLITS)))
    )


def learn_token_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine recurring abbreviations and transliterations from true pairs as suggested normalisation rules."""
    data = Dataset(spark, data_dir)
    return enrichment.mine_token_aliases(data.true_pairs(), data.tokens())


def merge_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's upserts and deletes into the stored noisy records, applying the latest change per record."""
    data = Dataset(spark, data_dir)
    return maintenance.merge_feed(
        Workspace(spark),
        data.rows(sources=NOISY_SOURCES).distinct(),
        data.table("record_feed"),
    )
