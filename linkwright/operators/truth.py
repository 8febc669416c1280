"""Parse comma-separated ground-truth match lists into pairs, label candidates and audit the ground truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from linkwright.defaults import PAIR_KEYS
from linkwright.functions.ids import source_from_id
from linkwright.functions.key_filter import might_contain
from linkwright.operators.normalize import attach_records, masters_of
from linkwright.session import join_summary

_LISTED_IDS = (
    "array_remove(transform(split(matched_entity_ids, ','), piece -> trim(piece)), '')"
)


def explode_truth_pairs(truth: DataFrame) -> DataFrame:
    """Return one row per true pair, with ``source`` derived from ``o_id``. ``truth`` has one row per master id."""
    pairs = truth.selectExpr(
        "source1_entity_id AS s1_id", f"explode(array_distinct({_LISTED_IDS})) AS o_id"
    )
    return pairs.withColumn("source", source_from_id("o_id"))


def flag_pairs(
    pairs: DataFrame, reference_pairs: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: 1 for pairs found in ``reference_pairs``, else 0. ``reference_pairs`` must be distinct."""
    flagged_pairs = pairs.join(
        reference_pairs.selectExpr(*PAIR_KEYS, f"1 AS {flag_column}"), PAIR_KEYS, "left"
    )
    return flagged_pairs.withColumn(flag_column, coalesce(flag_column, lit(0)))


def _join_by_master(
    candidates: DataFrame, true_pairs: DataFrame, how: str
) -> DataFrame:
    """Join on both ids, but shuffle by master id only. Assumes that no master has a large number of candidates.

    This co-locates each master's pairs, so they compress well and are already partitioned for the next per-master step.
    """
    truth = true_pairs.selectExpr("s1_id AS true_s1_id", "o_id AS true_o_id")
    # An equality predicate would make Spark shuffle by ``o_id`` too.
    return candidates.join(
        truth,
        expr("s1_id = true_s1_id AND o_id >= true_o_id AND o_id <= true_o_id"),
        how,
    )


def build_truth_prefilter(true_pairs: DataFrame) -> Column:
    """Build a shuffle-free predicate that accepts every true pair, with few false positives."""
    return might_contain(true_pairs, PAIR_KEYS)


def filter_true_candidates(
    candidates: DataFrame, true_pairs: DataFrame, prefilter: Column | None = None
) -> DataFrame:
    """Return the candidates that are true pairs. Most others are filtered out before the shuffle.

    Pass ``prefilter`` to reuse a predicate from ``build_truth_prefilter``.
    """
    possible_matches = candidates.select(PAIR_KEYS).filter(
        build_truth_prefilter(true_pairs) if prefilter is None else prefilter
    )
    return _join_by_master(possible_matches, true_pairs, "left_semi")


def label_pairs(pairs: DataFrame, true_pairs: DataFrame) -> DataFrame:
    """Add ``label``. True pairs that are not among ``pairs`` are not added."""
    return flag_pairs(pairs, true_pairs, "label")


def label_candidates(candidates: DataFrame, true_pairs: DataFrame) -> DataFrame:
    """Label capped candidates as ``label_pairs`` does, keeping them co-located by master record."""
    label = expr("int(true_o_id IS NOT NULL) AS label")
    return _join_by_master(candidates, true_pairs, "left").select(
        *candidates.columns, label
    )


def count_labelled(
    candidates: DataFrame, true_pairs: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Count candidates (``pairs``) and true matches (``hits``), grouped by ``group_columns``.

    Candidates that fail the prefilter have their ids nulled, so they are aggregated map-side instead of being shuffled.
    """
    masked_ids = [when(col("may_be_true"), col(name)).alias(name) for name in PAIR_KEYS]
    flagged_candidates = candidates.select(
        struct(*group_columns).alias("group"),
        *PAIR_KEYS,
        build_truth_prefilter(true_pairs).alias("may_be_true"),
    )
    counts = flagged_candidates.groupBy("group", *masked_ids).count()
    # Rows with null ids match nothing; a synthetic master id per group avoids null-key skew in the join.
    counts = counts.withColumn(
        "s1_id", coalesce("s1_id", xxhash64("group").cast("string"))
    )
    totals = F.sum("count").alias("pairs"), F.sum(col("count") * col("label")).alias(
        "hits"
    )
    return (
        label_candidates(counts, true_pairs)
        .select("group.*", "count", "label")
        .groupBy(*group_columns)
        .agg(*totals)
    )


def audit_truth(truth: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per issue and pair. Issues with a whole match list have the empty string as ``o_id``."""
    truth_ids = truth.selectExpr("source1_entity_id AS s1_id", "true AS has_row")
    master_ids = masters_of(records).selectExpr(
        "entity_id AS s1_id", "true AS is_known"
    )
    list_issues = (
        truth_ids.join(master_ids, "s1_id", "full")
        .filter("has_row IS NULL OR is_known IS NULL")
        .selectExpr(
            "if(has_row, 'unknown_left', 'no_truth_row') AS issue",
            "s1_id",
            "'' AS o_id",
        )
    )

    raw_pairs = truth.selectExpr(
        "source1_entity_id AS s1_id", f"explode({_LISTED_IDS}) AS o_id"
    )
    pairs = raw_pairs.groupBy(PAIR_KEYS).agg(count("*").alias("mentions"))
    shared_ids = (
        pairs.groupBy("o_id").agg(count("*").alias("owners")).filter("owners > 1")
    )
    checks = {
        "unknown_right": "right_source IS NULL",
        "repeated_id": "mentions > 1",
        "shared_right": "owners > 1",
        "country_differs": (
            "left_source IS NOT NULL AND right_source IS NOT NULL AND (left_country = right_country) IS NOT TRUE"
        ),
    }
    issues = array_compact(
        array(*(when(expr(condition), issue) for issue, condition in checks.items()))
    )
    enriched_pairs = join_summary(
        attach_records(pairs, records, ["source", "country"], "left"),
        shared_ids,
        "o_id",
        "left",
    )
    return list_issues.unionByName(
        enriched_pairs.select(explode(issues).alias("issue"), *PAIR_KEYS)
    )
