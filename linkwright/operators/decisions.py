"""Turn scored pairs into matches, id lists, master assignments and a manual review queue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    regexp_extract,
    row_number,
    sort_array,
    when,
)

from linkwright.defaults import CANDIDATE_THRESHOLD, MATCH_THRESHOLD, PAIR_KEYS
from linkwright.operators.normalize import attach_records

QUEUE_LENGTH = 100

# Ids sharing a prefix up to their sixth non-zero character are contiguous when sorted, with or without zero padding.
ID_PREFIX_PATTERN = r"(?s)^(?:(?:0*+[^0]){6}|.*)"


def best_scores(score_log: DataFrame) -> DataFrame:
    """Return the highest ``proba`` for each pair in the log, ignoring failed (null) scores."""
    return (
        score_log.filter("proba IS NOT NULL")
        .groupBy(PAIR_KEYS)
        .agg(F.max("proba").alias("proba"))
    )


def best_scores_at_least(
    score_log: DataFrame, min_score: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return the ``best_scores`` at or above ``min_score``. The filter is pushed down to the scan."""
    return best_scores(score_log.filter(col("proba") >= min_score))


def select_matches(
    scored: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    candidate_threshold: float = CANDIDATE_THRESHOLD,
) -> DataFrame:
    """Keep pairs at or above ``candidate_threshold`` and add ``is_match``. Pairs are classified independently."""
    return scored.filter(col("proba") >= candidate_threshold).withColumn(
        "is_match", col("proba") >= threshold
    )


def decide_pairs(
    scored: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    candidate_threshold: float = CANDIDATE_THRESHOLD,
) -> DataFrame:
    """Keep pairs that meet either threshold and add ``is_candidate`` and ``is_match``."""
    proba = col("proba")
    flags = {
        "is_candidate": proba >= candidate_threshold,
        "is_match": proba >= threshold,
    }
    return scored.filter(proba >= min(candidate_threshold, threshold)).withColumns(
        flags
    )


def aggregate_id_lists(
    pairs: DataFrame,
    list_filters: Mapping[str, Column],
    count_filters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate distinct pairs by ``s1_id`` into one id list or count per filter.

    Lists are sorted, comma-separated and null if empty. Ids are sorted in parallel in chunks that share a
    prefix, so the final task for a very long list only concatenates presorted chunks.
    """
    count_filters = count_filters or {}
    chunks = pairs.groupBy(
        "s1_id", regexp_extract("o_id", ID_PREFIX_PATTERN, 0).alias("stretch")
    ).agg(
        *(count_if(predicate).alias(name) for name, predicate in count_filters.items()),
        *(
            sort_array(collect_list(when(predicate, col("o_id")))).alias(name)
            for name, predicate in list_filters.items()
        ),
    )
    chunk_exprs = ", ".join(
        f"if(size({name}) > 0, array_join({name}, ','), NULL) AS {name}"
        for name in list_filters
    )
    return (
        chunks.groupBy("s1_id")
        .agg(
            expr(f"sort_array(collect_list(struct(stretch, {chunk_exprs}))) AS pieces"),
            *(F.sum(name).alias(name) for name in count_filters),
        )
        .selectExpr(
            "s1_id",
            *count_filters,
            *(
                f"nullif(array_join(pieces.{name}, ','), '') AS {name}"
                for name in list_filters
            ),
        )
    )


def aggregate_decisions(decisions: DataFrame, entities: DataFrame) -> DataFrame:
    """Return one row per entity with its candidate and match lists, including entities that have neither."""
    id_lists = aggregate_id_lists(
        decisions,
        {
            "candidate_entity_ids": col("is_candidate"),
            "matched_entity_ids": col("is_match"),
        },
    )
    return (
        entities.select("s1_id")
        .join(id_lists, "s1_id", "left")
        .withColumnRenamed("s1_id", "source1_entity_id")
    )


def entity_id_lists(
    scored: DataFrame,
    entities: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    candidate_threshold: float = CANDIDATE_THRESHOLD,
) -> DataFrame:
    """Classify scored pairs and aggregate them into id lists per entity."""
    return aggregate_decisions(
        decide_pairs(scored, threshold, candidate_threshold), entities
    )


def summarize_competing_masters(matches: DataFrame) -> DataFrame:
    """Return the top two master records and the number of matching masters for each matched noisy record."""
    rank = row_number().over(Window.partitionBy("o_id").orderBy(desc("proba"), "s1_id"))
    top_two = (
        matches.withColumn("place", rank)
        .filter("place <= 2")
        .groupBy("o_id")
        .agg(
            expr("max(if(place = 1, s1_id, NULL)) AS s1_id"),
            expr("max(if(place = 1, proba, NULL)) AS proba"),
            expr("max(if(place = 2, s1_id, NULL)) AS runner_up_id"),
            expr("max(if(place = 2, proba, NULL)) AS runner_up_proba"),
        )
    )
    return top_two.join(matches.groupBy("o_id").agg(count("*").alias("claims")), "o_id")


def select_best_master(
    scored: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return each noisy record's highest-scoring pair if it meets ``threshold``. Scores equal to 9 decimals tie."""
    best_pair = expr("min(struct(-round(proba, 9) AS cost, s1_id, proba)) AS best")
    return (
        scored.groupBy("o_id")
        .agg(best_pair)
        .select("o_id", "best.s1_id", "best.proba")
        .filter(col("proba") >= threshold)
    )


def build_review_queue(
    decisions: DataFrame, records: DataFrame, length: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the lowest-scoring matches and highest-scoring non-matches per country from ``select_matches`` output."""
    with_names = attach_records(
        decisions,
        records.withColumnRenamed("business_name", "name"),
        ["name", "country"],
    )
    review_window = Window.partitionBy("country", "is_match").orderBy(
        "doubt", *PAIR_KEYS
    )
    return (
        with_names.selectExpr(
            "*", "left_country AS country", "if(is_match, proba, -proba) AS doubt"
        )
        .withColumn("queue_rank", row_number().over(review_window))
        .filter(col("queue_rank") <= length)
        .select(
            *PAIR_KEYS,
            "country",
            "is_match",
            "queue_rank",
            "proba",
            "left_name",
            "right_name",
        )
    )
