"""Cluster records into business entities using the transitive closure of their links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from linkwright.defaults import MASTER_SOURCE, PAIR_KEYS
from linkwright.operators.components import connected_components
from linkwright.operators.propagation import exact_value_links
from linkwright.session import map_concurrently, join_summary
from linkwright.sources.scratch import materialize


def _with_component(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Materialize ``entity_id, source, component`` for each record. An isolated record is its own component."""
    labelled = records.join(
        connected_components(edges).toDF("entity_id", "component"), "entity_id", "left"
    )
    return materialize(
        labelled.selectExpr(
            "entity_id", "source", "nvl(component, entity_id) AS component"
        ),
        "members",
    )


def _filter_known_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    for join_key in PAIR_KEYS:
        pairs = pairs.join(
            records.select(col("entity_id").alias(join_key)), join_key, "left_semi"
        )
    return pairs.select(PAIR_KEYS)


def cluster_matches(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Cluster by ``pairs`` and return each record's cluster id (lowest member id), cluster size and master count."""
    members = _with_component(records, _filter_known_pairs(pairs, records))
    clusters = members.groupBy("component").agg(
        F.min("entity_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_if(col("source") == MASTER_SOURCE).alias("masters"),
    )
    return join_summary(members, clusters, "component").drop("component")


def cluster_quality(
    pairs: DataFrame, true_pairs: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute B-cubed precision and recall of predicted clusters against true clusters, per country."""
    predicted, actual = map_concurrently(
        records.sparkSession,
        lambda edges: _with_component(records, _filter_known_pairs(edges, records)),
        [pairs, true_pairs],
    )
    contingency = materialize(
        records.join(
            predicted.selectExpr("entity_id", "component AS predicted"), "entity_id"
        )
        .join(actual.selectExpr("entity_id", "component AS actual"), "entity_id")
        .groupBy("predicted", "actual", "country")
        .count(),
        "overlaps",
    )
    with_sizes = contingency
    group_keys = {
        "shared": ["predicted", "actual"],
        "in_predicted": ["predicted"],
        "in_actual": ["actual"],
    }
    for size_col, keys in group_keys.items():
        with_sizes = join_summary(
            with_sizes,
            contingency.groupBy(keys).agg(F.sum("count").alias(size_col)),
            keys,
        )
    return with_sizes.groupBy("country").agg(
        expr("sum(count) AS records"),
        expr("sum(count * (shared / in_predicted)) / sum(count) AS mean_precision"),
        expr("sum(count * (shared / in_actual)) / sum(count) AS mean_recall"),
        expr(
            "sum(if(shared = in_predicted AND shared = in_actual, count, 0)) AS perfect"
        ),
    )


def cluster_unmatched_records(matches: DataFrame, noisy: DataFrame) -> DataFrame:
    """Cluster noisy records that have no master match, linking them by exact name or address."""
    matched_ids = matches.selectExpr("o_id AS entity_id")
    links = exact_value_links(noisy).join(matched_ids, "entity_id", "left_anti")
    # Link each record to the lowest id with the same value to connect the group without generating all pairs.
    edges = links.select(
        "entity_id", F.min("entity_id").over(Window.partitionBy("link")).alias("first")
    )
    members = _with_component(
        noisy.join(matched_ids, "entity_id", "left_anti"),
        edges.filter("entity_id != first"),
    )
    groups = members.groupBy("component").agg(
        F.min("entity_id").alias("group_id"),
        count("*").alias("group_size"),
        (F.min("source") != F.max("source")).alias("in_both_sources"),
    )
    grouped = join_summary(members, groups, "component")
    return grouped.selectExpr(
        "entity_id AS o_id", "group_id", "group_size", "in_both_sources"
    )
