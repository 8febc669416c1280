"""Matches, ID lists, crosswalks and clusters derived from the external matcher's logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkwright.defaults import CANDIDATE_THRESHOLD, NOISY_SOURCES
from linkwright.functions.ids import source_from_id
from linkwright.operators import (
    assignment,
    clusters,
    decisions,
    enrichment,
    propagation,
)
from linkwright.plans.dataset import Dataset
from linkwright.plans.prediction import deciding
from linkwright.plans.publishing import publish_results, read_results
from linkwright.plans.workspace import Workspace
from linkwright.sources.scratch import materialize
from linkwright.sources.stages import write_table


def select_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged candidate pairs (score >= 0.1), flagging matches (score >= 0.8)."""
    with deciding(
        decisions.best_scores(Dataset(spark, data_dir).table("score_log"))
    ) as pair_decisions:
        return materialize(pair_decisions.drop("is_candidate"), "decisions")


def entity_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each master record's candidate list and match list."""
    data = Dataset(spark, data_dir)
    output_dir = Workspace(spark).path("output")
    pair_decisions = decisions.decide_pairs(
        decisions.best_scores_at_least(data.table("score_log"), CANDIDATE_THRESHOLD)
    )
    publish_results(pair_decisions, data.entities(), output_dir)
    return read_results(spark, output_dir)


def best_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two master records and the number of competing masters for each matched noisy record."""
    return decisions.summarize_competing_masters(
        Dataset(spark, data_dir).logged_matches()
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 100 closest pairs on each side of the threshold per country for manual review."""
    data = Dataset(spark, data_dir)
    pair_decisions = decisions.select_matches(
        decisions.best_scores_at_least(data.table("score_log"), CANDIDATE_THRESHOLD)
    )
    return decisions.build_review_queue(
        pair_decisions, data.distinct("business_name", "country")
    )


def enrich_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write master records enriched from their matches with missing addresses, a consensus postal code and an alias."""
    data = Dataset(spark, data_dir)
    enriched = enrichment.enrich_masters(
        data.logged_matches(), data.texts("business_address", "addr_pin_candidates")
    )
    return write_table(enriched, Workspace(spark).path("enriched_masters"))


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-to-one crosswalk per source, assigning matches greedily by descending score."""
    matches = (
        Dataset(spark, data_dir)
        .logged_matches()
        .withColumn("source", source_from_id("o_id"))
    )
    return assignment.one_to_one_matches(matches.filter("source IS NOT NULL"))


def match_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's connected component in the match graph, with the master records it contains."""
    data = Dataset(spark, data_dir)
    return clusters.cluster_matches(data.logged_matches(), data.distinct())


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each record's predicted and ground truth clusters, aggregated by country."""
    data = Dataset(spark, data_dir)
    return clusters.cluster_quality(
        data.logged_matches(), data.true_pairs(), data.distinct("country")
    )


def propagate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate known matches across noisy records that share an exact name or address."""
    data = Dataset(spark, data_dir)
    return propagation.propagate_matches(
        data.logged_matches(), data.texts(sources=NOISY_SOURCES)
    )


def new_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unmatched noisy records by exact name or address to suggest new businesses."""
    data = Dataset(spark, data_dir)
    return clusters.cluster_unmatched_records(
        data.logged_matches(), data.texts(sources=NOISY_SOURCES)
    )
