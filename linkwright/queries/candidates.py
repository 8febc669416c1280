"""Candidate generation with token blocking and similarity joins, and blocking quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkwright.defaults import MASTER_SOURCE, SPLITS
from linkwright.operators import (
    blocking,
    blocking_quality,
    fuzzy_joins,
    master_index,
    name_blocking,
    typo_join,
)
from linkwright.operators.blocking import top_candidates
from linkwright.operators.normalize import normalize_names, normalize_records
from linkwright.plans import preparation
from linkwright.plans.dataset import Dataset
from linkwright.plans.relinking import StoredCandidates
from linkwright.plans.workspace import Workspace
from linkwright.session import map_concurrently, union_by_name


def _read_normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_names(
        Dataset(spark, data_dir).distinct("business_name", "country")
    )


def _read_normalized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, normalised train records for single-pass jobs, which need not materialise them."""
    return normalize_records(Dataset(spark, data_dir).rows().distinct())


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each name and address token per country and source, flagging those rare enough for blocking."""
    return blocking.token_frequencies(_read_normalized_records(spark, data_dir))


def block_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all master/noisy pairs that share a country and a rare token, partitioned by source and country."""
    return preparation.block(
        Workspace(spark), "train", records=Dataset(spark, data_dir).tokens()
    ).drop("country")


def cap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 40 token candidates per master record and source, partitioned by source and country."""
    return preparation.cap(
        Workspace(spark), "train", records=Dataset(spark, data_dir).tokens()
    ).drop("country")


def refresh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the record feed to the stored capped pairs and return those added, removed or marked for rescoring."""
    data = Dataset(spark, data_dir)
    candidate_store = StoredCandidates(Workspace(spark))
    candidate_store.start(data.rows())
    return candidate_store.refresh(data.table("record_feed"))


def blocking_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall of true pairs per source after token blocking and capping."""
    data = Dataset(spark, data_dir)
    records = data.tokens()
    return blocking_quality.blocking_recall(
        data.true_pairs(), records, top_candidates(records)
    )


def missed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true pairs missed by candidate generation, with the reason for each."""
    data = Dataset(spark, data_dir)
    records = data.tokens()
    return blocking_quality.explain_missed_pairs(
        data.true_pairs(), records, top_candidates(records)
    )


def blocking_quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post-cap recall, precision, reduction ratio and masters without candidates per source and country."""
    data = Dataset(spark, data_dir)
    records = data.tokens()
    return blocking_quality.quality_by_country(
        data.true_pairs(), records, top_candidates(records)
    )


def blocking_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of blocking comparisons from token counts, with and without the frequency cap."""
    return blocking_quality.estimate_blocking_cost(
        _read_normalized_records(spark, data_dir)
    )


def frequency_cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate counts and recall per source for token frequency caps from 50 to 1,000."""
    data = Dataset(spark, data_dir)
    return blocking_quality.frequency_cap_sweep(data.true_pairs(), data.tokens())


def top_k_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate counts and recall@k per source, keeping 1 to 80 candidates per master record."""
    data = Dataset(spark, data_dir)
    return blocking_quality.top_k_recall_curve(data.true_pairs(), data.tokens())


def approx_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct candidates before and after capping, per split and source, for capacity planning."""
    data = Dataset(spark, data_dir)

    def estimate_counts(split: str) -> DataFrame:
        return blocking_quality.estimate_candidate_counts(
            data.tokens(split=split)
        ).selectExpr(f"'{split}' AS split", "*")

    return union_by_name(map_concurrently(spark, estimate_counts, SPLITS))


def sorted_neighbourhood_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs at most ten positions apart when each country's names are sorted with spaces removed."""
    return name_blocking.sorted_neighbourhood(_read_normalized_names(spark, data_dir))


def ngram_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 40 candidates per master record and source, ranked by shared rare name 5-grams."""
    return name_blocking.ngram_candidates(Dataset(spark, data_dir).texts())


def trigram_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all master/noisy name pairs in the same country with a trigram similarity of at least 0.8."""
    return fuzzy_joins.trigram_name_pairs(_read_normalized_names(spark, data_dir))


def typo_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all master/noisy name pairs in the same country with an edit distance of 1 or 2."""
    return typo_join.typo_name_pairs(normalize_names(Dataset(spark, data_dir).rows()))


def approx_similar_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs whose combined name and address have a trigram similarity of at least 0.7."""
    return fuzzy_joins.similar_records(Dataset(spark, data_dir).texts())


def master_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates in the master source, which should have one record per business."""
    return master_index.find_master_duplicates(
        Dataset(spark, data_dir).tokens(sources=[MASTER_SOURCE])
    )
