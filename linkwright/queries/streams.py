"""Streaming jobs, backfilled from the stored feeds in several batches with a restart in between."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkwright.defaults import MASTER_SOURCE
from linkwright.plans.dataset import Dataset
from linkwright.streaming.backfill import backfill
from linkwright.streaming.job import StreamJob
from linkwright.streaming.matching import ArrivalCandidates, MatchLists, RecordLinks
from linkwright.streaming.records import (
    CurrentRecords,
    FeedQuality,
    NormalizedChanges,
    TokenFrequencies,
)


def _backfill_record_feed(
    data: Dataset, job: Callable[..., StreamJob], **job_kwargs: object
) -> DataFrame:
    return backfill(
        data.table("record_feed"), "received_at", partial(job, data.spark, **job_kwargs)
    )


def stream_normalize_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and normalise valid changes as they arrive, and quarantine invalid ones."""
    return _backfill_record_feed(Dataset(spark, data_dir), NormalizedChanges)


def stream_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every changed record, handling out-of-order changes."""
    return _backfill_record_feed(Dataset(spark, data_dir), CurrentRecords)


def stream_token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens whose blocking frequency was changed by the feed, flagging those that crossed the cap."""
    data = Dataset(spark, data_dir)
    return _backfill_record_feed(data, TokenFrequencies, starting_rows=data.rows())


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes that are invalid, late, or missing an address or country, per day and source."""
    return _backfill_record_feed(Dataset(spark, data_dir), FeedQuality)


def stream_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the top 40 master candidates for each upsert as it arrives."""
    data = Dataset(spark, data_dir)
    return _backfill_record_feed(
        data, ArrivalCandidates, master_rows=data.rows(sources=[MASTER_SOURCE])
    )


def stream_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current best master match for each changed record, using the pretrained model."""
    data = Dataset(spark, data_dir)
    model_path = data.workspace_with_matcher().matcher.files().model_path
    return _backfill_record_feed(
        data,
        RecordLinks,
        master_rows=data.rows(sources=[MASTER_SOURCE]),
        model_path=model_path,
    )


def stream_match_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each master record's match list from the latest score per pair; a later, lower score can retract a match."""
    return backfill(
        Dataset(spark, data_dir).table("score_log"),
        "scored_at",
        partial(MatchLists, spark),
    )
