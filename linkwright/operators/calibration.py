"""Isotonic calibration: a monotone step function from raw scores to observed match rates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, least, lit, sequence

from linkwright.session import num_shuffle_partitions

STEP_SCHEMA = "from_score double, below_score double, pairs bigint, positives bigint, calibrated double"

# Number of range partitions that one task merges at each level of the fit.
MERGE_FAN_IN = 64

# Number of equal-width buckets over [0, 1], used to turn the score-to-step range join into an equi-join.
LOOKUP_BUCKETS = 4096


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent steps in a score-sorted partition until their match rates are strictly increasing."""
    scores = np.empty(0)
    pairs = np.empty(0, np.int64)
    positives = np.empty(0, np.int64)
    for batch in batches:
        scores = np.append(scores, batch["from_score"])
        pairs = np.append(pairs, batch["pairs"])
        positives = np.append(positives, batch["positives"])
        while len(
            step_starts := np.flatnonzero(np.diff(positives / pairs, prepend=-1) > 0)
        ) < len(scores):
            scores = scores[step_starts]
            pairs = np.add.reduceat(pairs, step_starts)
            positives = np.add.reduceat(positives, step_starts)
    if len(scores):
        columns = [
            scores,
            np.append(scores[1:], np.inf),
            pairs,
            positives,
            positives / pairs,
        ]
        yield pa.record_batch(
            columns, ["from_score", "below_score", "pairs", "positives", "calibrated"]
        )


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Fit a least-squares isotonic regression of ``label`` on ``proba`` and return steps covering all scores.

    Pooling adjacent violators gives the same fit in any order, so range partitions are pooled independently
    and the few steps remaining from each are merged in a tree reduction.
    """
    steps = scored.groupBy(col("proba").alias("from_score")).agg(
        count("*").alias("pairs"), F.sum("label").alias("positives")
    )
    partition_counts = [num_shuffle_partitions(scored.sparkSession)]
    while partition_counts[-1] > 1:
        partition_counts.append(-(-partition_counts[-1] // MERGE_FAN_IN))
    for num_partitions in partition_counts:
        sorted_steps = steps.repartitionByRange(
            num_partitions, "from_score"
        ).sortWithinPartitions("from_score")
        steps = sorted_steps.mapInArrow(_pool_adjacent_violators, STEP_SCHEMA)
    return steps.withColumn(
        "from_score", expr("if(monotonically_increasing_id() = 0, 0D, from_score)")
    )


def _score_bucket(score_col: str) -> Column:
    return floor(least(score_col, lit(1.0)) * LOOKUP_BUCKETS)


def apply_calibration(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """Add a ``calibrated`` column with the value of the step containing ``proba``, or null if ``steps`` is empty."""
    bucketed = steps.withColumn(
        "_slice",
        explode(sequence(_score_bucket("from_score"), _score_bucket("below_score"))),
    )
    join_cond = (_score_bucket("proba") == col("_slice")) & expr(
        "proba >= from_score AND proba < below_score"
    )
    return scored.join(bucketed, join_cond, "left").select(
        *scored.columns, "calibrated"
    )
