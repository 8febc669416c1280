"""Weekly score snapshots and pair status history across published versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, nullif, row_number, struct, trunc

from linkwright.defaults import PAIR_KEYS
from linkwright.session import spread


def weekly_scores(score_log: DataFrame) -> DataFrame:
    """Return each pair's latest ``proba`` for every ``week`` it was scored, valid ``until`` its next scored week.

    A week is identified by its Monday. Timestamp ties go to the highest score; rows with no score or timestamp
    are ignored. Data is partitioned by pair, so master records with many pairs do not cause skew.
    """
    scored = spread(score_log.dropna(subset=["proba", "scored_at"]), *PAIR_KEYS)
    return (
        scored.groupBy(
            *PAIR_KEYS, trunc(col("scored_at").cast("date"), "week").alias("week")
        )
        .agg(F.max(struct("scored_at", "proba"))["proba"].alias("proba"))
        .withColumn(
            "until", lead("week").over(Window.partitionBy(PAIR_KEYS).orderBy("week"))
        )
    )


def build_status_intervals(decisions: DataFrame, latest_version: int) -> DataFrame:
    """Return one row per pair and run of consecutive versions with the same ``status`` ('match' or 'candidate').

    ``decisions`` holds a pair's ``is_match`` for each ``version`` that contains it. An interval spans
    ``from_version`` to ``to_version`` inclusive; ``to_version`` is null if it would be ``latest_version``.
    """
    run_id = col("version") - row_number().over(
        Window.partitionBy(*PAIR_KEYS, "is_match").orderBy("version")
    )
    return (
        decisions.withColumn("run", run_id)
        .groupBy(*PAIR_KEYS, "is_match", "run")
        .agg(
            F.min("version").alias("from_version"),
            nullif(F.max("version"), lit(latest_version)).alias("to_version"),
        )
        .selectExpr(
            *PAIR_KEYS,
            "from_version",
            "to_version",
            "if(is_match, 'match', 'candidate') AS status",
        )
    )
