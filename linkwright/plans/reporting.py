"""Helpers for logging job metrics to the ``linkwright`` logger."""

from __future__ import annotations

import logging
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from linkwright.sources.stages import write_table

log = logging.getLogger("linkwright")

_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def report(title: str, **metrics: object) -> None:
    log.info(
        "%s: %s",
        title,
        ", ".join(f"{name}={value!r}" for name, value in metrics.items()),
    )


def log_rows(title: str, summary: DataFrame) -> None:
    """Log every row of a summary table in sorted order."""
    for row in summary.orderBy(summary.columns).toLocalIterator():
        report(title, **row.asDict())


def row_count(df: DataFrame) -> int:
    """Return the row count of a stored table, caching it to avoid recounting."""
    if df not in _row_counts:
        _row_counts[df] = df.count()
    return _row_counts[df]


def log_row_count(title: str, df: DataFrame) -> DataFrame:
    """Log the row count of a stored table and return the table unchanged."""
    report(title, rows=row_count(df))
    return df


def write_and_log_count(title: str, df: DataFrame, path: str) -> DataFrame:
    """Overwrite and return the table at ``path``, logging the row count observed on write to avoid an extra job."""
    observation = Observation()
    written_df = write_table(df.observe(observation, expr("count(*) AS rows")), path)
    _row_counts[written_df] = observation.get["rows"]
    return log_row_count(title, written_df)
