"""Helpers for order-insensitive row comparison and query plan checks."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def parquet_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    disallowed_ops = [
        op
        for op in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if op in plan
    ]
    assert not disallowed_ops, f"the plan holds {disallowed_ops}"


def shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by a local-mode session."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()
