"""Registry of the built-in queries and, where available, their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from linkwright.queries import (
    candidates,
    decisions,
    features,
    matchers,
    records,
    scores,
    streams,
    upkeep,
    vectors,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            records,
            candidates,
            features,
            matchers,
            vectors,
            scores,
            decisions,
            streams,
            upkeep,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return reference DuckDB SQL over the input tables, keyed by query name. Tests use it to verify query results."""
    sql_dir = resources.files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sorted(sql_dir.iterdir(), key=str)
    }
