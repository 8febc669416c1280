"""SparkSession setup and helpers for partitioning, concurrency and configuration."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from functools import reduce
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write country partitions without sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Stages and micro-batches repeat the same operations, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state only grows, so keep it on disk rather than on the heap and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of active contexts using each (session, setting) pair applied by ``setting_default``.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("linkwright")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
        default_parallelism(spark),
    )


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ``rows`` into the full number of shuffle partitions, by ``keys`` if given.

    Adaptive query execution (AQE) sizes partitions by bytes, which leaves cores idle when rows are
    small but expensive to process.
    """
    return rows.repartition(num_shuffle_partitions(rows.sparkSession), *keys)


def group_round_robin(
    rows: DataFrame, id_column: str, num_partitions: int, *keys: str
) -> GroupedData:
    """Group by ``id_column`` and ``keys``, assigning IDs to partitions round-robin to avoid skew from hashing.

    The columns get new expression IDs, which Spark needs to cogroup two DataFrames with shared lineage.
    """
    return (
        rows.toDF(*rows.columns)
        .repartitionById(num_partitions, id_column)
        .groupBy(id_column, *keys)
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate on its grouping keys so that Spark can split a skewed key across tasks.

    AQE optimizes skewed joins only when both sides come directly from a shuffle. Rebuilding the
    summary's columns hides its existing partitioning and forces a separate shuffle, whose statistics
    also tell Spark whether the summary is small enough to broadcast.
    """
    return rows.join(summary.selectExpr("inline(array(struct(*)))"), keys, how)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` on a few independent items concurrently and return the results in input order."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)


@contextmanager
def setting_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily apply a SQL setting, unless the user has already set it.

    The setting is reference-counted across concurrent jobs: the first context sets it and the last to exit unsets it.
    """
    with _setting_ref_counts_lock:
        if not _setting_ref_counts[spark, key] and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            _setting_ref_counts[spark, key] = 0
        if is_managed := (spark, key) in _setting_ref_counts:
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _setting_ref_counts_lock:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a job's shuffle files when it ends instead of waiting for GC."""
    return setting_default(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec for large tables, or zstd, which compresses IDs better than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
