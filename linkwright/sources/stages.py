"""Parquet stage outputs: full overwrites, per-source overwrites, and resumable writes by source and country."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    floor,
    lit,
    struct,
    substring,
    url_encode,
    xxhash64,
)

from linkwright.defaults import NOISY_SOURCES, UNIT_KEYS
from linkwright.session import get_parquet_codec, create_local_df
from linkwright.sources import files
from linkwright.sources.scratch import materialize_small

_PARTITION_COLUMNS = ["source", "country_key"]
_COMMIT_LOG_SCHEMA = (
    "source int, country string, run int, rows bigint, fingerprint string"
)

# A run commits after each 1/COMMITS_PER_RUN of its work or RECORDS_PER_COMMIT records, whichever comes first.
COMMITS_PER_RUN = 4
RECORDS_PER_COMMIT = 20_000_000


def country_key(country: Column) -> Column:
    """Build a path-safe partition value for a country. The original value stays in its own column.

    If used directly as a partition value, the empty string would be read back as null, ``01`` as a number,
    and ``us`` would collide with ``US`` on case-insensitive file systems. The hash keeps them distinct.
    """
    return concat_ws(
        "-", substring(url_encode(country), 1, 32), F.hex(xxhash64(country))
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    writer = df.write.options(
        partitionOverwriteMode="static", compression=get_parquet_codec(df.sparkSession)
    )
    writer.parquet(path, "overwrite", list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_per_source(
    df: DataFrame, path: str, sources: Sequence[int] = NOISY_SOURCES
) -> DataFrame:
    """Overwrite the output for ``sources``, partitioned by country if that column exists, and read it back."""
    output_df, partition_columns = df, []
    if "country" in df.columns:
        output_df = df.withColumn("country_key", country_key(col("country")))
        partition_columns = ["country_key"]
    if len(sources) > 1:
        multi_source_df = write_table(output_df, path, ["source", *partition_columns])
        # Write a success marker per source. Overwriting a single source removes its marker until that write completes.
        for source in sources:
            files.write_bytes(df.sparkSession, f"{path}/source={source}/_SUCCESS", b"")
        return multi_source_df.select(*df.columns)
    single_source_df = write_table(
        output_df.drop("source"), f"{path}/source={sources[0]}", partition_columns
    )
    return single_source_df.withColumn("source", lit(sources[0])).select(*df.columns)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_local_df(spark, [], schema)
    )


class UnitStore:
    """A table with resumable writes, tracked per *unit*: one (source, country) partition.

    A unit is committed once it appears in the commit log (``ledger``), which happens only after its rows are
    written. Partial output is therefore never treated as complete, and empty units are not recomputed.
    The log also stores a fingerprint of each unit's inputs. When it changes, the unit is invalidated
    before its files are modified, so readers never see stale or partially overwritten rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        commits: int = COMMITS_PER_RUN,
    ):
        self.spark = spark
        self.schema = schema
        self.commits = commits
        self.rows_path = f"{path}/rows"
        self.ledger_path = f"{path}/ledger"

    def ledger(self) -> DataFrame:
        """Return the latest log entry per committed unit: its ``run``, row count (``rows``) and ``fingerprint``."""
        # An entry with a null fingerprint is a tombstone. It sorts before a commit of the unit in the same run.
        latest = (
            self._entries()
            .groupBy(UNIT_KEYS)
            .agg(F.max(struct("run", "fingerprint", "rows")).alias("last"))
        )
        return latest.select(
            *UNIT_KEYS, "last.run", "last.rows", "last.fingerprint"
        ).filter("fingerprint IS NOT NULL")

    def _entries(self) -> DataFrame:
        return read_if_present(self.spark, self.ledger_path, _COMMIT_LOG_SCHEMA)

    def _stored(self) -> DataFrame:
        return read_if_present(
            self.spark,
            self.rows_path,
            f"{self.schema}, stamp bigint, country_key string",
        )

    def read(self, country: str | None = None) -> DataFrame:
        """Read the rows of committed units, pruning partitions to ``country`` if given."""
        partition_filter = (
            lit(True)
            if country is None
            else col("country_key") == country_key(lit(country))
        )
        return self._finished_rows(self.ledger(), partition_filter)

    def read_units(self, units: DataFrame) -> DataFrame:
        """Read the committed rows of ``units``, scanning only their partitions."""
        partition_keys = units.agg(
            collect_set(concat_ws("/", "source", country_key(col("country"))))
        ).first()[0]
        commit_log = self.ledger().join(units, UNIT_KEYS, "left_semi")
        return self._finished_rows(
            commit_log, concat_ws("/", *_PARTITION_COLUMNS).isin(partition_keys)
        )

    def _finished_rows(
        self, commit_log: DataFrame, partition_filter: Column
    ) -> DataFrame:
        df = self._stored().filter(partition_filter)
        return df.join(commit_log.filter("rows > 0"), UNIT_KEYS, "left_semi").drop(
            "stamp", "country_key"
        )

    def write_rows(self, df: DataFrame) -> DataFrame:
        """Overwrite the partitions present in ``df`` without committing their units, and return the written rows.

        A write timestamp distinguishes these rows from any that an interrupted run left in a unit that is now empty.
        """
        write_timestamp = time.time_ns()
        output_df = df.withColumns(
            {"stamp": lit(write_timestamp), "country_key": country_key(col("country"))}
        )
        writer = output_df.write.options(
            partitionOverwriteMode="dynamic", compression=get_parquet_codec(self.spark)
        )
        writer.parquet(self.rows_path, "overwrite", _PARTITION_COLUMNS)
        return self._stored().filter(col("stamp") == write_timestamp)

    def pending(self, units: DataFrame) -> DataFrame:
        """Return the units that are not committed with their current ``fingerprint``."""
        return units.join(self.ledger(), [*UNIT_KEYS, "fingerprint"], "left_anti")

    def complete(
        self,
        units: DataFrame,
        compute: Callable[[DataFrame], DataFrame],
        sources: Sequence[int] = NOISY_SOURCES,
    ) -> int:
        """Compute and commit the pending ``units``, and return the number of units processed.

        ``units`` must list every current unit of ``sources``; other units of those sources are invalidated. Units are
        processed in key order, in groups of roughly equal total ``size``, so small units share a job and a large one
        ends its group. ``compute`` is called once per group, and each group is committed before the next starts, so
        an interruption loses only the group in progress.
        """
        run_id = 1
        if files.exists(self.spark, self.ledger_path):
            run_id += self._entries().agg(F.max("run")).first()[0] or 0
            stale = (
                self.ledger()
                .filter(col("source").isin(*sources))
                .join(units, [*UNIT_KEYS, "fingerprint"], "left_anti")
            )
            if not (stale := materialize_small(stale, "stale-units")).isEmpty():
                self._enter(
                    stale.selectExpr(
                        *UNIT_KEYS, "0L AS rows", "string(NULL) AS fingerprint"
                    ),
                    run_id,
                )
        pending = materialize_small(self.pending(units), "pending-units")
        num_pending, total_size = pending.agg(count("*"), F.sum("size")).first()
        if not num_pending:
            return 0
        preceding_size = F.sum("size").over(Window.orderBy(UNIT_KEYS)) - col("size")
        commit_size = min(max(total_size, 1) / self.commits, RECORDS_PER_COMMIT)
        grouped = materialize_small(
            pending.withColumn("group", floor(preceding_size / commit_size)),
            "unit-groups",
        )
        for (group_id,) in sorted(grouped.select("group").distinct().collect()):
            group = grouped.filter(col("group") == group_id)
            self._finish(
                group,
                self.write_rows(
                    compute(group.select(UNIT_KEYS)).join(group, UNIT_KEYS, "left_semi")
                ),
                run_id,
            )
        return num_pending

    def _finish(self, units: DataFrame, written_df: DataFrame, run_id: int) -> None:
        keyed_units = units.withColumn("country_key", country_key(col("country")))
        entries = keyed_units.join(
            written_df.groupBy(_PARTITION_COLUMNS).count(), _PARTITION_COLUMNS, "left"
        )
        self._enter(
            entries.selectExpr(*UNIT_KEYS, "nvl(count, 0) AS rows", "fingerprint"),
            run_id,
        )

    def _enter(self, entries: DataFrame, run_id: int) -> None:
        entries.withColumn("run", lit(run_id)).coalesce(1).write.parquet(
            self.ledger_path, "append"
        )
