"""Fingerprints of input data and settings, used to check whether a stored result is still valid.

A fingerprint is a pre-aggregated sum of row hashes, so it is independent of row order, file layout, file names
and timestamps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from linkwright.defaults import MASTER_SOURCE, UNIT_KEYS


def fingerprint(*settings: object) -> str:
    """Return a SHA-256 digest of the settings, which may be numbers, strings, or tuples and dataclasses of them."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()


def row_hash(*columns: str) -> Column:
    """Return a 64-bit row hash. Spark's hash skips nulls, so values are first serialized to JSON with their names."""
    return xxhash64(to_json(struct(*columns)))


def _aggregate_fingerprint(digest: Column) -> Column:
    return concat_ws(":", count("*"), F.sum(digest.cast("decimal(28, 0)")))


def table_fingerprint(rows: DataFrame) -> str:
    """Fingerprint a table's column names and all its rows, including duplicates."""
    return fingerprint(
        rows.columns, rows.agg(_aggregate_fingerprint(row_hash("*"))).first()[0]
    )


def linkable_units(
    records: DataFrame, columns: Sequence[str], *settings: object
) -> DataFrame:
    """Return the ``size`` and ``fingerprint`` of each (noisy source, country) unit with both noisy and master records.

    The fingerprint covers the ids and ``columns`` of the unit's records and its country's master records, plus
    the ``settings``. Duplicate rows count once.
    """
    digests = records.filter("country IS NOT NULL").select(
        *UNIT_KEYS, row_hash("entity_id", *columns).alias("digest")
    )
    unit_summary = struct(
        count("*").alias("size"), _aggregate_fingerprint(col("digest")).alias("total")
    )
    master_summary = F.max(when(col("source") == MASTER_SOURCE, col("own"))).over(
        Window.partitionBy("country")
    )
    units = (
        digests.distinct()
        .groupBy(UNIT_KEYS)
        .agg(unit_summary.alias("own"))
        .withColumn("masters", master_summary)
        .filter(f"source != {MASTER_SOURCE} AND masters IS NOT NULL")
        .selectExpr(
            *UNIT_KEYS,
            "masters.size + own.size AS size",
            "masters.total || ' ' || own.total AS fingerprint",
        )
    )
    return extend_fingerprints(units, *settings)


def extend_fingerprints(units: DataFrame, *settings: object) -> DataFrame:
    """Extend each unit's fingerprint to cover the ``settings`` of a downstream stage."""
    return units.withColumn(
        "fingerprint", sha2(concat(lit(fingerprint(*settings)), "fingerprint"), 256)
    )


def filter_records_by_units(records: DataFrame, units: DataFrame) -> DataFrame:
    """Keep the records needed to link ``units``: their own records and their countries' master records."""
    units = units.select(UNIT_KEYS)
    return records.join(
        units.union(units.withColumn("source", lit(MASTER_SOURCE))),
        UNIT_KEYS,
        "left_semi",
    )
