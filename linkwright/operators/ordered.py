"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from linkwright.session import num_shuffle_partitions
from linkwright.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column | str],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``.

    A plain window would sort a whole group in one task. Instead, this range-partitions the rows evenly,
    sums each partition independently, and adds the totals of the preceding partitions. Values in
    ``group_cols`` must not be null, and ``order`` must have no ties within a group.
    """
    partitioned = df.repartitionByRange(
        num_shuffle_partitions(df.sparkSession), *group_cols, *order
    )
    # Range bounds are sampled, so materialise the rows to keep partition ids stable across retries.
    partitioned = materialize(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    )
    range_keys = [*group_cols, "_range"]

    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(range_keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *range_keys,
            *(
                coalesce(F.sum(name).over(offset_window), lit(0)).alias(name)
                for name in totals
            ),
        )
    )
    running_window = (
        Window.partitionBy(range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(offsets, range_keys).select(
        *df.columns,
        *(
            (col(name) + F.sum(value).over(running_window)).alias(name)
            for name, value in totals.items()
        ),
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    return with_running_totals(df, group_cols, order, {"position": lit(1)})
