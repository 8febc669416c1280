"""Compute pair features at scale without building a joined row of text fields for each pair.

Pairs are shuffled twice, in bundles: first to a master tile, where one copy of each referenced master is added to the
bundle, then to a tile of noisy records. Each noisy record is shuffled once, and each master at most once per pair and
typically once per tile. A task keeps its tile in memory and streams the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from linkwright.functions.ids import hash_bucket
from linkwright.kernels.bundles import (
    BUNDLE_SCHEMA,
    bundle,
    split_by_task,
    batch_by_size,
    read_task_bundles,
)
from linkwright.operators.normalize import masters_of, noisy_of
from linkwright.session import default_parallelism

# Target tile size, measured in the row format used by joins. The columnar form takes less than half of this.
BYTES_PER_TILE = 192 << 20

# Number of pairs aligned with their records at a time.
PAIRS_PER_STEP = 1 << 16

# Takes row-aligned tables of pairs, masters and noisy records, and returns the new columns by name.
PairFeatureFn = Callable[[pa.Table, pa.Table, pa.Table], dict[str, pa.Array]]


def _bundle_rows(rows: DataFrame, key: str, tasks: int, kind: str) -> DataFrame:
    """Pack rows into bundles of ``kind`` ('pairs' or 'records'), assigned to tasks by the hash of ``key``."""

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_size(
            (pa.Table.from_batches([batch]),) for batch in batches
        ):
            for task_id, task_rows in split_by_task(
                pa.concat_tables(table for (table,) in chunk), "_task"
            ):
                yield bundle(task_id, **{kind: task_rows})

    keyed = rows.where(col(key).isNotNull()).withColumn(
        "_task", hash_bucket(tasks, key)
    )
    return keyed.mapInArrow(bundle_batches, from_arrow_schema(BUNDLE_SCHEMA))


def _copartition_records_and_pairs(
    records: DataFrame, pairs: DataFrame, tasks: int
) -> DataFrame:
    return (
        records.union(pairs)
        .repartitionById(tasks, "_task")
        .sortWithinPartitions(col("pairs").isNotNull())
    )


def _join_master_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for masters, chunk in read_task_bundles(batches, "s1_id"):
        pairs = pa.concat_tables(table for (table,) in chunk)
        pair_indices, master_indices = masters.find(pairs["s1_id"])
        order = np.argsort(master_indices, kind="stable")
        pairs = (
            pairs.drop_columns("s1_id")
            .take(pair_indices[order])
            .append_column("_master", pa.array(master_indices[order]))
        )
        for task_id, task_pairs in split_by_task(pairs, "_tile"):
            unique_indices, counts = np.unique(
                task_pairs["_master"].to_numpy(), return_counts=True
            )
            yield bundle(
                task_id,
                task_pairs.drop_columns("_master"),
                masters.rows.take(unique_indices).append_column("_pairs", [counts]),
            )


def compute_in_bundles(
    pairs: DataFrame,
    records: DataFrame,
    sizes: Sequence[int],
    feature_fn: PairFeatureFn,
    schema: StructType,
) -> DataFrame:
    """Apply ``feature_fn`` to the pairs ``attach_records`` would return, selecting pair and feature columns by ``schema``.

    ``sizes`` holds the estimated sizes in bytes of the master and noisy records, in the row format used by joins.
    """
    parallelism = default_parallelism(records.sparkSession)
    arrow_schema = to_arrow_schema(schema)
    num_master_tiles, num_noisy_tiles = (
        parallelism * max(-(-size // (BYTES_PER_TILE * parallelism)), 1)
        for size in sizes
    )

    def compute_tile_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for noisy, chunk in read_task_bundles(batches, "o_id"):
            chunk_pairs, masters = (
                pa.concat_tables(tables).combine_chunks() for tables in zip(*chunk)
            )
            pair_indices, noisy_indices = noisy.find(chunk_pairs["o_id"])
            master_indices = np.repeat(
                np.arange(len(masters)), masters["_pairs"].to_numpy()
            )[pair_indices]
            for start in range(0, len(pair_indices), PAIRS_PER_STEP):
                step = slice(start, start + PAIRS_PER_STEP)
                step_pairs = chunk_pairs.take(pair_indices[step])
                step_masters = masters.take(master_indices[step])
                columns = dict(
                    zip(step_pairs.column_names, step_pairs.columns),
                    s1_id=step_masters["s1_id"],
                )
                columns |= feature_fn(
                    step_pairs, step_masters, noisy.rows.take(noisy_indices[step])
                )
                yield from pa.table(
                    [columns[name] for name in arrow_schema.names], arrow_schema.names
                ).cast(arrow_schema).to_batches()

    master_bundles, noisy_bundles = (
        _bundle_rows(
            select_side(records).drop("source").withColumnRenamed("entity_id", key),
            key,
            tasks,
            "records",
        )
        for select_side, key, tasks in (
            (masters_of, "s1_id", num_master_tiles),
            (noisy_of, "o_id", num_noisy_tiles),
        )
    )
    pair_bundles = _bundle_rows(
        pairs.withColumn("_tile", hash_bucket(num_noisy_tiles, "o_id")),
        "s1_id",
        num_master_tiles,
        "pairs",
    )
    with_masters = _copartition_records_and_pairs(
        master_bundles, pair_bundles, num_master_tiles
    ).mapInArrow(_join_master_records, from_arrow_schema(BUNDLE_SCHEMA))
    return _copartition_records_and_pairs(
        noisy_bundles, with_masters, num_noisy_tiles
    ).mapInArrow(compute_tile_features, schema)
