"""Join large sets of pairs to their records without shuffling a full copy of the master record per pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from linkwright.functions.ids import hash_bucket
from linkwright.operators.normalize import attach_records, split_record_sides
from linkwright.session import default_parallelism

# Target size of the noisy records in one task's hash table.
BYTES_PER_TILE = 128 << 20

# If the noisy records are smaller than this, Spark chooses the join strategy, usually a broadcast join.
LEAST_TILED_BYTES = 32 << 20

# Minimum number of tasks that share one tile's pairs, each with its own replica of the tile.
TASKS_PER_TILE = 4


def attach_in_tiles(
    pairs: DataFrame, records: DataFrame, columns: Sequence[str], size: int
) -> DataFrame:
    """Return the same rows as ``attach_records``. ``size`` estimates the in-memory bytes of the noisy records' ``columns``.

    Noisy records are partitioned into the fewest tiles that each fit in a task. A master's pairs for one tile are adjacent
    in the shuffle, so compression keeps about one copy of the master per tile. A shuffle hash join avoids sorting them.
    """
    if size < LEAST_TILED_BYTES:
        return attach_records(pairs, records, columns)
    num_tiles = -(-size // BYTES_PER_TILE)
    num_replicas = max(
        TASKS_PER_TILE, -(-default_parallelism(records.sparkSession) // num_tiles)
    )

    def repartition_by_tile(df: DataFrame, salt: Column) -> DataFrame:
        task_id = hash_bucket(num_tiles, "o_id") * num_replicas + col("_copy")
        salted = df.withColumn("_copy", salt).select(
            *df.columns, task_id.alias("_task")
        )
        return salted.repartitionById(num_tiles * num_replicas, "_task")

    left, right = split_record_sides(records, columns)
    probe_side = repartition_by_tile(
        pairs.join(left, "s1_id"), hash_bucket(num_replicas, "s1_id")
    )
    build_side = repartition_by_tile(
        right, explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    return probe_side.join(build_side.hint("shuffle_hash"), ["_task", "o_id"]).drop(
        "_task"
    )
