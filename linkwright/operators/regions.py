"""Partition a vector pool that is too large for one task into regions (coarse k-means cells).

Each split produces a bounded number of child regions, with centroids fitted on a bounded sample, so
task and broadcast sizes do not grow with the pool. Each record is assigned to its nearest child region, and each
query to every child region within a calibrated margin.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import col, pmod, row_number, xxhash64

from linkwright.functions.ids import hash_bucket
from linkwright.kernels.arrays import spans, start_offsets, to_matrix
from linkwright.kernels.cells import Cells, calibrate_margin, build_cells
from linkwright.session import spread, union_by_name, run_concurrently
from linkwright.sources.scratch import materialize

POOL_KEY = ["source", "country"]
REGION_KEY = [*POOL_KEY, "region"]

REGIONS_PER_SPLIT = 256
SAMPLES_PER_SPLIT = 30_000

_REGION_MAP_SCHEMA = "source int, country string, region long, centres array<float>, sizes array<long>, margin double"


def split_regions(
    queries: DataFrame,
    pool: DataFrame,
    oversized_regions: DataFrame,
    k: int,
    recall: float,
    num_calibration_queries: int,
) -> list[DataFrame]:
    """Split ``oversized_regions`` and return the updated queries and pool, with reassigned rows materialised.

    ``oversized_regions`` holds each region's record ``count``, ``query_tiles`` and ``pool_tiles``. Each is split
    into about two child regions per pool tile. A query keeps its ``at_home`` flag only in the nearest child.
    """
    affected_records = pool.join(oversized_regions, REGION_KEY, "left_semi")
    affected_queries = queries.join(oversized_regions, REGION_KEY, "left_semi")
    region_maps = materialize(
        _fit_region_maps(
            affected_queries,
            affected_records,
            oversized_regions,
            k,
            recall,
            num_calibration_queries,
        ),
        "region-maps",
    )

    def assign_records(rows: pa.Table, region_map: pa.Table) -> pa.Table:
        rows = _cap_duplicate_vectors(rows, k)
        return _assign_child_regions(
            rows, _load_cells(region_map).home(to_matrix(rows["embedding"]))
        )

    def assign_queries(rows: pa.Table, region_map: pa.Table) -> pa.Table:
        query_indices, child_indices, ranks = _load_cells(region_map).probe(
            to_matrix(rows["embedding"]), k
        )
        rows = _assign_child_regions(rows.take(query_indices), child_indices)
        return rows.drop_columns("at_home").append_column(
            "at_home", pc.and_(rows["at_home"], ranks == 0)
        )

    def reassign_regions(
        all_rows: DataFrame,
        affected_rows: DataFrame,
        id_col: str,
        tile_count_col: str,
        assign_fn: Callable,
    ) -> DataFrame:
        tiled_rows = affected_rows.join(oversized_regions, REGION_KEY).select(
            *affected_rows.columns,
            hash_bucket(col(tile_count_col), id_col).alias("tile"),
        )
        replicated_maps = region_maps.join(oversized_regions, REGION_KEY).selectExpr(
            *region_maps.columns, f"explode(sequence(0, {tile_count_col} - 1)) AS tile"
        )
        reassigned = (
            _group_for_cogroup(tiled_rows, "tile")
            .cogroup(_group_for_cogroup(replicated_maps, "tile"))
            .applyInArrow(
                lambda tile, region_map: (
                    assign_fn(tile, region_map) if len(tile) else tile
                ).drop_columns("tile"),
                affected_rows.schema,
            )
        )
        return union_by_name(
            [
                all_rows.join(oversized_regions, REGION_KEY, "left_anti"),
                materialize(reassigned, "regions"),
            ]
        )

    return run_concurrently(
        pool.sparkSession,
        lambda: reassign_regions(
            queries, affected_queries, "s1_id", "query_tiles", assign_queries
        ),
        lambda: reassign_regions(
            pool, affected_records, "o_id", "pool_tiles", assign_records
        ),
    )


def _group_for_cogroup(df: DataFrame, *keys: str) -> GroupedData:
    """Group by region and ``keys``, re-aliasing columns so Spark can cogroup DataFrames with shared lineage."""
    return spread(df.toDF(*df.columns), *REGION_KEY, *keys).groupBy(*REGION_KEY, *keys)


def _cap_duplicate_vectors(records: pa.Table, k: int) -> pa.Table:
    """Keep at most ``k`` records per distinct vector: no query needs more, and splitting cannot separate duplicates."""
    records = records.sort_by("o_id")
    vectors = np.ascontiguousarray(to_matrix(records["embedding"]))
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, vector_ids, counts = np.unique(
        vector_bytes, return_inverse=True, return_counts=True
    )
    return records.take(
        vector_ids.argsort(kind="stable")[
            spans(start_offsets(counts), np.minimum(counts, k))
        ]
    )


def _fit_region_maps(
    queries: DataFrame,
    records: DataFrame,
    oversized_regions: DataFrame,
    k: int,
    recall: float,
    num_calibration_queries: int,
) -> DataFrame:
    """Fit the ``Cells`` used to split each region and return one row per region."""

    def fit_region(sample: pa.Table, calibration_queries: pa.Table) -> pa.Table:
        points = to_matrix(sample.sort_by("o_id")["embedding"])
        cells, order = build_cells(
            points, min(2 * sample["pool_tiles"][0].as_py(), REGIONS_PER_SPLIT)
        )
        if len(calibration_queries):
            # Scale k by the sampling fraction, since the sample holds only that share of a query's neighbours.
            sampled_k = min(
                max(k * len(sample) // sample["count"][0].as_py(), 1), len(sample)
            )
            cells = calibrate_margin(
                cells,
                points[order],
                to_matrix(calibration_queries["embedding"]),
                sampled_k,
                recall,
            )
        fitted = {
            "centres": [cells.centres.ravel()],
            "sizes": [cells.sizes],
            "margin": [cells.margin],
        }
        return pa.table({**{name: sample[name][:1] for name in REGION_KEY}, **fitted})

    sample = records.join(oversized_regions, REGION_KEY).filter(
        pmod(xxhash64("region", "o_id"), "count") < SAMPLES_PER_SPLIT
    )
    sample_rank = row_number().over(
        Window.partitionBy(REGION_KEY).orderBy(xxhash64("region", "s1_id"))
    )
    calibration_queries = queries.filter(
        "exists(embedding, part -> part != 0)"
    ).withColumn("place", sample_rank)
    calibration_queries = calibration_queries.filter(
        col("place") <= num_calibration_queries
    )
    return (
        _group_for_cogroup(sample)
        .cogroup(_group_for_cogroup(calibration_queries))
        .applyInArrow(fit_region, _REGION_MAP_SCHEMA)
    )


def _load_cells(region_map: pa.Table) -> Cells:
    centres, sizes = (
        region_map[name][0].values.to_numpy() for name in ("centres", "sizes")
    )
    return Cells(
        centres.reshape(len(sizes), -1), sizes, region_map["margin"][0].as_py()
    )


def _assign_child_regions(rows: pa.Table, child_indices: np.ndarray) -> pa.Table:
    """Replace ``region`` with the child region id, using heap-style numbering to keep ids unique."""
    region_ids = rows["region"].to_numpy() * REGIONS_PER_SPLIT + child_indices + 1
    return rows.drop_columns("region").append_column("region", pa.array(region_ids))
