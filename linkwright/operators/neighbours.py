"""Nearest-neighbour joins on unit vectors.

``queries`` has ``source, country, s1_id, embedding`` and ``pool`` has ``source, country, o_id,
embedding``; a query searches the pool rows with the same source and country. Scores are computed as matrix
products on tiles of bounded size, and each task emits only the top-k results per query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from linkwright.defaults import NOISY_SOURCES, PAIR_KEYS, TOP_NEIGHBOURS
from linkwright.functions.ids import hash_bucket
from linkwright.kernels.cells import nearest_in_cells
from linkwright.kernels.nearest import NEAREST_SCHEMA, SCORE_SCALE, nearest_in_tile
from linkwright.operators.blocking import FLAGS
from linkwright.operators.normalize import masters_of, noisy_of
from linkwright.operators.regions import POOL_KEY, REGION_KEY, split_regions
from linkwright.session import (
    get_parquet_codec,
    group_round_robin,
    eager_shuffle_cleanup,
    num_shuffle_partitions,
    spread,
    union_by_name,
)
from linkwright.sources.scratch import (
    materialize,
    materialize_small,
    create_scratch_folder,
    scratch_scope,
)

# Takes a query tile and a pool tile and returns rows matching ``NEAREST_SCHEMA``.
TileSearch = Callable[[pa.Table, pa.Table], pa.Table]

_QUERY_KEY = ["s1_id", *POOL_KEY]
_MAX_COST = 2 * SCORE_SCALE

# Number of partial result lists merged at a time for each query.
MERGE_FAN_IN = 256

# Minimum number of queries that justifies another replica of their pool.
MIN_QUERIES_PER_TILE = 1500

# Deep enough for any pool. A region still oversized after this many k-means splits is searched tile by tile.
MAX_SPLIT_DEPTH = 5

# Number of (query, pool tile) visits per wave. Each visit writes a partial result list to the shuffle files.
VISITS_PER_WAVE = 2_000_000


@dataclass(frozen=True)
class NeighbourSearch:
    """Search settings: neighbour count, tile and cell sizes, and target recall relative to exact search."""

    k: int = TOP_NEIGHBOURS
    queries_per_tile: int = 30_000
    pool_per_tile: int = 120_000
    pool_per_cell: int = 96
    target_recall: float = 0.96
    calibration_queries: int = 256


def queries_of(vectors: DataFrame, sources: Sequence[int] = NOISY_SOURCES) -> DataFrame:
    """Return one query row per master embedding and noisy source to search."""
    return masters_of(vectors).select(
        explode(lit(list(sources))).alias("source"),
        "country",
        col("entity_id").alias("s1_id"),
        "embedding",
    )


def pool_of(vectors: DataFrame) -> DataFrame:
    return noisy_of(vectors).selectExpr(*POOL_KEY, "entity_id AS o_id", "embedding")


def merge_top_k(neighbour_lists: DataFrame, k: int, max_lists: int) -> DataFrame:
    """Merge up to ``max_lists`` partial lists per query into a single top-``k`` list."""
    top_k = F.slice(sort_array(flatten(collect_list("nearest"))), 1, k).alias("nearest")
    while max_lists > 1:
        max_lists = -(-max_lists // MERGE_FAN_IN)
        branch = hash_bucket(max_lists, col("nearest")[0]["o_id"]).alias("branch")
        neighbour_lists = (
            neighbour_lists.groupBy(*_QUERY_KEY, branch).agg(top_k).drop("branch")
        )
    return neighbour_lists


def _assign_single_region(
    queries: DataFrame, pool: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        queries.selectExpr(
            *POOL_KEY, "0L AS region", "s1_id", "embedding", "true AS at_home"
        ),
        pool.selectExpr(*POOL_KEY, "0L AS region", "o_id", "embedding"),
    )


def plan_tilings(
    queries: DataFrame, pool: DataFrame, config: NeighbourSearch
) -> DataFrame:
    """Return each region's row counts (``queries``, ``count``) and tile counts (``query_tiles``, ``pool_tiles``)."""
    # Replicate a small pool to increase parallelism, as long as the replicas total no more than one tile.
    parallel_tiles_sql = f"least(queries DIV {MIN_QUERIES_PER_TILE}, {config.pool_per_tile} DIV greatest(count, 1))"
    combined = union_by_name(
        [
            queries.selectExpr(*REGION_KEY, "1 AS query"),
            pool.selectExpr(*REGION_KEY, "1 AS record"),
        ]
    )
    sizes = combined.groupBy(REGION_KEY).agg(
        count("query").alias("queries"), count("record").alias("count")
    )
    tilings = sizes.where(
        "queries > 0 AND count > 0 AND country IS NOT NULL"
    ).selectExpr(
        *REGION_KEY,
        "queries",
        "count",
        f"int(greatest(ceil(queries / {config.queries_per_tile}), {parallel_tiles_sql})) AS query_tiles",
        f"int(ceil(count / {config.pool_per_tile})) AS pool_tiles",
    )
    return materialize_small(tilings, "tilings")


def search_tiles(
    queries: DataFrame,
    pool: DataFrame,
    tilings: DataFrame,
    search_fn: TileSearch,
    region_metadata: DataFrame | None = None,
) -> DataFrame:
    """Return a partial ``nearest`` list for each query and each pool tile in its regions.

    If ``region_metadata`` is given, each region's row is added to every pool tile of that region.
    """
    num_partitions = num_shuffle_partitions(pool.sparkSession)

    def explode_tile_ids(side: str) -> Column:
        return expr(f"explode(sequence(0, {side}_tiles - 1)) AS {side}_tile")

    def assign_tiles(
        df: DataFrame, side: str, other_side: str, id_col: str
    ) -> DataFrame:
        tile_id = hash_bucket(col(f"{side}_tiles"), id_col).alias(f"{side}_tile")
        return df.join(tilings, REGION_KEY).select(
            *df.columns, tile_id, explode_tile_ids(other_side)
        )

    def group_by_tile_pair(df: DataFrame) -> GroupedData:
        slot = (
            hash_bucket(num_partitions, *REGION_KEY, "pool_tile") + col("query_tile")
        ) % num_partitions
        return group_round_robin(
            df.withColumn("slot", slot),
            "slot",
            num_partitions,
            *REGION_KEY,
            "query_tile",
            "pool_tile",
        )

    queries = assign_tiles(queries, "query", "pool", "s1_id")
    pool = assign_tiles(pool, "pool", "query", "o_id")
    if region_metadata is not None:
        replicas = region_metadata.join(tilings, REGION_KEY).select(
            *region_metadata.columns,
            explode_tile_ids("pool"),
            explode_tile_ids("query"),
        )
        pool = union_by_name([pool, replicas])
    return (
        group_by_tile_pair(queries)
        .cogroup(group_by_tile_pair(pool))
        .applyInArrow(search_fn, from_arrow_schema(NEAREST_SCHEMA))
    )


def _search_vectors(
    queries: DataFrame, pool: DataFrame, tilings: DataFrame, search_fn: TileSearch
) -> DataFrame:
    if "cost_to_beat" not in queries.columns:
        queries = queries.withColumn("cost_to_beat", lit(_MAX_COST))
    return search_tiles(queries.drop("at_home"), pool, tilings, search_fn)


def max_pool_tiles(tilings: DataFrame, group_cols: list[str]) -> int:
    return (
        tilings.groupBy(group_cols)
        .agg(F.sum("pool_tiles").alias("tiles"))
        .agg(F.max("tiles"))
        .first()[0]
        or 0
    )


def search_in_waves(
    queries: DataFrame,
    pool: DataFrame,
    tilings: DataFrame,
    config: NeighbourSearch,
    search_wave: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return the final neighbour lists by calling ``search_wave`` on each batch of queries and its tilings.

    Tile replicas and partial lists grow faster than the result, so large searches run in sequential batches (waves).
    Each wave writes its results and releases its intermediate data before the next starts.
    """
    spark = pool.sparkSession
    visits = expr("sum(queries * pool_tiles) AS visits")
    total_visits = tilings.agg(visits).first()[0] or 0
    num_waves = -(-total_visits // VISITS_PER_WAVE)
    if num_waves <= 1:
        return search_wave(queries, tilings)

    # Each wave covers a contiguous range of the sorted pools, so it reads few pools and all rows of its queries.
    visit_offset = F.sum("visits").over(Window.orderBy(POOL_KEY)) - col("visits")
    pool_offsets = materialize_small(
        tilings.groupBy(POOL_KEY).agg(visits).withColumn("earlier", visit_offset),
        "pools",
    )
    assigned_wave = expr(
        f"(earlier + pmod(xxhash64('wave', s1_id), visits)) DIV {-(-total_visits // num_waves)}"
    )
    output_path = create_scratch_folder(spark, "nearest")
    for wave_id in range(num_waves):
        wave_queries = (
            queries.join(pool_offsets, POOL_KEY)
            .where(assigned_wave == wave_id)
            .select(*queries.columns)
        )
        with scratch_scope(), eager_shuffle_cleanup(spark):
            neighbour_lists = search_wave(
                wave_queries, plan_tilings(wave_queries, pool, config)
            )
            neighbour_lists.write.parquet(
                output_path, "append", compression=get_parquet_codec(spark)
            )
    return spark.read.schema(from_arrow_schema(NEAREST_SCHEMA)).parquet(output_path)


def explode_neighbours(neighbour_lists: DataFrame) -> DataFrame:
    return neighbour_lists.selectExpr(
        *_QUERY_KEY, "posexplode(nearest) AS (place, entry)"
    ).selectExpr(
        "s1_id",
        "entry.o_id",
        *POOL_KEY,
        f"-entry.cost / {SCORE_SCALE} AS embed_score",
        "place + 1 AS neighbour_rank",
    )


def exact_neighbours(
    queries: DataFrame, pool: DataFrame, config: NeighbourSearch = NeighbourSearch()
) -> DataFrame:
    """Return each query's top ``k`` pool records by dot product rounded to 6 decimals, breaking ties by lowest id."""
    (queries, pool), k = _assign_single_region(queries, pool), config.k

    def search_wave(wave_queries: DataFrame, tilings: DataFrame) -> DataFrame:
        partial_lists = _search_vectors(
            wave_queries,
            pool,
            tilings,
            lambda query_tile, pool_tile: nearest_in_tile(query_tile, pool_tile, k),
        )
        return merge_top_k(partial_lists, k, max_pool_tiles(tilings, POOL_KEY))

    return explode_neighbours(
        search_in_waves(
            queries, pool, plan_tilings(queries, pool, config), config, search_wave
        )
    )


def approximate_neighbours(
    queries: DataFrame,
    pool: DataFrame,
    config: NeighbourSearch = NeighbourSearch(),
    output_ids: DataFrame | None = None,
) -> DataFrame:
    """Return exactly ``min(k, pool size)`` approximate nearest neighbours per query, with exact scores.

    Every pool, regardless of size, is clustered into k-means cells of about ``pool_per_cell`` records. A query
    probes the cells within a margin calibrated against exact search. Each task builds and searches
    the cells of one region, and pools are split into regions by the same method until each region fits
    in a task. A query searches its home (nearest) region first, then the others only for better results.

    If ``output_ids`` is given, all queries still run, but only results for its ``s1_id`` values are stored and returned.
    """
    settings = (
        config.k,
        config.pool_per_cell,
        config.target_recall,
        config.calibration_queries,
    )

    def search_cells(query_tile: pa.Table, pool_tile: pa.Table) -> pa.Table:
        return nearest_in_cells(query_tile, pool_tile, *settings)

    queries, pool = _assign_single_region(queries, pool)
    tilings, split_depth = plan_tilings(queries, pool, config), 0
    while (
        max_region_tiles := max_pool_tiles(tilings, REGION_KEY)
    ) > 1 and split_depth < MAX_SPLIT_DEPTH:
        split_depth += 1
        # Halve the allowed recall loss at each level, so all splits together lose less than the cell search.
        recall = 1 - (1 - config.target_recall) / 2**split_depth
        oversized_regions = tilings.where("pool_tiles > 1")
        with eager_shuffle_cleanup(pool.sparkSession):
            queries, pool = split_regions(
                queries,
                pool,
                oversized_regions,
                config.k,
                recall,
                config.calibration_queries,
            )
        tilings = plan_tilings(queries, pool, config)

    def search_wave(wave_queries: DataFrame, tilings: DataFrame) -> DataFrame:
        if not split_depth:
            return _search_vectors(wave_queries, pool, tilings, search_cells)
        home_queries = wave_queries.where("at_home")
        secondary_queries = wave_queries.where("NOT at_home")
        home_results = _search_vectors(
            home_queries, pool, plan_tilings(home_queries, pool, config), search_cells
        )
        home_results = materialize(
            merge_top_k(home_results, config.k, max_region_tiles), "nearest"
        )
        cost_thresholds = home_results.selectExpr(
            *_QUERY_KEY,
            f"nvl(get(nearest.cost, {config.k - 1}), {_MAX_COST}) AS cost_to_beat",
        )
        secondary_results = _search_vectors(
            secondary_queries.join(cost_thresholds, _QUERY_KEY),
            pool,
            tilings,
            search_cells,
        )
        return merge_top_k(
            union_by_name([home_results, secondary_results]),
            config.k,
            max_pool_tiles(tilings, POOL_KEY) + 1,
        )

    def search_and_filter_wave(
        wave_queries: DataFrame, tilings: DataFrame
    ) -> DataFrame:
        return search_wave(wave_queries, tilings).join(output_ids, "s1_id", "left_semi")

    return explode_neighbours(
        search_in_waves(
            queries,
            pool,
            tilings,
            config,
            search_wave if output_ids is None else search_and_filter_wave,
        )
    )


def hybrid_candidates(token_candidates: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Merge token candidates and embedding neighbours, flagging which blocking methods found each pair."""
    group_keys = [*PAIR_KEYS, "source"]
    candidates = union_by_name(
        [
            token_candidates.select(*group_keys, *FLAGS),
            neighbours.selectExpr(*group_keys, "1 AS by_embedding", "embed_score"),
        ]
    )
    flags = [
        expr(f"max(nvl({flag}, 0)) AS {flag}") for flag in (*FLAGS, "by_embedding")
    ]
    # Each method emits distinct pairs and few per master, so map-side aggregation would not reduce the shuffle.
    return (
        spread(candidates, "s1_id")
        .groupBy(group_keys)
        .agg(*flags, F.max("embed_score").alias("embed_score"))
    )
