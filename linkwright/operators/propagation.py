"""Propagate known matches across noisy records that share an exact name or address."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from linkwright.kernels.graphs import propagate_master_ids
from linkwright.operators.components import EDGES_PER_TASK, split_by_component_size
from linkwright.session import join_summary
from linkwright.sources.scratch import AppendableTable, materialize

# A value shared by more records than this indicates a chain or an office block rather than a single business.
MAX_RECORDS_PER_LINK = 40

_SCHEMA = "o_id string, s1_id string, hops int"


def exact_value_links(
    noisy: DataFrame, max_records_per_link: int = MAX_RECORDS_PER_LINK
) -> DataFrame:
    """Return ``entity_id, link`` for core names and addresses shared by 2 to ``max_records_per_link`` records in a country."""
    join_keys = ["value", "field", "country"]
    values = noisy.selectExpr(
        "entity_id",
        "country",
        "stack(2, 'name:', name_normalized_core, 'address:', addr_normalized_full) AS (field, value)",
    ).filter("country IS NOT NULL AND value != ''")
    links = values.groupBy(join_keys).agg(
        F.count("*").alias("holders"), F.min("entity_id").alias("first")
    )
    shared_values = join_summary(
        values, links.filter(col("holders").between(2, max_records_per_link)), join_keys
    )
    return shared_values.select("entity_id", concat("field", "first").alias("link"))


def _expand_frontier(
    members: DataFrame, frontier: DataFrame, previous_frontier: DataFrame
) -> DataFrame:
    """Return unvisited records one hop from ``frontier``. Visited neighbours can only be in it or ``previous_frontier``."""
    link_masters = (
        members.join(frontier, "o_id")
        .groupBy("link")
        .agg(F.min("s1_id").alias("s1_id"))
    )
    neighbours = (
        members.join(link_masters, "link")
        .groupBy("o_id")
        .agg(F.min("s1_id").alias("s1_id"))
    )
    return neighbours.join(frontier.union(previous_frontier), "o_id", "left_anti")


def _unvisited_link_members(
    members: DataFrame, visited: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Return the members of links with no ``visited`` record, adding the master id for those on the ``frontier``."""
    unvisited_links = members.join(
        members.join(visited, "o_id", "left_semi"), "link", "left_anti"
    )
    return materialize(
        unvisited_links.join(frontier.drop("hops"), "o_id", "left"), "members"
    )


def _finish(components: DataFrame, hops: int) -> DataFrame:
    return components.groupBy("part").applyInArrow(
        lambda edges: propagate_master_ids(edges, hops), _SCHEMA
    )


def propagate_matches(
    matches: DataFrame, noisy: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each noisy record reachable from a match, with its minimum ``hops`` and the lowest master id at that distance.

    The breadth-first search joins and stores only newly reached records at each hop. After hops 1, 2, 4 and so on, visited
    links are pruned, splitting the graph into components. Components that fit in one task are fully traversed there.
    """
    reached = AppendableTable(matches.sparkSession, "reached", _SCHEMA)
    seeds = matches.groupBy("o_id").agg(
        F.min("s1_id").alias("s1_id"), lit(0).alias("hops")
    )
    previous_frontier = frontier = reached.add(
        seeds.join(noisy.selectExpr("entity_id AS o_id"), "o_id", "left_semi")
    )
    members = materialize(exact_value_links(noisy).toDF("o_id", "link"), "members")
    for hops in count(1):
        previous_frontier, frontier = frontier, reached.add(
            _expand_frontier(members, frontier, previous_frontier).withColumn(
                "hops", lit(hops)
            )
        )
        if frontier.isEmpty():
            break
        if hops.bit_count() == 1:
            remaining_members = _unvisited_link_members(
                members, reached.read().filter(col("hops") < hops), frontier
            )
            small_components, large_components = split_by_component_size(
                remaining_members, "o_id", "link", edges_per_task
            )
            reached.add(_finish(small_components, hops))
            if large_components is None:
                break
            members = large_components.select("o_id", "link")
    return reached.read()
