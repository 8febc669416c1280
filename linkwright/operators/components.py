"""Connected components for graphs with high-degree nodes and long paths."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from linkwright.functions.ids import hash_bucket
from linkwright.kernels.graphs import label_components
from linkwright.session import join_summary
from linkwright.sources.scratch import materialize

# Maximum number of edges in a connected component processed by a single task.
EDGES_PER_TASK = 250_000


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose each node's representative as the minimum of the node and its neighbours.

    The first iteration orders by id, which contracts star graphs. Each later one uses a new random order.
    """

    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(iteration)) if iteration else lit(0),
            col(node_col).alias("id"),
        )

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    return symmetric_edges.groupBy("node").agg(
        F.min(least(sort_key("node"), sort_key("other")))["id"].alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("a", "a_leader"), "a")
        .join(representatives.toDF("b", "b_leader"), "b")
        .filter("a_leader != b_leader")
        .selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        .distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a two-column edge table with its ``component``, identified by one of its node ids.

    Uses randomised contraction: each iteration merges nodes into neighbours, shrinking the graph by a
    constant factor regardless of its diameter. An iteration is one pre-aggregated minimum and two joins, so
    adjacency lists are never collected. Contraction stops once the remaining edges fit in one task.
    """
    edges = materialize(edges.toDF("a", "b"), "edges")
    contractions = []
    for iteration in count():
        contractions.append(
            materialize(_choose_representatives(edges, iteration), "leaders")
        )
        edges = materialize(_contract_edges(edges, contractions[-1]), "edges")
        if edges.count() <= edges_per_task:
            break
    remaining_edges = edges.withColumn("part", lit(0)).groupBy("part")
    node_type = edges.schema["a"].dataType.simpleString()
    labels = remaining_edges.applyInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )
    for representatives in reversed(contractions):
        labelled = join_summary(
            representatives, labels.toDF("leader", "component"), "leader", "left"
        )
        labels = labelled.selectExpr("node", "nvl(component, leader) AS component")
    return labels


def split_by_component_size(
    edges: DataFrame, src_col: str, dst_col: str, edges_per_task: int = EDGES_PER_TASK
) -> tuple[DataFrame, DataFrame | None]:
    """Split materialized edges into components that fit in one task and components that do not.

    Small components are bucketed into groups of bounded size, numbered by ``part``. Large components are
    returned with a ``component`` column, or as ``None`` if there are none.
    """
    num_edges = edges.count()
    if num_edges <= edges_per_task:
        return edges.withColumn("part", lit(0)), None
    components = connected_components(
        edges.select(src_col, dst_col), edges_per_task
    ).toDF(src_col, "component")
    labelled = materialize(join_summary(edges, components, src_col), "components")
    oversized = (
        labelled.groupBy("component").count().filter(col("count") > edges_per_task)
    )
    bucket = hash_bucket(-(-num_edges // edges_per_task), "component").alias("part")
    small = join_summary(labelled, oversized, "component", "left_anti").select(
        *edges.columns, bucket
    )
    large = materialize(
        join_summary(labelled, oversized, "component", "left_semi"), "large-components"
    )
    return small, None if large.isEmpty() else large
