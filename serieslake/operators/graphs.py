"""Graph reachability and connected components on DataFrames.

`scope` lists the columns that identify a row's graph; all graphs are processed together.
Every iteration is checkpointed to shared storage, so query plans stay small and losing an executor
costs at most the current iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.folders import Folder, make_scratch_path
from serieslake.operators.joins import with_group_aggregate
from serieslake.operators.staging import checkpoint, checkpoint_to, staged, staging_area

# Maximum frontier size to broadcast. Kept low because nodes may be long strings such as URLs.
_SMALL_FRONTIER = 50_000


def breadth_first_search(
    start_nodes: DataFrame, adjacency: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return every `node` reachable from `start_nodes`, with its shortest distance as `depth`.

    `adjacency` holds each node's array of `targets` and is checkpointed once as an edge list. Each
    level joins only its frontier to the edges and appends unvisited nodes, so the search terminates
    on cyclic graphs. While the frontier is small enough to broadcast, neither the edges nor the
    nodes of fully traversed graphs are shuffled.
    """
    keys, depth = [*scope, "node"], 0
    checkpoint_dir = Folder(
        start_nodes.sparkSession, make_scratch_path(start_nodes.sparkSession, "reached")
    )
    reached = checkpoint_to(
        start_nodes.select(*keys, F.lit(depth).alias("depth")).distinct(),
        checkpoint_dir,
    )
    with staged(
        adjacency.select(*keys, F.explode("targets").alias("target")), "edges"
    ) as edges:
        while frontier_size := (
            frontier := reached.filter(F.col("depth") == depth).select(keys)
        ).count():
            visited = reached
            if frontier_size <= _SMALL_FRONTIER:
                frontier = F.broadcast(frontier)
                visited = (
                    reached.join(frontier, list(scope), "left_semi")
                    if scope
                    else reached
                )
            neighbours = (
                edges.join(frontier, keys, "left_semi")
                .select(*scope, "target")
                .toDF(*keys)
            )
            unvisited = neighbours.distinct().join(visited, keys, "left_anti")
            depth += 1
            reached = checkpoint_to(
                unvisited.withColumn("depth", F.lit(depth)), checkpoint_dir
            )
    return reached


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, omitting that minimum node.

    `edges` has `source` and `target` columns. This alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    grows, and a path of length n converges in about log(n) iterations.
    """
    oriented_edges = edges.filter(F.col("source") != F.col("target")).select(
        *scope,
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("neighbour"),
    )
    with staging_area(edges.sparkSession, "links") as temp_checkpoint:
        oriented_edges = temp_checkpoint(oriented_edges.distinct())
        while not _is_star_forest(oriented_edges, scope):
            oriented_edges = temp_checkpoint(
                _small_star(temp_checkpoint(_large_star(oriented_edges, scope)), scope)
            )
        return checkpoint(
            oriented_edges.withColumnRenamed("neighbour", "component"), "components"
        )


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbour = F.col("neighbour")
    return (
        _with_min_neighbour(_symmetrize_edges(edges, scope), scope)
        .filter(neighbour > F.col("node"))
        .select(
            *scope, neighbour.alias("node"), F.least("node", "least").alias("neighbour")
        )
        .distinct()
    )


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbour = F.col("neighbour")
    relinked_node = F.when(neighbour == F.col("least"), F.col("node")).otherwise(
        neighbour
    )
    return (
        _with_min_neighbour(edges, scope)
        .select(*scope, relinked_node.alias("node"), F.col("least").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    return (
        _symmetrize_edges(edges, scope)
        .groupBy(*scope, "node")
        .agg(
            (F.bool_or(F.col("neighbour") < F.col("node")) & (F.count("*") > 1)).alias(
                "tangled"
            )
        )
        .filter("tangled")
        .isEmpty()
    )


def _symmetrize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.unionByName(
        edges.select(
            *scope, F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
        )
    )


def _with_min_neighbour(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return with_group_aggregate(
        edges, [*scope, "node"], "least", F.min, F.col("neighbour")
    )
