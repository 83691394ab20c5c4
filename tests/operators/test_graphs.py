"""Test that graph algorithms terminate on cycles and long chains, and isolate separate graphs."""

import random
from pathlib import Path

from serieslake.operators.graphs import breadth_first_search, connected_components
from tests.support.compare import assert_rows_equal, session_settings, written_plans

EDGE_SCHEMA = "graph int, source int, target int"


def test_bfs_depth_is_shortest_path_length(spark):
    nodes = [
        (1, "a", ["a", "b", "c"]),
        (1, "b", ["c", "a"]),
        (1, "c", ["d"]),
        (1, "d", ["b", "e"]),
    ]
    nodes += [(1, "unlinked", ["a"]), (2, "b", ["z"])]
    visited = breadth_first_search(
        spark.createDataFrame([(1, "a"), (2, "a")], "graph int, node string"),
        spark.createDataFrame(nodes, "graph int, node string, targets array<string>"),
        ["graph"],
    )
    depths = [
        (1, "a", 0),
        (1, "b", 1),
        (1, "c", 1),
        (1, "d", 2),
        (1, "e", 3),
        (2, "a", 0),
    ]
    assert_rows_equal(visited, depths)


def test_bfs_iterates_until_all_reachable_nodes_are_visited(spark):
    ring = [(node, [(node + 1) % 14, 0]) for node in range(14)]
    visited = breadth_first_search(
        spark.createDataFrame([(0,)], "node int"),
        spark.createDataFrame(ring, "node int, targets array<int>"),
        scope=[],
    )
    assert_rows_equal(visited, [(node, node) for node in range(14)])


def test_bfs_avoids_edge_shuffle_and_intermediate_checkpoints_are_removed(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    nodes = spark.createDataFrame(
        [(1, 0, [1]), (1, 1, [2])], ["graph", "node", "targets"]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with written_plans() as plans:
            breadth_first_search(nodes.filter("node = 0"), nodes, ["graph"])
    assert [plan.count("BroadcastHashJoin") for plan in plans[2:]] == [2, 2, 2]
    connected_components(
        spark.createDataFrame([(1, 3, 2), (1, 2, 1)], EDGE_SCHEMA), ["graph"]
    )
    remaining = sorted(
        path.name.split("-")[0] for path in set(checkpoint_dir.iterdir()) - before
    )
    assert remaining == ["components", "reached"]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [(1, source, target) for source, target in zip(chain, chain[1:])]
    edges += [(2, 500, leaf) for leaf in range(100, 400)] * 2
    edges += [(2, 7, 7), (2, 1, 2)]
    expected = [(1, node, 0) for node in range(1, 200)]
    expected += [(2, node, 100) for node in [*range(101, 400), 500]] + [(2, 2, 1)]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, EDGE_SCHEMA), ["graph"]),
        expected,
    )
