"""Test that the vector index covers every vector and reaches high recall probing few lists."""

import numpy as np
import pytest

from serieslake.llm.centroids import CentroidGraph, fit_balanced_centroids
from serieslake.llm.neighbours import IndexBuilder, VectorIndex
from tests.llm import brute_force
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_rows_equal

SCHEMA = "vec_id bigint, embedding array<double>"


def random_unit_vectors(count, dim, seed=0):
    vectors = np.random.default_rng(seed).normal(size=(count, dim)).astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_clusters_are_balanced_on_skewed_vectors():
    vectors = random_unit_vectors(4000, 8)
    vectors[:3000, 0] += 3
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = fit_balanced_centroids(vectors, 20, np.random.default_rng(0))
    assert np.bincount((vectors @ centroids.T).argmax(axis=1)).max() < 2 * 4000 / 20


def test_graph_search_finds_nearest_centroids():
    centroids = random_unit_vectors(2000, 8)
    vectors = random_unit_vectors(300, 8, seed=1)
    nodes, distances = CentroidGraph.over(centroids).search(vectors, beam=8)
    assert (nodes == np.argsort(-vectors @ centroids.T, axis=1)[:, :8]).mean() > 0.95
    assert (np.diff(distances) >= 0).all()


def test_recall_is_high_with_few_probes_despite_heavily_duplicated_vector(spark):
    vectors = random_unit_vectors(4000, 6).tolist()
    vectors[1::3] = [vectors[1]] * len(vectors[1::3])
    df = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    built = IndexBuilder(list_size=40).build(df)
    index = VectorIndex(built.postings, built.router, 64)
    queries = df.filter("vec_id % 10 = 0")

    assert index.postings.filter("is_first").count() == 4000 < index.postings.count()
    assert (index.router.lists(np.array(vectors), 5) >= 0).sum(axis=1).mean() < 15
    expected = brute_force.find_nearest_neighbours(
        list(range(4000)), vectors, range(0, 4000, 10)
    )
    expected = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    actual = {
        (row.query_id, row.vec_id): row.score for row in index.search(queries).collect()
    }
    hits = expected.keys() & actual.keys()
    assert len(actual) == len(expected) and len(hits) > 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12) for pair in hits
    )
    assert index.recall(queries) == len(hits) / len(expected)


@pytest.mark.parametrize("list_size", [256, 1])
def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark, list_size):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (9, [1e300, 0.0]),
        (4, [1e-300]),
        (4, [1e-300]),
    ]
    rows += [
        (7, [-1.0, 0.0]),
        (7, [3.0, 0.0, 4.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid, 50),
    ]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    actual = IndexBuilder(list_size).build(df).search(df.filter("vec_id % 50 = 0"))
    assert_rows_equal(actual, [(0, 1, 4, 1.0), (0, 2, 9, 1.0), (0, 3, 7, 0.6)])
