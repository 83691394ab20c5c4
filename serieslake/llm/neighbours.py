"""Approximate nearest neighbour search by cosine similarity over balanced posting lists.

Based on Chen et al., "SPANN" (2021). Each vector is assigned to its nearest centroid's posting
list, and boundary vectors are replicated to a few more. A query searches an in-memory centroid
graph and probes the lists whose distance is within a ratio of the nearest one's. The pruning ratio
and beam width are calibrated against brute-force search at build time. Large or frequently probed
lists are split into tiles, which bounds task memory without dropping any vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.centroids import CentroidGraph, fit_balanced_centroids
from serieslake.llm.sampling import sample_values
from serieslake.llm.tiles import TILE_COLUMNS, assign_tiles
from serieslake.llm.vectors import (
    MATCH_SCHEMA,
    find_top_k_matches,
    find_exact_neighbours,
    rank_matches,
    normalize_vectors,
    filter_valid_vectors,
)
from serieslake.operators.staging import checkpoint, staging_area

_ROUTING_BATCH_SIZE = 512


@dataclass(frozen=True)
class QueryRouter:
    """Selects the posting lists to probe. `sizes` counts the ids per list, excluding replicas."""

    graph: CentroidGraph
    sizes: np.ndarray
    beam: int
    ratio: float

    def lists(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's lists within the ratio, or enough for `k` neighbours; pad with -1."""
        # With this many lists, even the smallest ones provide enough candidates.
        min_probes = (
            np.searchsorted(np.cumsum(np.sort(self.sizes)), k, side="right") + 1
        )
        nodes, distances = self.graph.search(vectors, max(self.beam, min_probes))
        preceding_counts = np.cumsum(self.sizes[nodes], axis=1) - self.sizes[nodes]
        within_ratio = distances / distances[:, :1] <= self.ratio
        return np.where(within_ratio | (preceding_counts <= k), nodes, -1)


@dataclass(frozen=True)
class VectorIndex:
    """An index of `postings` (`list`, `vec_id`, `embedding`) and its query router."""

    postings: DataFrame
    router: QueryRouter
    tile_rows: int = 4096

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, `rank`, `vec_id` and exact `score`.

        Rows with the query's own id are excluded. Ties are broken by the lower id, and duplicate
        ids count once, with their best score. Queries dropped by `filter_valid_vectors` get no rows.
        """
        router = self.router
        dim = self.router.graph.centroids.shape[1]

        def match_tile(query_tile: pa.Table, posting_tile: pa.Table) -> pa.Table:
            return (
                find_top_k_matches(query_tile, posting_tile, k, dim)
                if query_tile and posting_tile
                else pa.table({})
            )

        with staging_area(queries.sparkSession, "search") as stage:
            probes = stage(
                _assign_posting_lists(
                    filter_valid_vectors(queries),
                    dim,
                    lambda vectors: router.lists(vectors, k),
                )
            )
            tiled_dfs = assign_tiles(
                probes,
                self.postings,
                "list",
                ("vec_id", "vec_id"),
                self.tile_rows,
                stage,
            )
            query_groups, posting_groups = (
                df.groupBy("list", *TILE_COLUMNS) for df in tiled_dfs
            )
            return checkpoint(
                rank_matches(
                    query_groups.cogroup(posting_groups).applyInArrow(
                        match_tile, MATCH_SCHEMA
                    ),
                    k,
                ),
                "neighbours",
            )

    def recall(self, queries: DataFrame, k: int = 5, max_queries: int = 1024) -> float:
        """Estimate the recall@k of `search` on a random sample of queries."""
        sample = _sample_rows(
            filter_valid_vectors(queries), max_queries, queries.count()
        )
        primary_postings = self.postings.filter("is_first")
        dim = self.router.graph.centroids.shape[1]
        if not sample:
            return 1.0
        ground_truth = (
            find_exact_neighbours(sample, primary_postings, k, dim)
            .select("query_id", "vec_id")
            .collect()
        )
        results = self.search(queries.sparkSession.createDataFrame(sample), k)
        hits = set(ground_truth) & set(results.select("query_id", "vec_id").collect())
        return len(hits) / len(ground_truth) if ground_truth else 1.0


@dataclass(frozen=True)
class IndexBuilder:
    """Builds a `VectorIndex` from the (`vec_id`, `embedding`) rows that pass `filter_valid_vectors`.

    Creates one posting list per `list_size` rows, up to `max_lists`. Centroids are fitted on a
    random sample of at most `max_sample` rows. Each vector is stored in up to `replicas` lists whose
    centroids are within `boundary_ratio` of its nearest. Pruning is calibrated to reach
    `target_recall` at `k` on `trial_queries` sampled rows. Shorter vectors are zero-padded, rows
    are deduplicated, and other columns are ignored. Empty input produces an index that returns no
    matches.
    """

    list_size: int = 256
    max_lists: int = 4096
    max_sample: int = 32768
    replicas: int = 4
    boundary_ratio: float = 1.25
    trial_queries: int = 512
    target_recall: float = 0.98
    k: int = 5
    seed: int = 0

    def build(self, embeddings: DataFrame) -> VectorIndex:
        """Fit the centroids, assign rows to posting lists and calibrate the search."""
        valid_df = filter_valid_vectors(embeddings)
        n_vectors, dim = valid_df.agg(
            F.count_distinct("vec_id"), F.max(F.size("embedding"))
        ).first()
        sample = _sample_rows(valid_df, self.max_sample, n_vectors)
        points = normalize_vectors(sample, dim) if sample else np.eye(1, dim or 1)
        points = np.unique(points.astype(np.float32), axis=0)
        n_lists = min(n_vectors // self.list_size + 1, self.max_lists, len(points))
        rng = np.random.default_rng(self.seed)
        graph = CentroidGraph.over(fit_balanced_centroids(points, n_lists, rng))

        postings = _assign_posting_lists(
            valid_df.distinct(), points.shape[1], partial(self._homes, graph)
        )
        postings = checkpoint(postings, "postings")
        sizes = np.zeros(n_lists, np.int64)
        primary_lists = (
            postings.filter("is_first")
            .groupBy("vec_id")
            .agg(F.min("list").alias("list"))
        )
        for list_id, size in primary_lists.groupBy("list").count().collect():
            sizes[list_id] = size
        pruning_params = self._calibrate(
            graph, sample[: self.trial_queries], postings.filter("is_first")
        )
        return VectorIndex(postings, QueryRouter(graph, sizes, *pruning_params))

    def _homes(self, graph: CentroidGraph, vectors: np.ndarray) -> np.ndarray:
        return graph.homes(vectors, self.replicas, self.boundary_ratio)

    def _calibrate(
        self, graph: CentroidGraph, queries: pa.Table, postings: DataFrame
    ) -> tuple[int, float]:
        """Find the smallest beam that reaches nearly all true neighbours, then the smallest ratio."""
        n_lists, dim = graph.centroids.shape
        if n_lists == 1:
            return 1, 1.0
        ground_truth = find_exact_neighbours(queries, postings, self.k, dim)
        # Safe to broadcast: at most `k` rows per query.
        ground_truth = postings.join(F.broadcast(ground_truth), "vec_id")
        ground_truth = ground_truth.groupBy("query_id", "vec_id").agg(
            F.min("embedding").alias("embedding")
        )
        ground_truth = ground_truth.toArrow()
        if not ground_truth:
            return 1, 1.0
        index_by_id = {
            query_id: index
            for index, query_id in enumerate(queries["vec_id"].to_pylist())
        }
        query_indices = [
            index_by_id[query_id] for query_id in ground_truth["query_id"].to_pylist()
        ]
        neighbour_lists = self._homes(graph, normalize_vectors(ground_truth, dim))
        beam = 4
        while True:
            search_result = graph.search(normalize_vectors(queries, dim), beam)
            nodes, distances = (array[query_indices] for array in search_result)
            has_neighbour = (nodes[:, :, None] == neighbour_lists[:, None, :]).any(
                axis=2
            )
            required_ratios = np.where(
                has_neighbour, distances / distances[:, :1], np.inf
            ).min(axis=1)
            if (
                np.isfinite(required_ratios).mean() >= (1 + self.target_recall) / 2
                or beam >= n_lists
            ):
                return beam, float(
                    np.quantile(required_ratios, self.target_recall, method="higher")
                )
            beam *= 2


def _sample_rows(df: DataFrame, sample_size: int, total_count: int) -> pa.Table:
    """Sample at most `sample_size` distinct rows, in a deterministic pseudorandom order."""
    ids = sample_values(df, "vec_id", sample_size, total_count)
    sampled = df.join(F.broadcast(ids), "vec_id").groupBy("vec_id")
    sampled = sampled.agg(
        F.min("embedding").alias("embedding"), F.xxhash64("vec_id").alias("draw")
    )
    return sampled.toArrow().sort_by("draw").drop_columns("draw")


def _assign_posting_lists(
    df: DataFrame, dim: int, select_lists: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Emit each row once per `list` selected for its unit vector; `is_first` marks the nearest."""

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                chunk = batch[start : start + _ROUTING_BATCH_SIZE]
                list_ids = select_lists(normalize_vectors(chunk, dim))
                row_indices, ranks = np.nonzero(list_ids >= 0)
                assigned = chunk.take(row_indices).append_column(
                    "list", pa.array(list_ids[row_indices, ranks])
                )
                yield assigned.append_column("is_first", pa.array(ranks == 0))

    return df.mapInArrow(
        route_batches, f"{df.schema.toDDL()}, list bigint, is_first boolean"
    )
