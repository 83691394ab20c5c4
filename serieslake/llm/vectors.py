"""Exact cosine similarity search between blocks of vectors with `vec_id` and `embedding` columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.llm.batches import concat_ranges

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERY_BATCH_SIZE = 256


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-zero vector whose components are all finite."""

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < float("inf"), F.lit(False))

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    valid_df = df.filter(F.isnotnull("vec_id") & is_valid)
    return valid_df.select(F.col("vec_id").cast("long"), "embedding").toDF(
        "vec_id", "embedding"
    )


def normalize_vectors(vectors: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    """L2-normalize the vectors in double precision, then zero-pad or truncate them to `dim`."""
    lengths = np.asarray(pc.list_value_length(vectors["embedding"]))
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    flat_indices = concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    matrix.ravel()[flat_indices] = np.asarray(pc.list_flatten(vectors["embedding"]))
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]


def find_top_k_matches(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int, dim: int
) -> pa.Table:
    """Return each query's `k` nearest candidates, excluding its own id, as `MATCH_SCHEMA` rows."""
    query_ids = np.asarray(queries["vec_id"])
    query_vectors = normalize_vectors(queries, dim)
    # Score duplicate vectors once, so they tie exactly and the smallest id is selected first.
    unique_vectors, inverse = _deduplicate_rows(normalize_vectors(candidates, dim))
    order = np.argsort(candidates["vec_id"])
    candidate_ids = np.asarray(candidates["vec_id"])[order]
    inverse = inverse[order]
    matches = []
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        scores = (query_vectors[batch_slice] @ unique_vectors.T)[:, inverse]
        selected_ids = query_ids[batch_slice]
        for _ in range(k):
            scores[selected_ids[:, None] == candidate_ids] = -np.inf
            best = scores.argmax(axis=1)
            selected_ids = candidate_ids[best]
            has_match = np.isfinite(scores[np.arange(len(best)), best])
            # Matrix product rounding varies between blocks, so recompute with a reproducible sum.
            cosines = (query_vectors[batch_slice] * unique_vectors[inverse[best]]).sum(
                axis=1
            )
            matches.append(
                (
                    query_ids[batch_slice][has_match],
                    selected_ids[has_match],
                    cosines[has_match],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` distinct matches with their `rank`; ties go to the smaller id."""
    distinct_df = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = distinct_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def find_exact_neighbours(
    queries: pa.Table, candidates: DataFrame, k: int, dim: int
) -> DataFrame:
    """Run a brute-force k-NN search over all candidates, batch by batch, for a few in-memory queries."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_top_k_matches(queries, batch, k, dim).to_batches()

    return rank_matches(candidates.mapInArrow(search_partition, MATCH_SCHEMA), k)


def _deduplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows and the inverse indices that map each input row to one of them."""
    row_bytes = np.ascontiguousarray(matrix).view(f"V{matrix[0].nbytes}").ravel()
    _, first_indices, inverse = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return matrix[first_indices], inverse
