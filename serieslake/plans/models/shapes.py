"""Cluster series with correlated yearly trajectories, regardless of their units."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.operators.staging import checkpoint, staged
from serieslake.sources.observations import (
    has_plausible_year,
    has_value,
    apply_per_series,
)

# Trajectories with fewer years are too short to have a meaningful shape.
_MIN_YEARS = 3
# Centroids are dense vectors indexed by year (0-9999), with zero where no member has data.
_YEAR_UPPER_BOUND = 10_000
# Stop iterating when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def cluster_by_shape(
    observations_df: DataFrame, clusters: int = 8, seed: int = 1, max_passes: int = 12
) -> DataFrame:
    """Assign each series to a `cluster` of similar trajectories and compare their best years.

    Runs k-means on the standardised trajectories of all series. Each series is assigned to the
    centroid with the highest correlation, reported as `similarity`. Correlation uses only the
    series' own years, so series are not grouped by date range. A centroid is the per-year mean of
    the members with data for that year, weighted by trajectory length. Clusters are numbered in
    order of `cluster_best_year`, the year in which their members' weighted sum peaks. Constant
    series and those with fewer than three years are returned with a null cluster.
    The result is deterministic for the same rows and `seed`.
    """
    with staged(
        apply_per_series(
            observations_df.filter(has_plausible_year()), _build_trajectories
        ),
        "paths",
    ) as trajectories_df:
        shapes_df = trajectories_df.filter(F.isnotnull("shape"))
        centroids = weighted_sums = _init_centroids(shapes_df, clusters, seed)
        for _ in range(max_passes):
            weighted_sums, weights = _compute_cluster_sums(shapes_df, centroids)
            centroids, previous_centroids = (
                weighted_sums / np.maximum(weights, 1),
                centroids,
            )
            if np.allclose(
                centroids, previous_centroids, rtol=0, atol=_CONVERGENCE_TOLERANCE
            ):
                break
        cluster_order = np.lexsort(
            (weighted_sums.argmin(axis=1), weighted_sums.argmax(axis=1))
        )
        peak_years = F.lit(weighted_sums[cluster_order].argmax(axis=1).tolist()).cast(
            "array<int>"
        )
        clustered_df = trajectories_df.withColumn(
            "nearest", _nearest_centroid(centroids[cluster_order])
        ).select(
            "series_id",
            F.size("path_years").alias("years"),
            "best_year",
            "nearest.cluster",
            "nearest.similarity",
            F.try_element_at(peak_years, "nearest.cluster").alias("cluster_best_year"),
        )
        return checkpoint(clustered_df, "shape-clusters")


def _build_trajectories(current: DataFrame) -> DataFrame:
    """Return each series' `best_year`, `path_years` and standardised yearly levels (`shape`).

    A level is the year's mean, excluding the minimum and maximum if there are more than two values.
    """
    count = F.count("value")
    trimmed_mean = (F.sum("value") - F.min("value") - F.max("value")) / (count - 2)
    mean, stddev = F.col("mean"), F.col("spread")
    has_variance = (stddev > 1e-9 * F.abs(mean)) & (stddev < float("inf"))
    z_scores = F.transform(
        "path.level", lambda level: F.round((level - mean) / stddev, 9)
    )
    return (
        current.filter(has_value())
        .groupBy("series_id", "year")
        .agg(F.when(count > 2, trimmed_mean).otherwise(F.avg("value")).alias("level"))
        .groupBy("series_id")
        .agg(
            F.max_by("year", F.struct("level", -F.col("year"))).alias("best_year"),
            F.sort_array(F.collect_list(F.struct("year", "level"))).alias("path"),
            F.avg("level").alias("mean"),
            F.stddev_pop("level").alias("spread"),
        )
        .select(
            "series_id",
            "best_year",
            F.col("path.year").alias("path_years"),
            F.when(has_variance & (F.size("path") >= _MIN_YEARS), z_scores).alias(
                "shape"
            ),
        )
    )


def _init_centroids(shapes_df: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """Sample initial centroids k-means++ style, using a hash of the series ID for randomness.

    Longer trajectories and those further from the existing centroids are more likely to be chosen.
    """
    centroids = np.zeros((0, _YEAR_UPPER_BOUND))
    for cluster_index in range(clusters):
        distance = 1 - F.coalesce(_nearest_centroid(centroids)["similarity"], F.lit(0))
        uniform = (
            F.hash(F.lit(seed), F.lit(cluster_index), "series_id") + 0.5
        ) / 2**32 + 0.5
        priority = F.size("shape") * distance**2 / -F.log(uniform)
        ranked_df = shapes_df.withColumn("priority", priority).orderBy(
            F.desc("priority"), "series_id"
        )
        sampled_row = ranked_df.first()
        if sampled_row is None:
            break
        centroids = np.vstack(
            [
                centroids,
                np.bincount(
                    sampled_row.path_years, sampled_row.shape, _YEAR_UPPER_BOUND
                ),
            ]
        )
    return centroids


def _compute_cluster_sums(shapes_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the weighted sum of member levels and the total weight per cluster and year."""
    weight = F.size("shape").alias("weight")
    cluster = _nearest_centroid(centroids)["cluster"].alias("cluster")
    members_df = shapes_df.select(cluster, weight, "path_years", "shape")
    points_df = members_df.select(
        "cluster", "weight", F.inline(F.arrays_zip("path_years", "shape"))
    )
    # Cast to decimal so that the sum does not depend on row order.
    level = F.col("shape").cast("decimal(12, 9)")
    by_cluster_year = points_df.groupBy("cluster", "path_years")
    sums_df = by_cluster_year.agg(F.sum(level * F.col("weight")), F.sum("weight"))
    totals = np.zeros((2, *centroids.shape))
    for cluster, year, *sums in sums_df.collect():
        totals[:, cluster - 1, year] = sums
    return totals


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the 1-based `cluster` and `similarity`, or null if there is no shape or centroid."""
    return_type = "struct<cluster: int, similarity: double>"

    def assign_clusters(years: pa.Array, shapes: pa.Array) -> pa.Array:
        lengths = shapes.value_lengths().fill_null(0).to_numpy()
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        levels = np.asarray(shapes.flatten())

        def row_mean(values: np.ndarray) -> np.ndarray:
            return np.bincount(row_indices, values, len(lengths)) / np.maximum(
                lengths, 1
            )

        def correlate(centroid: np.ndarray) -> np.ndarray:
            centroid_levels = centroid[np.asarray(years.flatten())]
            centroid_levels = centroid_levels - row_mean(centroid_levels)[row_indices]
            return row_mean(centroid_levels * levels) / np.maximum(
                np.sqrt(row_mean(centroid_levels * centroid_levels)), 1e-9
            )

        correlations = np.array([correlate(centroid) for centroid in centroids])
        best_match = [
            correlations.argmax(axis=0).astype(np.int32) + 1,
            correlations.max(axis=0).clip(-1, 1),
        ]
        return pa.StructArray.from_arrays(
            best_match, ["cluster", "similarity"], mask=shapes.is_null()
        )

    if not len(centroids):
        return F.lit(None).cast(return_type)
    years = F.when(F.isnotnull("shape"), F.col("path_years"))
    return F.arrow_udf(assign_clusters, return_type)(years, "shape")
