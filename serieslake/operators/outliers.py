"""Per-group outlier removal by iterative sigma clipping.

Each iteration drops every `value` more than `sigmas` sample standard deviations from the mean of
the remaining values, until no outliers are left. Values must not be null. The result has one row
per group, with the `kept` and `dropped` counts and the largest retained row as `top`, a struct of
`value` followed by the other columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.operators.staging import checkpoint, staging_area

MAX_VALUES_IN_MEMORY = 100_000

# Prevents floating-point error from dropping a value that lies exactly on the threshold.
_TOLERANCE = 1 + 1e-12


def clip(rows: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    """Sigma-clip groups of any size, choosing in-memory or distributed clipping by row count."""
    keys = list(keys)
    with staging_area(rows.sparkSession, "values") as temp_checkpoint:
        rows = temp_checkpoint(rows)
        large_groups = temp_checkpoint(
            rows.groupBy(keys).count().filter(F.col("count") > MAX_VALUES_IN_MEMORY)
        )
        clipped = clip_in_memory(
            rows.join(large_groups, keys, "left_anti"), keys, sigmas
        )
        if not large_groups.isEmpty():
            large_group_rows = temp_checkpoint(
                rows.join(large_groups, keys, "left_semi")
            )
            clipped = clipped.union(
                sigma_clip_distributed(large_group_rows, keys, sigmas)
            )
        return checkpoint(clipped, "clipped")


def clip_in_memory(rows: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    """Sigma-clip groups known to fit in a task's memory, with one shuffle for all iterations."""
    start = F.col("range.start")
    end = F.col("range.end")
    return (
        rows.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(_value_struct(rows, keys))).alias("entries"))
        .withColumn(
            "range", _find_inlier_range(F.col("entries.value"), _clip_threshold(sigmas))
        )
        .select(
            *keys,
            (end - start).alias("kept"),
            (F.size("entries") - (end - start)).alias("dropped"),
            F.get("entries", (end - 1).cast("int")).alias("top"),
        )
    )


def sigma_clip_distributed(
    rows: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    """Sigma-clip groups across the cluster. Each iteration aggregates the checkpointed `rows`."""
    keys = list(keys)
    min_value = F.min("value")
    max_value = F.max("value")
    max_deviation = F.when(
        min_value < max_value,
        F.nanvl(F.stddev_samp("value") * _clip_threshold(sigmas), F.lit(None)),
    )
    low = F.greatest(min_value, F.avg("value") - max_deviation)
    high = F.least(max_value, F.avg("value") + max_deviation)
    has_outliers = (low > min_value) | (high < max_value)
    is_inlier = F.col("value").between(F.col("low"), F.col("high"))
    inliers = rows
    bound_exprs = [low.alias("low"), high.alias("high"), has_outliers.alias("narrowed")]
    with staging_area(rows.sparkSession, "passes") as temp_checkpoint:
        while True:
            bounds_df = temp_checkpoint(inliers.groupBy(keys).agg(*bound_exprs))
            if bounds_df.filter("narrowed").isEmpty():
                break
            inliers = rows.join(bounds_df, keys).filter(is_inlier)
        bounds_df = checkpoint(bounds_df, "ranges")
    return (
        rows.join(bounds_df, keys)
        .groupBy(keys)
        .agg(
            F.count_if(is_inlier).alias("kept"),
            F.count_if(~is_inlier).alias("dropped"),
            F.max(F.when(is_inlier, _value_struct(rows, keys))).alias("top"),
        )
    )


def _find_inlier_range(sorted_values: Column, threshold: float) -> Column:
    """Return the `[start, end)` slice of inliers. Clipping only trims the ends of a sorted array."""

    @F.arrow_udf("struct<start: bigint, end: bigint>")
    def inlier_range_udf(groups: pa.Array) -> pa.Array:
        values = groups.flatten().to_numpy()
        group_ids = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy())
        starts = np.zeros(len(groups), np.int64)
        while True:
            sizes = np.bincount(group_ids)
            deviation = values - (np.bincount(group_ids, values) / sizes)[group_ids]
            variance = np.bincount(group_ids, deviation**2) / np.maximum(sizes - 1, 1)
            is_outlier = np.abs(deviation) > threshold * np.sqrt(variance)[group_ids]
            if not is_outlier.any():
                return pa.StructArray.from_arrays(
                    [starts, starts + sizes], ["start", "end"]
                )
            starts += np.bincount(
                group_ids[is_outlier & (deviation < 0)], minlength=len(groups)
            )
            values = values[~is_outlier]
            group_ids = group_ids[~is_outlier]

    return inlier_range_udf(sorted_values)


def _value_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(
        "value", *(name for name in rows.columns if name not in {*keys, "value"})
    )


def _clip_threshold(sigmas: float) -> float:
    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one standard deviation could drop every value."
        )
    return sigmas * _TOLERANCE
