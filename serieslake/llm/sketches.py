"""Mergeable quantile sketches with bounded relative error, stored as DataFrames.

A sketch counts values in buckets whose width grows with the value (Masson, Rim and Lee,
"DDSketch", 2019). Each row holds the key columns, `bucket` and `count`. Merging sums the counts, so
the result is independent of row order and partitioning, and sketches of different days' documents
can be stored separately and merged later.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
# Smaller values share one bucket and are reported as zero.
MIN_POSITIVE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.ceil(math.log(MIN_POSITIVE_VALUE, _BUCKET_GROWTH_FACTOR)) - 1


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of `value` for each key. Values must be non-negative; nulls are ignored."""
    bucket = F.when(value < MIN_POSITIVE_VALUE, _ZERO_BUCKET).otherwise(
        F.ceil(F.log(_BUCKET_GROWTH_FACTOR, value))
    )
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, bucket.cast("int").alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's `count` and one named quantile column per entry in `probabilities`."""
    key_window = Window.partitionBy(*keys)
    cumulative_df = sketches.withColumns(
        {
            "reached": F.sum("count").over(key_window.orderBy("bucket")),
            "total": F.sum("count").over(key_window),
        }
    )

    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(
            F.when(F.col("reached") >= probability * F.col("total"), F.col("bucket"))
        )
        estimate = (
            2
            * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), bucket)
            / (_BUCKET_GROWTH_FACTOR + 1)
        )
        return F.when(bucket == _ZERO_BUCKET, 0.0).otherwise(estimate)

    quantile_cols = [
        estimate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
