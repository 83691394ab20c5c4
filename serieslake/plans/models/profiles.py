"""Approximate yearly data profiles, kept cheap by shuffling a few sketches per task, not rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.sources.observations import clean_rows, clean_keyed_rows

# 2^14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_distinct_counts(observations_df: DataFrame) -> DataFrame:
    """Return each year's exact row count and approximate distinct series and observation counts."""

    def approx_distinct(*columns: str) -> Column:
        sketch = F.hll_sketch_agg(F.xxhash64(*columns), _HLL_PRECISION)
        # Union the sketch with itself because an unmerged sketch's estimate depends on row order.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return (
        clean_keyed_rows(observations_df)
        .groupBy("year")
        .agg(
            F.count("*").alias("lines"),
            approx_distinct("series_id").alias("series_estimate"),
            approx_distinct("series_id", "period").alias("observation_estimate"),
        )
    )


def estimate_value_quantiles(
    observations_df: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate quantiles of each year's `n` numeric values, to reveal shifts in scale or units."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        clean_rows(observations_df)
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count("value").alias("n"),
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("year", "n", F.posexplode("estimates").alias("pos", "estimate"))
        .select(
            "year",
            F.get(F.lit(list(percentiles)), F.col("pos")).alias("pct"),
            "n",
            "estimate",
        )
    )
