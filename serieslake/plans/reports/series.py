"""Comparisons within and between series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.operators.ranking import get_top_n_per_group
from serieslake.operators.skew import run_per_key
from serieslake.operators.timelines import gaps
from serieslake.plans.reports.best_year import get_top_period
from serieslake.plans.reports.population import FIRST_YEAR, LAST_YEAR
from serieslake.sources.observations import (
    QUARTERS,
    has_plausible_year,
    has_value,
    is_quarter,
    clean_keyed_rows,
    apply_per_series,
    quarter_number,
)


def compute_range_statistics(
    observations: DataFrame, start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR
) -> DataFrame:
    """Compute the count, mean and sample stddev of each series' latest values in a year range."""
    return apply_per_series(
        observations.filter(F.col("year").between(start_year, end_year)),
        lambda latest: latest.groupBy("series_id").agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
        ),
    )


def rank_top_series(observations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` series per year, ranked by their highest latest value, without ties."""
    top_periods = apply_per_series(
        observations, lambda latest: get_top_period(latest.filter(has_value()))
    )
    ranked = get_top_n_per_group(
        top_periods, ["year"], [F.desc("value"), F.asc("series_id")], top_n
    )
    return ranked.select("year", "place", "series_id", "period", "value")


def compute_yoy_changes(observations: DataFrame) -> DataFrame:
    """Compare each observation's latest value with the same period of the previous year.

    The change is null if the previous year is missing.
    """
    period_window = Window.partitionBy("series_id", "period").orderBy("year")
    is_consecutive_year = (
        F.col("year").cast("bigint") - F.lag("year").over(period_window) == 1
    )
    previous_value = F.when(is_consecutive_year, F.lag("value").over(period_window))
    return (
        apply_per_series(
            observations,
            lambda latest: latest.withColumn("previous_value", previous_value),
        )
        .withColumn("change", F.col("value") - F.col("previous_value"))
        .withColumn(
            "change_pct", F.try_divide(100 * F.col("change"), F.abs("previous_value"))
        )
    )


def find_missing_quarters(observations: DataFrame) -> DataFrame:
    """Find ranges of missing quarters between each series' first and last observed quarter."""
    observed_quarters = clean_keyed_rows(
        observations.filter(is_quarter() & has_plausible_year())
    ).select("series_id", quarter_number().cast("int").alias("quarter"))
    quarter_gaps = run_per_key(
        observed_quarters, ["series_id"], lambda df: gaps(df, ["series_id"], "quarter")
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    return quarter_gaps.select(
        "series_id",
        *_year_and_period(start, "from"),
        *_year_and_period(end, "to"),
        (end - start + 1).alias("quarters"),
    )


def _year_and_period(quarter: Column, prefix: str) -> list[Column]:
    return [
        F.floor(quarter / 4).cast("int").alias(f"{prefix}_year"),
        F.get(F.lit(list(QUARTERS)), quarter % 4).alias(f"{prefix}_period"),
    ]
