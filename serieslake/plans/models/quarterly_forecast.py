"""Forecast the four quarters of a year for every quarterly series.

Each series is modelled as a level with drift plus a fixed seasonal effect per quarter. All three
are estimated from medians, so the forecast is robust to outliers such as misplaced decimal points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions import arrays
from serieslake.sources.observations import (
    QUARTERS,
    has_plausible_year,
    has_value,
    is_quarter,
    apply_per_series,
    quarter_number,
)

# The level is the median of this many latest values, after removing drift and seasonality.
_LEVEL_WINDOW_SIZE = 3


def forecast_year(
    observations_df: DataFrame, year: int = 2024, min_history: int = 8
) -> DataFrame:
    """Forecast the quarters of `year` from earlier years, for series with enough history.

    Each row holds the `forecast`, the `actual` value if published, and a naive `baseline` for
    comparison: the last value before the forecast year.
    """
    # The time index counts quarters from the start of `year`, so it is negative for all history.
    quarter_offset = quarter_number() - 4 * year
    models_df = apply_per_series(
        observations_df.filter(is_quarter() & (F.col("year") <= year)),
        lambda current_df: _fit_seasonal_drift(
            current_df.filter(has_value()).withColumn("time", quarter_offset)
        ),
    )
    level = arrays.median(
        F.transform(
            "latest",
            lambda point: point["value"] - _drift_and_seasonal_effect(point["time"]),
        )
    )
    time = F.col("time")
    baseline = F.array_max("latest")["value"]
    forecast = F.col("level") + _drift_and_seasonal_effect(time)
    return (
        models_df.filter(F.col("history") >= min_history)
        .withColumn("level", level)
        .select("*", F.posexplode(F.lit(list(QUARTERS))).alias("time", "period"))
        .select(
            "series_id",
            "period",
            F.get("actuals", time).alias("actual"),
            baseline.alias("baseline"),
            F.coalesce(
                _finite_or_null(forecast), _finite_or_null(baseline), F.lit(0.0)
            ).alias("forecast"),
        )
    )


def _fit_seasonal_drift(quarterly_df: DataFrame) -> DataFrame:
    """Fit each series' quarterly `drift` and median first difference for each quarter (`steps`).

    Also return its `history` length, `latest` historical values and the forecast year's `actuals`.
    """
    series_window = Window.partitionBy("series_id").orderBy("year", "period")
    time, value = F.col("time"), F.col("value")
    is_history = time < 0
    # Train on four-digit years only, which also bounds the size of the collected lists.
    is_training_row = is_history & has_plausible_year()
    is_latest = is_history & (
        F.lead(time, _LEVEL_WINDOW_SIZE, 0).over(series_window) >= 0
    )

    def lag_diff(column: Column, offset: int) -> Column:
        return column - F.lag(column, offset).over(series_window)

    def median_or_zero(column: Column) -> Column:
        return F.zeroifnull(arrays.median(F.collect_list(column)))

    features_df = quarterly_df.withColumns(
        {
            "step": F.when(
                is_training_row & (lag_diff(time, 1) == 1), lag_diff(value, 1)
            ),
            "drift": F.when(is_training_row, lag_diff(value, 4) / lag_diff(time, 4)),
            "latest": F.when(is_latest, F.struct(time, value)),
        }
    )
    median_diffs = [
        median_or_zero(F.when(F.pmod(time, 4) == quarter, F.col("step")))
        for quarter in range(4)
    ]
    return features_df.groupBy("series_id").agg(
        F.count_if(is_history).alias("history"),
        median_or_zero(F.col("drift")).alias("drift"),
        F.array(*median_diffs).alias("steps"),
        F.collect_list("latest").alias("latest"),
        F.array(*(F.max(F.when(time == quarter, value)) for quarter in range(4))).alias(
            "actuals"
        ),
    )


def _drift_and_seasonal_effect(time: Column) -> Column:
    """Return the expected offset from the level at the given time index."""
    # A year's first differences sum to its drift, which is removed here and estimated separately.
    quarter_of_year = (F.pmod(time, 4) + 1).cast("int")
    seasonal_effect = (
        arrays.total(F.slice("steps", 1, quarter_of_year))
        - arrays.total(F.col("steps")) * quarter_of_year / 4
    )
    return F.col("drift") * time + seasonal_effect


def _finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)
