"""Entry points for the model jobs, which run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serieslake.plans.models import (
    change_forecast,
    profiles,
    quarterly_forecast,
    shapes,
    trends,
)
from serieslake.sources.lake import read_payloads, read_table, read_tables
from serieslake.sources.objects import ObjectTable


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and observations per year."""
    return profiles.estimate_distinct_counts(
        read_table(spark, data_dir, "observations")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate quantiles of each year's values."""
    return profiles.estimate_value_quantiles(
        read_table(spark, data_dir, "observations")
    )


def series_population_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each series' yearly mean on population."""
    return trends.regress_level_on_population(
        *read_tables(spark, data_dir, "observations", "population")
    )


def population_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nation's population from 2013 to 2024, imputing missing years from its trend."""
    objects = ObjectTable(read_payloads(spark, data_dir, "stored_objects"))
    return trends.fill_population_gaps(read_table(spark, data_dir, "sites"), objects)


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly forecasts for 2024 alongside the published actuals."""
    return quarterly_forecast.forecast_year(read_table(spark, data_dir, "observations"))


def file_change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's predicted change probability for the last day and the actual outcome."""
    return change_forecast.backtest_last_day(
        read_table(spark, data_dir, "file_downloads")
    )


def next_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each file's probability of changing by the next run, to prioritise fetches."""
    return change_forecast.forecast_next_run(
        read_table(spark, data_dir, "file_downloads")
    )


def series_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by yearly trajectory, reporting the best year of each series and cluster."""
    return shapes.cluster_by_shape(read_table(spark, data_dir, "observations"))
