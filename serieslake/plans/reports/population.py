"""Population statistics and reports that join observations to population by year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions import cells
from serieslake.operators.joins import lookup_join
from serieslake.plans.reports.best_year import by_number
from serieslake.sources.observations import has_value, apply_per_series

# Joined reports start at FIRST_YEAR; statistics cover FIRST_YEAR to LAST_YEAR inclusive.
FIRST_YEAR = 2013
LAST_YEAR = 2018


def compute_statistics(
    population: DataFrame,
    group_cols: Sequence[str] = (),
    start_year: int = FIRST_YEAR,
    end_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute the count `n`, mean and sample standard deviation of population over a year range.

    Years are compared as raw API strings, so `20150` is included and a padded `2018 ` is excluded.
    Duplicates are counted, and a group with no values in the range still produces a row.
    """
    value_in_range = F.when(
        F.col("year").between(str(start_year), str(end_year)), F.col("population")
    )
    return population.groupBy(*group_cols).agg(
        F.count(value_in_range).alias("n"),
        F.avg(value_in_range).alias("mean_population"),
        F.stddev_samp(value_in_range).alias("stddev_population"),
    )


def join_population(
    observations: DataFrame, population: DataFrame, start_year: int = FIRST_YEAR
) -> DataFrame:
    """Left join observations from `start_year` onward to `population` by year.

    Duplicate population years fan out rows, and missing years yield a null population.
    `observations` may be a streaming DataFrame.
    """
    recent = observations.withColumn("year", F.col("year").try_cast("int")).filter(
        F.col("year") >= start_year
    )
    joined = lookup_join(recent, _filter_numeric_years(population), ["year"])
    return joined.select(*recent.columns, "population")


def check_join_coverage(
    observations: DataFrame, population: DataFrame, start_year: int = FIRST_YEAR
) -> DataFrame:
    """Report missing or duplicate `join_population` matches per year, using only row counts."""
    population_counts = (
        _filter_numeric_years(population)
        .groupBy("year")
        .agg(
            F.count("*").alias("population_rows"),
            F.count("population").alias("figures"),
        )
    )
    match_count = F.col("population_rows")
    state = (
        F.when(match_count == 0, "missing")
        .when(match_count > 1, "repeated")
        .when(F.col("figures") == 0, "no_figure")
        .otherwise("ok")
    )
    joined_rows = F.col("observation_rows") * F.greatest(match_count, F.lit(1))
    return (
        observations.filter(F.col("year") >= start_year)
        .groupBy("year")
        .agg(F.count("*").alias("observation_rows"))
        .join(population_counts, "year", "left")
        .fillna(0, ["population_rows"])
        .withColumns({"joined_rows": joined_rows, "state": state})
        .drop("figures")
    )


def best_years(
    observations: DataFrame, population: DataFrame, start_year: int = FIRST_YEAR
) -> DataFrame:
    """Return each series' highest numeric value since `start_year`, with that year's population."""
    best = by_number(observations.filter(F.col("year") >= start_year))
    return _with_mean_population(best.filter(has_value()), population)


def compute_per_capita(
    observations: DataFrame, population: DataFrame, start_year: int = FIRST_YEAR
) -> DataFrame:
    """Compute each series' yearly mean of latest values, absolute and `per_million` inhabitants."""

    def compute_yearly_means(latest: DataFrame) -> DataFrame:
        grouped = latest.filter(has_value()).groupBy("series_id", "year")
        return grouped.agg(F.count("*").alias("n"), F.avg("value").alias("mean_value"))

    yearly_means = apply_per_series(
        observations.filter(F.col("year") >= start_year), compute_yearly_means
    )
    per_million = F.try_divide(F.col("mean_value") * 1_000_000, "population")
    return _with_mean_population(yearly_means, population).withColumn(
        "per_million", per_million
    )


def _filter_numeric_years(population: DataFrame) -> DataFrame:
    """Keep population rows whose year is all digits. Other rows are dropped without error."""
    parsed = population.select(cells.whole_number("year").alias("year"), "population")
    return parsed.filter(F.col("year").isNotNull())


def _with_mean_population(df: DataFrame, population: DataFrame) -> DataFrame:
    """Join population by year, averaging duplicate years to avoid fan-out.

    A population year matches only if its trimmed string is the canonical form of the row's year.
    """
    is_canonical_year = F.trim("year") == F.col("year").try_cast("int").cast("string")
    yearly_means = (
        _filter_numeric_years(population.filter(is_canonical_year))
        .groupBy("year")
        .agg(F.avg("population").alias("population"))
    )
    return lookup_join(df, yearly_means, ["year"]).select(*df.columns, "population")
