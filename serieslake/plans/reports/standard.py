"""The three standard reports, built from one observations dataset and one population table.

Inputs may come from tables, or from text files via `read_observation_files` and
`read_population_files`. Each report is written to its own table under `output_dir`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from serieslake.operators.tasks import run_concurrently
from serieslake.plans.reports import best_year, population
from serieslake.sources.tables import publish

RANKINGS = {"text": best_year.by_text, "number": best_year.by_number}


class StandardReports(NamedTuple):
    """The three reports, read back from their output tables."""

    best_years: DataFrame
    population_statistics: DataFrame
    with_population: DataFrame


def write_reports(
    observations: DataFrame,
    population_df: DataFrame,
    output_dir: str,
    rank_by: str = "text",
) -> StandardReports:
    """Compute and write all three reports."""
    reports = run_concurrently(
        observations.sparkSession,
        lambda: write_best_years(observations, output_dir, rank_by),
        lambda: write_population_statistics(population_df, output_dir),
        lambda: write_with_population(observations, population_df, output_dir),
    )
    return StandardReports(*reports)


def write_best_years(
    observations: DataFrame, output_dir: str, rank_by: str = "text"
) -> DataFrame:
    """Write each series' best year, sorted by `series_id`. `rank_by` is a key of `RANKINGS`."""
    return publish(
        RANKINGS[rank_by](observations).orderBy("series_id"), f"{output_dir}/best_years"
    )


def write_population_statistics(population_df: DataFrame, output_dir: str) -> DataFrame:
    """Write a single row with the mean and sample standard deviation of the population."""
    return publish(
        population.compute_statistics(population_df).drop("n"),
        f"{output_dir}/population_statistics",
    )


def write_with_population(
    observations: DataFrame, population_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write recent raw observations, without footnotes, joined to population by year."""
    projected = observations.select("series_id", "year", "period", "value")
    return publish(
        population.join_population(projected, population_df),
        f"{output_dir}/with_population",
    )
