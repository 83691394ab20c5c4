"""Entry points that run each report against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serieslake.folders import make_scratch_path
from serieslake.operators.staging import staged
from serieslake.plans.reports import annual, best_year, population, series, standard
from serieslake.plans.reports.sites import (
    SiteReports,
    read_site_observations,
    read_site_population,
)
from serieslake.sources.lake import read_table, read_tables
from serieslake.sources.objects import ObjectTable
from serieslake.sources.tables import publish


def best_year_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each series' best year, ranking values lexicographically."""
    observations = read_table(spark, data_dir, "observations")
    return standard.write_best_years(
        observations, out or make_scratch_path(spark, "report"), "text"
    )


def best_year_numeric(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each series' best year, ranking values numerically."""
    observations = read_table(spark, data_dir, "observations")
    return standard.write_best_years(
        observations, out or make_scratch_path(spark, "report"), "number"
    )


def best_year_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the best-year report, as shown in the console."""
    return best_year.preview(
        best_year.by_text(read_table(spark, data_dir, "observations"))
    )


def best_year_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year with the largest total across periods for each series."""
    return best_year.rank_by_total(read_table(spark, data_dir, "observations"))


def best_year_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series whose lexicographic and numeric rankings disagree."""
    return best_year.audit_ranking_order(read_table(spark, data_dir, "observations"))


def best_year_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' best year after removing outliers with three-sigma clipping."""
    return best_year.rank_without_outliers(read_table(spark, data_dir, "observations"))


def best_year_backfill(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill the best-year report for every past quarter end, partitioned by `as_of`."""
    reports = best_year.backfill_quarter_ends(
        read_table(spark, data_dir, "observations")
    )
    rebalanced = reports.hint("rebalance", "as_of")
    return publish(
        rebalanced, out or make_scratch_path(spark, "backfill"), partition_by=["as_of"]
    )


def best_period_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period with the highest numeric value per series and year, across all releases."""
    return best_year.get_best_periods(read_table(spark, data_dir, "observations"))


def population_stats_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the mean and sample standard deviation of the population from 2013 to 2018."""
    population_df = read_table(spark, data_dir, "population")
    return standard.write_population_statistics(
        population_df, out or make_scratch_path(spark, "report")
    )


def observations_with_population(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all observations from 2013 onward, joined to population by year."""
    inputs = read_tables(spark, data_dir, "observations", "population")
    return standard.write_with_population(
        *inputs, out or make_scratch_path(spark, "report")
    )


def population_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which years have missing values or fan-out in the population join."""
    return population.check_join_coverage(
        *read_tables(spark, data_dir, "observations", "population")
    )


def best_year_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' best year since 2013, with that year's population."""
    return population.best_years(
        *read_tables(spark, data_dir, "observations", "population")
    )


def per_capita_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' yearly mean per million inhabitants, from 2013 onward."""
    return population.compute_per_capita(
        *read_tables(spark, data_dir, "observations", "population")
    )


def series_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean and sample standard deviation from 2013 to 2018."""
    return series.compute_range_statistics(read_table(spark, data_dir, "observations"))


def top_series_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series per year, ranked by their highest period value."""
    return series.rank_top_series(read_table(spark, data_dir, "observations"))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each observation's latest value with the same period of the previous year."""
    return series.compute_yoy_changes(read_table(spark, data_dir, "observations"))


def series_quarter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing quarters within each quarterly series."""
    return series.find_missing_quarters(read_table(spark, data_dir, "observations"))


def annual_figure_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published annual values with those derived from quarterly or monthly data."""
    return annual.reconcile_annual_values(read_table(spark, data_dir, "observations"))


def site_best_years(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each site's best-year report from its mirrored series file."""
    sites, objects = _read_sites_and_objects(spark, data_dir)
    reports = SiteReports(spark, out or make_scratch_path(spark, "site-reports"))
    reports.write_best_years(sites, read_site_observations(sites, objects))
    return reports.best_years.read()


def site_population_stats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each site's population statistics from its stored snapshot."""
    sites, objects = _read_sites_and_objects(spark, data_dir)
    reports = SiteReports(spark, out or make_scratch_path(spark, "site-reports"))
    reports.write_population_statistics(sites, read_site_population(sites, objects))
    return reports.population_statistics.read()


def site_observations_with_population(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each site's observations from 2013 onward, joined to its own population snapshot."""
    sites, objects = _read_sites_and_objects(spark, data_dir)
    reports = SiteReports(spark, out or make_scratch_path(spark, "site-reports"))
    with staged(read_site_population(sites, objects), "records") as population_df:
        reports.write_with_population(
            sites, read_site_observations(sites, objects), population_df
        )
    return reports.with_population.read()


def _read_sites_and_objects(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ObjectTable]:
    sites, objects = read_tables(spark, data_dir, "sites", "stored_objects")
    return sites, ObjectTable(objects)
