"""The three per-site reports, built from the series file and snapshot in each site's bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions import cells
from serieslake.operators.joins import lookup_join
from serieslake.operators.staging import CheckpointFn, staging_area
from serieslake.operators.tasks import run_concurrently
from serieslake.plans.reports.best_year import get_top_row
from serieslake.plans.reports.population import FIRST_YEAR, compute_statistics
from serieslake.sources.delimited import (
    SERIES_COLUMNS,
    parse_file_lines,
    stage_file_lines,
)
from serieslake.sources.objects import ObjectSource, read_site_objects
from serieslake.sources.observations import OBSERVATION_KEY
from serieslake.sources.population import extract_population, read_snapshots
from serieslake.sources.tables import GroupTable

_BEST_YEARS_SCHEMA = "site_id bigint, series_id string, year int, value double"
_STATISTICS_SCHEMA = (
    "site_id bigint, n bigint, mean_population double, stddev_population double"
)
_WITH_POPULATION_SCHEMA = "site_id bigint, series_id string, year int, period string, value double, population bigint"
_LINES_PER_CHUNK = 10_000


def read_site_observations(
    sites: DataFrame, objects: ObjectSource, checkpoint_fn: CheckpointFn | None = None
) -> DataFrame:
    """Parse each site's series file into typed rows, dropping those without a series ID or year.

    The parsed rows are staged if `checkpoint_fn` is given.
    """
    files = read_site_objects(sites, objects, "data_key")
    parsers = {name: SERIES_COLUMNS[name] for name in (*OBSERVATION_KEY, "value")}
    parsed = (
        stage_file_lines(files, parsers, checkpoint_fn)
        if checkpoint_fn
        else parse_file_lines(files, parsers)
    )
    valid = parsed.dropna(subset=["series_id", "year"])
    return valid.select("site_id", *OBSERVATION_KEY, "value", "line_no")


def read_site_population(sites: DataFrame, objects: ObjectSource) -> DataFrame:
    """Read `year` and `population` from each site's snapshot, skipping malformed snapshots."""
    return extract_population(read_snapshots(sites, objects)).select(
        "site_id", "year", "population"
    )


class SiteReports:
    """Report tables for all sites. Each write replaces only the rows of the given sites."""

    def __init__(self, spark: SparkSession, output_dir: str):
        def make_table(name: str, schema: str, *sort_cols: str) -> GroupTable:
            return GroupTable(
                spark, f"{output_dir}/{name}", schema, ["site_id"], sort_cols
            )

        self._spark = spark
        self.best_years = make_table("best_years", _BEST_YEARS_SCHEMA, "series_id")
        self.population_statistics = make_table(
            "population_statistics", _STATISTICS_SCHEMA
        )
        self.with_population = make_table("with_population", _WITH_POPULATION_SCHEMA)

    def refresh(self, sites: DataFrame, objects: ObjectSource) -> None:
        """Read both inputs in full and overwrite all three reports for the given sites."""
        # Read the inputs once so the reports stay consistent even if an input changes mid-run.
        with staging_area(self._spark, "report-inputs") as checkpoint_fn:
            observations, population = run_concurrently(
                self._spark,
                lambda: read_site_observations(sites, objects, checkpoint_fn),
                lambda: checkpoint_fn(read_site_population(sites, objects)),
            )
            run_concurrently(
                self._spark,
                lambda: self.write_best_years(sites, observations),
                lambda: self.write_population_statistics(sites, population),
                lambda: self.write_with_population(sites, observations, population),
            )

    def write_best_years(self, sites: DataFrame, observations: DataFrame) -> None:
        """Write the row with the highest numeric value for each series, sorted by `series_id`."""
        best = get_top_row(observations, ["site_id", "series_id"])
        self.best_years.replace(sites, best.repartitionByRange("site_id", "series_id"))

    def write_population_statistics(
        self, sites: DataFrame, population: DataFrame
    ) -> None:
        """Write one statistics row per site, including sites with no population records."""
        with_all_sites = population.unionByName(
            sites.select("site_id"), allowMissingColumns=True
        )
        self.population_statistics.replace(
            sites, compute_statistics(with_all_sites, ["site_id"])
        )

    def write_with_population(
        self, sites: DataFrame, observations: DataFrame, population: DataFrame
    ) -> None:
        """Write observations from `FIRST_YEAR` onward, left joined to population by site and year.

        `observations` is the output of `read_site_observations`. Stage `population` first, since
        it is counted to decide whether to broadcast it.
        """
        # Salt by file chunk so that population rows are replicated only for large sites.
        chunk_id = F.floor(F.col("line_no") / _LINES_PER_CHUNK)
        recent = observations.filter(F.col("year") >= FIRST_YEAR).withColumn(
            "stretch", chunk_id
        )
        typed_population = population.withColumn("year", cells.four_digit_year("year"))
        joined = lookup_join(
            recent, typed_population, ["site_id", "year"], salt_by=["stretch"]
        )
        self.with_population.replace(sites, joined)

    def by_series(self, sites: DataFrame | None = None) -> DataFrame:
        """Return each best-year row with its series' joined row count and its site's statistics.

        If `sites` is given, the tables are filtered to those sites before aggregating.
        """

        def read_report(table: GroupTable) -> DataFrame:
            return table.read() if sites is None else table.matching(sites)

        observations, best_years, site_stats = run_concurrently(
            self._spark,
            lambda: read_report(self.with_population),
            lambda: read_report(self.best_years),
            lambda: read_report(self.population_statistics).drop("n"),
        )
        series_keys = ["site_id", "series_id"]
        joined_counts = observations.groupBy(series_keys).agg(
            F.count("*").alias("joined_rows")
        )
        best_with_counts = best_years.join(joined_counts, series_keys, "left").fillna(
            0, ["joined_rows"]
        )
        return lookup_join(
            best_with_counts, site_stats, ["site_id"], salt_by=["series_id"]
        )

    def by_site(self) -> DataFrame:
        """Return report row counts and population statistics for each site that has reports."""
        series_counts = (
            self.best_years.read().groupBy("site_id").agg(F.count("*").alias("series"))
        )
        joined_counts = (
            self.with_population.read()
            .groupBy("site_id")
            .agg(
                F.count("*").alias("joined_rows"),
                F.count_if(F.col("population").isNull()).alias("unmatched_rows"),
            )
        )
        count_cols = ["series", "joined_rows", "unmatched_rows"]
        return (
            self.population_statistics.read()
            .join(series_counts, "site_id", "left")
            .join(joined_counts, "site_id", "left")
            .fillna(0, count_cols)
            .select("site_id", *count_cols, "mean_population", "stddev_population")
        )
