"""Incrementally update the three standard reports as observations and API responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serieslake.functions import responses
from serieslake.operators.ranking import get_latest_per_group
from serieslake.operators.staging import staged
from serieslake.operators.tasks import repartition_small_scan
from serieslake.plans.reports.best_year import get_top_row
from serieslake.plans.reports.population import join_population, compute_statistics
from serieslake.sources.observations import (
    OBSERVATION_KEY,
    RELEASE_ORDER,
    clean_rows,
    clean_keyed_rows,
)
from serieslake.sources.population import extract_population, filter_valid_responses
from serieslake.sources.tables import BucketedTable, MergeTable
from serieslake.streaming.jobs import AppendJob, UpdateJob


class LiveBestYears(UpdateJob):
    """Maintains each series' best year among its current observations.

    A revision can lower the top value, so a running maximum is not enough. The current
    observations are also stored and used to re-rank the series affected by each batch.
    Series are partitioned into `buckets` buckets, and a batch reads only the affected ones.
    """

    def __init__(self, spark: SparkSession, output_dir: str, buckets: int = 16):
        super().__init__(spark, output_dir)
        current_schema = (
            "series_id string, year int, period string, value double, released_at timestamp_ntz,"
            " line_id bigint"
        )
        report_schema = "series_id string, year int, value double"
        series_key = ["series_id"]
        self._current = BucketedTable(
            spark,
            f"{output_dir}/current",
            current_schema,
            OBSERVATION_KEY,
            RELEASE_ORDER,
            series_key,
            buckets,
        )
        self._report = BucketedTable(
            spark,
            f"{output_dir}/best_years",
            report_schema,
            series_key,
            (),
            series_key,
            buckets,
        )

    def result(self) -> DataFrame:
        """Return one row per series with its highest current value and that value's year."""
        return self._report.read()

    def _transform(self, source: DataFrame) -> DataFrame:
        return clean_keyed_rows(source).select(
            *OBSERVATION_KEY, "value", *RELEASE_ORDER
        )

    def _apply(self, batch: DataFrame) -> None:
        merged = self._current.merge(batch)
        with staged(
            merged.select("series_id").distinct(), "touched-series"
        ) as affected_series:
            self._report.merge(get_top_row(self._current.matching(affected_series)))


class LivePopulationStatistics(UpdateJob):
    """Maintains population statistics from each site's latest valid response, ignoring failures."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = (
            "site_id bigint, fetched_at timestamp_ntz, fetch_id bigint, n bigint,"
            " mean_population double, stddev_population double"
        )
        self._report = MergeTable(
            spark,
            f"{output_dir}/population_statistics",
            schema,
            ["site_id"],
            responses.FETCH_ORDER,
        )

    def result(self) -> DataFrame:
        """Return the fetch ID and statistics for each site that has a valid response."""
        return self._report.read().drop("fetched_at")

    def _transform(self, source: DataFrame) -> DataFrame:
        return source.filter(responses.is_valid_response("body"))

    def _apply(self, batch: DataFrame) -> None:
        valid_responses = filter_valid_responses(
            repartition_small_scan(batch, ["fetch_id"])
        )
        latest = get_latest_per_group(
            valid_responses, ["site_id"], responses.FETCH_ORDER
        )
        self._report.merge(
            compute_statistics(
                extract_population(latest), ["site_id", *responses.FETCH_ORDER]
            )
        )


class LivePopulationJoin(AppendJob):
    """Cleans incoming observations from 2013 onward and joins each to its year's population."""

    schema = "line_id bigint, series_id string, year int, period string, value double, population bigint"

    def __init__(self, population: DataFrame, output_dir: str):
        super().__init__(population.sparkSession, output_dir)
        self._population = population

    def _transform(self, source: DataFrame) -> DataFrame:
        observations = clean_rows(source.select("line_id", *OBSERVATION_KEY, "value"))
        return join_population(observations, self._population)
