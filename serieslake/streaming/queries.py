"""Entry points that run each streaming job over all available data in its source table.

A job resumes from its checkpoint in `out`, or starts in a new scratch directory if `out` is unset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serieslake.folders import make_scratch_path
from serieslake.plans.ingest.replay import restore_object_store
from serieslake.sources.lake import read_table, read_tables, stream_table
from serieslake.sources.objects import ObjectTable
from serieslake.streaming import mirror, notifications, refresh, reports


def event_report_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the reports of every site with a JSON write and return one summary row for each."""
    sites = read_table(spark, data_dir, "sites")
    objects = ObjectTable(read_table(spark, data_dir, "stored_objects"))
    job = refresh.ReportRefresh(
        sites, objects, out or make_scratch_path(spark, "refresh")
    )
    return job.catch_up(stream_table(spark, data_dir, "object_events"))


def stream_json_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the deduplicated queue of JSON object creation events."""
    job = notifications.TriggerQueue(
        spark, out or make_scratch_path(spark, "trigger-queue")
    )
    return job.catch_up(stream_table(spark, data_dir, "object_events"))


def stream_store_inventory(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the objects that exist according to the creation and removal events."""
    job = notifications.StoreInventory(
        spark, out or make_scratch_path(spark, "inventory")
    )
    return job.catch_up(stream_table(spark, data_dir, "object_events"))


def stream_write_volume(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return hourly totals of writes, refresh triggers and bytes written."""
    job = notifications.WriteVolume(
        spark, out or make_scratch_path(spark, "write-volume")
    )
    return job.catch_up(stream_table(spark, data_dir, "object_events"))


def stream_refresh_bursts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sessionize each site's JSON writes into bursts with gaps of at most five minutes."""
    job = notifications.RefreshBursts(spark, out or make_scratch_path(spark, "bursts"))
    return job.catch_up(stream_table(spark, data_dir, "object_events"))


def stream_mirror_updates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply all downloads to a copy of the buckets and return each downloaded key's state."""
    sites, objects = read_tables(spark, data_dir, "sites", "stored_objects")
    output_dir = out or make_scratch_path(spark, "mirror-updates")
    job = mirror.MirrorUpdates(
        sites, restore_object_store(spark, data_dir, output_dir), output_dir
    )
    job.catch_up(stream_table(spark, data_dir, "file_downloads"))
    return job.compared_with(ObjectTable(objects))


def stream_best_year(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each series' best year among its current observations."""
    job = reports.LiveBestYears(
        spark, out or make_scratch_path(spark, "live-best-years")
    )
    return job.catch_up(stream_table(spark, data_dir, "observations"))


def stream_population_stats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each site's population statistics from its latest valid API response."""
    job = reports.LivePopulationStatistics(
        spark, out or make_scratch_path(spark, "live-statistics")
    )
    return job.catch_up(stream_table(spark, data_dir, "api_responses"))


def stream_with_population(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join observations from 2013 onward to their year's population, appending each exactly once."""
    population = read_table(spark, data_dir, "population")
    job = reports.LivePopulationJoin(
        population, out or make_scratch_path(spark, "with-population")
    )
    return job.catch_up(stream_table(spark, data_dir, "observations"))
