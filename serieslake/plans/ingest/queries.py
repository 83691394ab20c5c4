"""Ingestion jobs that replay recorded responses into a copy of the saved buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serieslake.folders import make_scratch_path
from serieslake.plans.ingest import daily, dated_runs, mirror, snapshots, transfers
from serieslake.plans.ingest.replay import load_recorded_web, restore_object_store
from serieslake.sources.lake import read_payloads, read_table, read_tables
from serieslake.sources.objects import ObjectStore, ObjectTable
from serieslake.sources.tables import publish


def mirror_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Mirror every site's directory and return one row per listed file with the action taken."""
    output_dir = out or make_scratch_path(spark, "mirror")
    sites = read_table(spark, data_dir, "sites")
    store = restore_object_store(spark, data_dir, output_dir)
    run = mirror.sync_mirror(sites, load_recorded_web(spark, data_dir), store)
    publish(run.failures, f"{output_dir}/failures")
    return run.files


def sync_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source URL and target object key of each listed file."""
    sites = read_table(spark, data_dir, "sites")
    files = mirror.explode_listed_files(
        mirror.fetch_listings(sites, load_recorded_web(spark, data_dir))
    )
    return files.select("site_id", "pos", "url", "object_key")


def sync_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files per site that a sync would insert, update, skip or fail on, without writing."""
    sites, objects = read_tables(spark, data_dir, "sites", "stored_objects")
    return mirror.preview_sync(
        sites, load_recorded_web(spark, data_dir), ObjectTable(objects)
    )


def mirror_daily_restart(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay each recorded day as a fail-fast run and return one row per run."""
    output_dir = out or make_scratch_path(spark, "dated-runs")
    ledger = dated_runs.run_in_order(
        dated_runs.get_recorded_runs(
            *read_tables(spark, data_dir, "sites", "listing_pages")
        ),
        load_recorded_web(spark, data_dir, by_day=True),
        restore_object_store(spark, data_dir, output_dir),
        f"{output_dir}/ledger",
    )
    return ledger.drop("error")


def api_snapshot(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Snapshot every site's API and return each site's outcome and snapshot control totals."""
    output_dir = out or make_scratch_path(spark, "snapshot")
    sites = read_table(spark, data_dir, "sites")
    store = restore_object_store(spark, data_dir, output_dir)
    run = snapshots.snapshot_apis(sites, load_recorded_web(spark, data_dir), store)
    publish(run.failures, f"{output_dir}/failures")
    return run.outcomes.join(
        snapshots.compute_control_totals(sites, store), "site_id", "left"
    )


def export_objects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the buckets to a directory tree and return the metadata read back for each object."""
    store = ObjectStore(spark, out or make_scratch_path(spark, "export"))
    return transfers.export_tree(
        read_payloads(spark, data_dir, "stored_objects"), store
    )


def daily_ingest_and_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the daily pipeline and combine the three reports by refreshed site and series."""
    output_dir = out or make_scratch_path(spark, "daily")
    sites = read_table(spark, data_dir, "sites")
    store = restore_object_store(spark, data_dir, output_dir)
    return daily.run_daily(
        sites, load_recorded_web(spark, data_dir), store, output_dir
    ).reports.by_series()
