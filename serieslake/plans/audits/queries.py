"""Entry points that run the audits on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serieslake.folders import make_scratch_path
from serieslake.plans.audits import buckets, listings, notifications, releases
from serieslake.sources.lake import read_payloads, read_table, read_tables
from serieslake.sources.tables import publish


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link from valid directory listings, with its position and file name."""
    return listings.links(read_payloads(spark, data_dir, "listing_pages"))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file names added to or removed from each directory between fetches."""
    return listings.find_file_name_changes(
        read_payloads(spark, data_dir, "listing_pages")
    )


def mirror_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mirrored objects that their site no longer lists. A sync never deletes these."""
    tables = read_tables(spark, data_dir, "sites", "listing_pages", "stored_objects")
    return listings.find_orphaned_objects(*tables)


def recursive_listing_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every subfolder reachable through links, with its depth and file count."""
    return listings.crawl(*read_tables(spark, data_dir, "sites", "listing_pages"))


def object_digest_manifest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish a manifest with the size, digest and UTF-8 validity of every stored object."""
    manifest = buckets.build_manifest(read_table(spark, data_dir, "stored_objects"))
    return publish(manifest, out or make_scratch_path(spark, "manifest"))


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find content duplicated across object keys or sites and report the wasted storage."""
    return buckets.find_duplicates(read_table(spark, data_dir, "stored_objects"))


def store_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bucket contents against the event log for every stored or logged key."""
    return buckets.reconcile(
        *read_tables(spark, data_dir, "stored_objects", "object_events")
    )


def stale_report_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between each series file write and the next report refresh."""
    return notifications.compute_refresh_delays(
        *read_tables(spark, data_dir, "sites", "object_events")
    )


def redundant_snapshot_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON writes per key that triggered a refresh with unchanged content."""
    return notifications.find_redundant_triggers(
        read_table(spark, data_dir, "object_events")
    )


def missed_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a site's snapshot was not written."""
    return notifications.find_snapshot_gaps(
        *read_tables(spark, data_dir, "sites", "object_events")
    )


def approx_busy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose writes account for at least 1% of all creation events."""
    return notifications.find_hot_keys(read_table(spark, data_dir, "object_events"))


def release_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, revised and unchanged observations in each release."""
    return releases.summarize_releases(read_table(spark, data_dir, "observations"))


def series_revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and magnitude of each series' revisions after first publication."""
    return releases.compute_revision_sizes(read_table(spark, data_dir, "observations"))


def reprint_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations whose current values conflict across the sites that publish them."""
    return releases.find_conflicts(read_table(spark, data_dir, "observations"))
