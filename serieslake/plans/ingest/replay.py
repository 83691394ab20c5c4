"""Helpers for replaying ingestion from the recorded responses and buckets in the input tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from serieslake.folders import Folder
from serieslake.sources.lake import read_payloads, read_tables
from serieslake.sources.objects import ObjectStore
from serieslake.sources.web import WebSources


def load_recorded_web(
    spark: SparkSession, data_dir: str, by_day: bool = False
) -> WebSources:
    """Return web sources that replay the responses recorded in the three request tables."""
    recordings = read_tables(
        spark, data_dir, "listing_pages", "file_downloads", "api_responses"
    )
    return WebSources.recorded(*recordings, by_day=by_day)


def restore_object_store(
    spark: SparkSession, data_dir: str, output_dir: str
) -> ObjectStore:
    """Return the store at `<output_dir>/store`, seeding it from `stored_objects` on first use."""
    root = Folder(spark, output_dir) / "store"
    store = ObjectStore(spark, root.uri)
    if not root.is_complete():
        store.restore(read_payloads(spark, data_dir, "stored_objects"))
        root.mark_complete()
    return store
