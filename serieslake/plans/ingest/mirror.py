"""Non-recursive mirroring of each site's web directory into its bucket.

Each listed file name is appended to `base_url` to form its URL and to `key_prefix` to form its
object key. Only new and changed files are written, a failed fetch never overwrites an object, and
nothing is ever deleted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.functions import markup
from serieslake.functions.content import has_changed
from serieslake.functions.evaluation import evaluate_once
from serieslake.operators.staging import checkpoint, staging_area
from serieslake.operators.tasks import run_concurrently, repartition_small_scan
from serieslake.sources.objects import OBJECT_KEY, ObjectSource, ObjectStore
from serieslake.sources.web import WebSources

_CONTENT_TYPE = "text/plain"


class MirrorRun(NamedTuple):
    """The action a sync took for each listed file, and the failed listing and file requests."""

    files: DataFrame
    failures: DataFrame


def sync_mirror(sites: DataFrame, web: WebSources, store: ObjectStore) -> MirrorRun:
    """Copy every site's new and changed files. A failed file does not block the others.

    `files` has each listed file's `action` (insert, update, unchanged or failed) and the `md5` and
    `size_bytes` of the stored object after the sync. With live sources, each body is compared in
    the task that fetched it and retained only if it must be written; bodies are never shuffled.
    """
    spark, is_write = sites.sparkSession, _is_write()
    with staging_area(spark, "sync") as checkpoint_fn:
        listings = checkpoint_fn(
            fetch_listings(sites.select("site_id", "base_url", "key_prefix"), web)
        )
        sync_plan = _fetch_and_compare(
            store.describe_and_remember(explode_listed_files(listings), checkpoint_fn),
            web,
        ).select(
            *OBJECT_KEY,
            "url",
            "action",
            "error",
            F.when(is_write, F.col("md5")).otherwise(F.col("stored_md5")).alias("md5"),
            F.when(is_write, F.col("size_bytes"))
            .otherwise(F.col("stored_bytes"))
            .alias("size_bytes"),
            F.when(is_write, F.col("content")).alias("content"),
        )
        sync_plan = checkpoint_fn(sync_plan)
        failed = failures(listings, "listing", "base_url").union(
            failures(sync_plan, "file", "url")
        )
        _, *results = run_concurrently(
            spark,
            lambda: put_files(
                repartition_small_scan(sync_plan.filter(is_write), OBJECT_KEY), store
            ),
            lambda: checkpoint(
                sync_plan.select(*OBJECT_KEY, "action", "md5", "size_bytes"),
                "synced-files",
            ),
            lambda: checkpoint(failed, "sync-failures"),
        )
    return MirrorRun(*results)


def preview_sync(sites: DataFrame, web: WebSources, objects: ObjectSource) -> DataFrame:
    """Dry-run a sync and return each site's file counts by action and total bytes to write."""
    action = F.col("action")
    with staging_area(sites.sparkSession, "preview") as checkpoint_fn:
        listings = checkpoint_fn(
            fetch_listings(sites.select("site_id", "base_url", "key_prefix"), web)
        )
        counts = (
            _fetch_and_compare(
                checkpoint_fn(objects.describe(explode_listed_files(listings))), web
            )
            .groupBy("site_id")
            .agg(
                F.count_if(action == "insert").alias("inserts"),
                F.count_if(action == "update").alias("updates"),
                F.count_if(action == "unchanged").alias("unchanged"),
                F.count_if(action == "failed").alias("failed"),
                F.sum(F.when(_is_write(), F.col("size_bytes"))).alias("bytes_to_write"),
            )
        )
        listing_status = listings.select(
            "site_id", F.col("error").isNull().alias("listing_ok")
        )
        return checkpoint(
            listing_status.join(counts, "site_id", "left").fillna(0), "sync-preview"
        )


def fetch_listings(sites: DataFrame, web: WebSources) -> DataFrame:
    """Add the file `names` listed at each `base_url`, or an `error`. Each Spark action refetches."""
    pages = web.listings.fetch(sites.withColumn("url", F.col("base_url")))
    names = evaluate_once(
        markup.extract_file_names(markup.hrefs(F.col("content").cast("string")))
    )
    return pages.select(*sites.columns, names.alias("names"), "error")


def explode_listed_files(listings: DataFrame) -> DataFrame:
    """Return one row per listed `name`, with its `pos` on the page, `url` and `object_key`."""
    return (
        listings.select("*", F.posexplode("names").alias("pos", "name"))
        .withColumns(
            {
                "url": F.concat("base_url", "name"),
                "object_key": F.concat("key_prefix", "name"),
            }
        )
        .drop("base_url", "key_prefix", "names", "error")
    )


def put_files(files: DataFrame, store: ObjectStore) -> None:
    """Write mirrored files byte for byte at their keys, as plain text, and log the writes."""
    store.put(
        files.select(*OBJECT_KEY, "content", F.lit(_CONTENT_TYPE).alias("content_type"))
    )


def failures(fetched: DataFrame, kind: str, url_col: str) -> DataFrame:
    """Return the rows with an `error`, in the failure schema shared by all ingestion jobs."""
    failed = fetched.filter(F.col("error").isNotNull())
    return failed.select(
        "site_id", F.lit(kind).alias("kind"), F.col(url_col).alias("url"), "error"
    )


def _fetch_and_compare(file_metadata: DataFrame, web: WebSources) -> DataFrame:
    action = (
        F.when(F.col("error").isNotNull(), "failed")
        .when(~has_changed(F.col("md5"), F.col("stored_md5")), "unchanged")
        .when(F.col("stored_md5").isNull(), "insert")
        .otherwise("update")
    )
    return web.files.fetch(file_metadata).withColumn("action", action)


def _is_write() -> Column:
    return F.col("action").isin("insert", "update")
