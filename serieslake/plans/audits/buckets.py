"""Bucket audits: object manifests, duplicate detection and event log reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions import events
from serieslake.functions.content import digest_columns
from serieslake.operators.ranking import get_latest_per_group
from serieslake.sources.objects import OBJECT_KEY


def build_manifest(stored_objects: DataFrame) -> DataFrame:
    """Return each object's size and MD5 digest, and whether it is valid UTF-8."""
    md5, size_bytes = digest_columns()
    is_utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    return stored_objects.select(*OBJECT_KEY, size_bytes, md5, is_utf8.alias("is_utf8"))


def find_duplicates(stored_objects: DataFrame) -> DataFrame:
    """Find non-empty content stored more than once and report the bytes wasted on duplicates."""
    return (
        build_manifest(stored_objects)
        .filter(F.col("size_bytes") > 0)
        .groupBy("md5", "size_bytes")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("site_id").alias("site_count"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("wasted_bytes", F.col("size_bytes") * (F.col("copies") - 1))
    )


def reconcile(stored_objects: DataFrame, object_events: DataFrame) -> DataFrame:
    """Reconcile every stored or logged object key against its latest creation or removal event.

    For stored objects, `state` is `ok`, `different`, `unverified` (the event has no digest),
    `not_removed` or `unlogged`. For absent objects, it is `removed` or `missing`.
    """
    latest_events = get_latest_per_group(
        object_events.filter(events.is_object_change()), OBJECT_KEY, events.EVENT_ORDER
    )
    stored_digests = stored_objects.select(
        *OBJECT_KEY, F.md5("content").alias("stored_md5")
    )
    is_absent = F.col("stored_md5").isNull()
    state = (
        F.when(is_absent & events.is_creation(), "missing")
        .when(is_absent, "removed")
        .when(F.col("event_id").isNull(), "unlogged")
        .when(~events.is_creation(), "not_removed")
        .when(F.col("md5").isNull(), "unverified")
        .when(F.translate("md5", "ABCDEF", "abcdef") == F.col("stored_md5"), "ok")
        .otherwise("different")
    )
    joined_df = stored_digests.join(latest_events, list(OBJECT_KEY), "full")
    return joined_df.select(*OBJECT_KEY, "event_id", state.alias("state"))
