"""Incrementally update the mirror from a stream of downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions import responses, urls
from serieslake.functions.content import digest_columns, has_changed
from serieslake.operators.ranking import get_latest_per_group
from serieslake.operators.staging import CheckpointFn, staging_area
from serieslake.operators.tasks import repartition_small_scan
from serieslake.plans.ingest.mirror import put_files
from serieslake.sources.objects import OBJECT_KEY, ObjectSource, ObjectStore
from serieslake.sources.tables import BucketedTable
from serieslake.streaming.jobs import UpdateJob

_LEDGER_SCHEMA = (
    "site_id bigint, object_key string, fetched_at timestamp_ntz, fetch_id bigint, md5 string,"
    " size_bytes bigint"
)


def get_latest_downloads_by_key(
    sites: DataFrame, file_downloads: DataFrame
) -> DataFrame:
    """Return the fetch order and `content` of the latest valid download per site and `object_key`."""
    with_file_name = file_downloads.withColumn("name", urls.last_segment("url"))
    valid_downloads = with_file_name.filter(
        responses.is_valid_response("content")
        & ~F.col("name").isin(*urls.INVALID_FILE_NAMES)
    )
    latest = get_latest_per_group(
        valid_downloads, ["site_id", "name"], responses.FETCH_ORDER
    )
    object_key = F.concat("key_prefix", "name").alias("object_key")
    return sites.join(latest, "site_id").select(
        "site_id", object_key, *responses.FETCH_ORDER, "content"
    )


class MirrorUpdates(UpdateJob):
    """Writes a download to the store if it is the latest for its key and its content has changed.

    A ledger tracks the latest download per key, so late data never overwrites newer content. The
    ledger is updated after the store, so a batch interrupted between the two completes on replay.
    """

    def __init__(
        self, sites: DataFrame, store: ObjectStore, output_dir: str, buckets: int = 16
    ):
        super().__init__(sites.sparkSession, output_dir)
        self._sites = sites
        self._store = store
        self._ledger = BucketedTable(
            self._spark,
            f"{output_dir}/ledger",
            _LEDGER_SCHEMA,
            OBJECT_KEY,
            responses.FETCH_ORDER,
            OBJECT_KEY,
            buckets,
        )

    def result(self) -> DataFrame:
        """Return each downloaded key with the fetch ID, digest and size of its current content."""
        return self._ledger.read().drop("fetched_at")

    def compared_with(self, baseline: ObjectSource) -> DataFrame:
        """Return the result with a `changed` flag relative to an earlier snapshot of the store."""
        is_changed = has_changed(F.col("md5"), F.col("stored_md5"))
        compared = baseline.describe(self.result()).withColumn("changed", is_changed)
        return compared.drop("stored_md5", "stored_bytes")

    def _transform(self, source: DataFrame) -> DataFrame:
        return source.filter(responses.is_valid_response("content"))

    def _apply(self, batch: DataFrame) -> None:
        latest_downloads = get_latest_downloads_by_key(self._sites, batch).select(
            "*", *digest_columns()
        )
        with staging_area(self._spark, "downloads") as checkpoint:
            downloads = checkpoint(latest_downloads)
            self._write_changed(downloads, checkpoint)
            self._ledger.merge(downloads.drop("content"))

    def _write_changed(self, downloads: DataFrame, checkpoint: CheckpointFn) -> None:
        with_stored_metadata = self._store.describe_and_remember(
            downloads.drop("content"), checkpoint
        )
        changed = with_stored_metadata.filter(
            has_changed(F.col("md5"), F.col("stored_md5"))
        )
        to_write = changed.join(self._outdated(changed), "fetch_id", "left_anti")
        put_files(
            repartition_small_scan(downloads, OBJECT_KEY).join(
                to_write, "fetch_id", "left_semi"
            ),
            self._store,
        )

    def _outdated(self, downloads: DataFrame) -> DataFrame:
        """Return the fetch IDs of downloads that are no newer than their key's ledger entry."""
        version = F.struct(*responses.FETCH_ORDER)
        ledger_entries = self._ledger.matching(downloads.select(*OBJECT_KEY))
        return (
            downloads.join(
                ledger_entries.select(*OBJECT_KEY, version.alias("known")),
                list(OBJECT_KEY),
            )
            .filter(version <= F.col("known"))
            .select("fetch_id")
        )
