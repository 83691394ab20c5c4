"""Access site buckets through a writable file-backed store or a read-only table of objects."""

from __future__ import annotations

import hashlib
import logging
import uuid
from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.folders import Folder
from serieslake.functions import events
from serieslake.functions.content import digest_columns
from serieslake.operators.calls import call_per_row
from serieslake.operators.joins import fits_broadcast
from serieslake.operators.staging import CheckpointFn
from serieslake.operators.tasks import repartition_by_row_count
from serieslake.sources.files import FileTree
from serieslake.sources.lake import SCHEMAS
from serieslake.sources.tables import MergeTable

_log = logging.getLogger(__name__)

OBJECT_KEY = ("site_id", "object_key")

_EVENT_SCHEMA = f"{SCHEMAS['object_events']}, content_type string"
_METADATA_SCHEMA = (
    "md5 string, size_bytes bigint, modified_ns bigint, at_exact_key boolean"
)
_MANIFEST_SCHEMA = (
    f"site_id bigint, object_key string, content_type string, {_METADATA_SCHEMA}"
)
_OBJECTS_PER_TASK = 10_000


class ObjectSource(Protocol):
    """Interface for looking up objects by `site_id` and `object_key`."""

    def read(self, keys: DataFrame) -> DataFrame:
        """Add `content` to `keys`, dropping rows whose object does not exist."""

    def describe(self, keys: DataFrame) -> DataFrame:
        """Add `stored_md5` and `stored_bytes` to `keys`, with nulls for missing objects."""


def read_site_objects(
    sites: DataFrame, source: ObjectSource, key_column: str
) -> DataFrame:
    """Return `site_id` and `content` for each site's `key_column` object, if it exists."""
    keys = sites.select("site_id", F.col(key_column).alias("object_key"))
    return source.read(keys).select("site_id", "content")


class ObjectTable:
    """A read-only object source backed by a table with one row per object."""

    def __init__(self, stored_objects: DataFrame):
        self._objects = stored_objects

    def read(self, keys: DataFrame) -> DataFrame:
        """Add `content` to `keys`, dropping rows whose object does not exist.

        Counts the keys and broadcasts them if they fit, to avoid shuffling object content.
        """
        lookup_keys = F.broadcast(keys) if fits_broadcast(keys) else keys
        return lookup_keys.join(
            self._objects.select(*OBJECT_KEY, "content"), list(OBJECT_KEY)
        )

    def describe(self, keys: DataFrame) -> DataFrame:
        """Left join `stored_md5` and `stored_bytes` to `keys`. Only digests are shuffled."""
        digests = self._objects.select(*OBJECT_KEY, *digest_columns())
        stored_digests = digests.toDF(*OBJECT_KEY, "stored_md5", "stored_bytes")
        return keys.join(stored_digests, list(OBJECT_KEY), "left")


class ObjectStore:
    """A file-backed object store with an event log of writes. All content I/O runs on executors.

    Spark's file streams do not detect overwritten files, so downstream jobs consume the log in
    `<root>/events`. A `put` stages its events in `<root>/pending` until its files are written, so
    events are never published early or lost when a run is interrupted.

    The `<root>/manifest` table caches each object's digest with its file size and mtime. A file is
    only read again when these change, such as after an external write. Only one job from this
    library may write to a store at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str, threads_per_task: int | None = None
    ):
        folder = Folder(spark, root)
        self._spark = spark
        self._tree = FileTree(folder.uri)
        self._events = folder / "events"
        self._pending = folder / "pending"
        self._manifest = MergeTable(
            spark, (folder / "manifest").uri, _MANIFEST_SCHEMA, OBJECT_KEY
        )
        self._threads = threads_per_task or self._tree.threads

    def read(self, keys: DataFrame) -> DataFrame:
        """Add `content` to `keys`, dropping rows whose object does not exist."""
        tree = self._tree
        partitioned = repartition_by_row_count(
            keys, OBJECT_KEY, _OBJECTS_PER_TASK, keys.count()
        )
        objects = call_per_row(
            partitioned,
            lambda *key: (tree.read(*key),),
            OBJECT_KEY,
            "content binary",
            self._threads,
        )
        return objects.filter(F.col("content").isNotNull())

    def describe(self, keys: DataFrame) -> DataFrame:
        """Add each file's current `stored_md5` and `stored_bytes` to `keys`, keeping all rows."""
        return self._describe(keys).drop("learnt")

    def describe_and_remember(
        self, keys: DataFrame, checkpoint: CheckpointFn
    ) -> DataFrame:
        """Checkpoint the `describe` result and upsert newly computed digests into the manifest."""
        metadata = checkpoint(self._describe(keys))
        updates = metadata.filter(F.isnotnull("learnt")).select(*OBJECT_KEY, "learnt.*")
        if not updates.isEmpty():
            self._manifest.merge(updates.dropDuplicates(list(OBJECT_KEY)))
        return metadata.drop("learnt")

    def escaped_keys(self) -> DataFrame:
        """Return the keys rejected by the filesystem, whose objects are in `<root>/escaped`."""
        return self._manifest.read().filter(~F.col("at_exact_key")).select(*OBJECT_KEY)

    def put(self, objects: DataFrame) -> DataFrame:
        """Write each row's `content` and `content_type` at its key, and log one event per write.

        Returns the logged events. `objects` must have unique keys. It is evaluated twice, so
        checkpoint it first if it makes web requests or depends on this store.
        """
        self._announce_interrupted_writes()
        put_id = uuid.uuid4().hex
        (self._pending / put_id).write(_build_creation_events(objects, put_id))
        self.restore(objects)
        (self._pending / put_id).move_to(self._events / put_id)
        return self._read_events(self._events / put_id)

    def restore(self, objects: DataFrame, escape: bool = True) -> DataFrame:
        """Write objects without logging events, and return their new manifest rows.

        If `escape` is False, objects with rejected keys are skipped and get no manifest row.
        """
        tree = self._tree

        def write_object(
            site_id: int, key: str, content: bytes, content_type: str | None
        ) -> tuple:
            version = tree.write(site_id, key, content, content_type, escape)
            return (_md5(content), *version) if version else (None,) * 4

        df = objects.select(*OBJECT_KEY, "content", "content_type")
        keep_cols = [*OBJECT_KEY, "content_type"]
        writes = call_per_row(
            df, write_object, df.columns, _METADATA_SCHEMA, self._threads, keep_cols
        )
        return self._manifest.merge(writes.filter(F.isnotnull("md5")))

    def event_stream(self) -> DataFrame:
        """Read the event log as a stream with the `object_events` columns plus `content_type`."""
        return self._spark.readStream.schema(_EVENT_SCHEMA).parquet(
            f"{self._events.uri}/*"
        )

    def _describe(self, keys: DataFrame) -> DataFrame:
        """Return the `describe` result, plus a `learnt` manifest struct for each file read."""
        tree = self._tree

        def describe_object(site_id: int, key: str, cached: dict | None) -> tuple:
            version = tree.version(site_id, key)
            if (
                version
                and cached
                and version[:2] == (cached["size_bytes"], cached["modified_ns"])
            ):
                return cached["md5"], version.size_bytes, None
            content = tree.read(site_id, key) if version else None
            if content is None:
                return None, None, None
            md5 = _md5(content)
            return md5, len(content), (md5, *version)

        cached = F.struct("md5", "size_bytes", "modified_ns").alias("known")
        df = keys.join(
            self._manifest.read().select(*OBJECT_KEY, cached), list(OBJECT_KEY), "left"
        )
        schema = (
            f"stored_md5 string, stored_bytes bigint, learnt struct<{_METADATA_SCHEMA}>"
        )
        partitioned = repartition_by_row_count(
            df, OBJECT_KEY, _OBJECTS_PER_TASK, keys.count()
        )
        input_cols = [*OBJECT_KEY, "known"]
        return call_per_row(
            partitioned, describe_object, input_cols, schema, self._threads
        ).drop("known")

    def _announce_interrupted_writes(self) -> None:
        """Recover events for writes that interrupted runs completed, or a rerun would miss them."""
        for put_id in self._pending.names():
            pending = self._pending / put_id
            recovered = self._events / f"{put_id}-recovered"
            if pending.is_complete() and not recovered.is_complete():
                _log.warning(
                    "Announcing the writes of a stopped run from %s", pending.uri
                )
                pending_events = self.describe(self._read_events(pending))
                confirmed_events = pending_events.filter(
                    F.col("md5") == F.col("stored_md5")
                )
                recovered.write(confirmed_events.drop("stored_md5", "stored_bytes"))

    def _read_events(self, folder: Folder) -> DataFrame:
        return self._spark.read.schema(_EVENT_SCHEMA).parquet(folder.uri)


def _md5(content: bytes) -> str:
    return hashlib.md5(content, usedforsecurity=False).hexdigest()


def _build_creation_events(objects: DataFrame, put_id: str) -> DataFrame:
    now = datetime.now(timezone.utc)
    return objects.select(
        F.xxhash64(F.lit(put_id), *OBJECT_KEY).alias("event_id"),
        F.lit(now.replace(tzinfo=None).isoformat())
        .cast("timestamp_ntz")
        .alias("event_time"),
        F.lit(f"{events.CREATED_PREFIX}Put").alias("event_name"),
        *OBJECT_KEY,
        *digest_columns(),
        "content_type",
    )
