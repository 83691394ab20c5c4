"""Streaming jobs that consume bucket event notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.functions import events, times
from serieslake.sources.objects import OBJECT_KEY
from serieslake.sources.tables import MergeTable
from serieslake.streaming.jobs import AppendJob, UpdateJob, deduplicate_events


class TriggerQueue(AppendJob):
    """Appends each JSON object write, including overwrites, to a queue table exactly once."""

    schema = (
        "event_id bigint, site_id bigint, event_time timestamp_ntz, object_key string,"
        " size_bytes bigint, md5 string"
    )

    def _transform(self, source: DataFrame) -> DataFrame:
        return deduplicate_events(source.filter(events.is_trigger()).drop("event_name"))


class StoreInventory(UpdateJob):
    """Maintains an inventory of bucket contents using only their events."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = (
            "site_id bigint, object_key string, event_time timestamp_ntz, event_id bigint,"
            " present boolean, size_bytes bigint, md5 string"
        )
        # Keep deletes as tombstones, so an older creation event cannot restore a deleted key.
        self._latest = MergeTable(
            spark, f"{output_dir}/keys", schema, OBJECT_KEY, events.EVENT_ORDER
        )

    def result(self) -> DataFrame:
        """Return keys whose latest event is a creation, with that event's time, size and digest."""
        existing_objects = (
            self._latest.read()
            .filter("present")
            .withColumnRenamed("event_time", "written_at")
        )
        return existing_objects.select(*OBJECT_KEY, "written_at", "size_bytes", "md5")

    def _transform(self, source: DataFrame) -> DataFrame:
        return source.filter(events.is_object_change()).withColumn(
            "present", events.is_creation()
        )

    def _apply(self, batch: DataFrame) -> None:
        self._latest.merge(batch)


class WriteVolume(UpdateJob):
    """Aggregates hourly totals of writes, JSON writes and bytes written across all buckets."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "hour_start timestamp_ntz, writes bigint, json_writes bigint, bytes_written bigint"
        self._hours = MergeTable(spark, f"{output_dir}/hours", schema, ["hour_start"])

    def result(self) -> DataFrame:
        """Return one row per UTC hour with a write, including the current partial hour."""
        return self._hours.read()

    def _transform(self, source: DataFrame) -> DataFrame:
        writes = source.filter(events.is_creation()).select(
            "site_id",
            *events.EVENT_ORDER,
            "size_bytes",
            events.is_trigger().alias("is_json"),
        )
        return (
            deduplicate_events(writes)
            .groupBy(times.hour_start("event_time").alias("hour_start"))
            .agg(
                F.count("*").alias("writes"),
                F.count_if("is_json").alias("json_writes"),
                F.zeroifnull(F.sum("size_bytes")).alias("bytes_written"),
            )
        )

    def _apply(self, batch: DataFrame) -> None:
        self._hours.merge(batch)


class RefreshBursts(UpdateJob):
    """Sessionizes each site's JSON writes into bursts with gaps of at most `gap_minutes`.

    The stream keeps one row per site and `gap_minutes`-long time slot, since all writes in a slot
    belong to the same burst. Bursts are derived from the slots at read time, so a late write can
    merge two bursts, and the cost per site does not depend on its write volume.
    """

    def __init__(self, spark: SparkSession, output_dir: str, gap_minutes: int = 5):
        super().__init__(spark, output_dir)
        schema = (
            "site_id bigint, slot bigint, first_at timestamp_ntz, last_at timestamp_ntz,"
            " triggers bigint"
        )
        self._slots = MergeTable(
            spark, f"{output_dir}/slots", schema, ["site_id", "slot"]
        )
        self._gap_minutes = gap_minutes

    def result(self) -> DataFrame:
        """Return one row per burst with its first and last event times and trigger count."""
        site_window = Window.partitionBy("site_id").orderBy("slot")
        gap = F.col("first_at") - F.lag("last_at").over(site_window)
        return (
            self._slots.read()
            .withColumn(
                "starts", gap > F.make_dt_interval(mins=F.lit(self._gap_minutes))
            )
            .withColumn("burst", F.count_if("starts").over(site_window))
            .groupBy("site_id", "burst")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("triggers").alias("triggers"),
            )
            .drop("burst")
        )

    def _transform(self, source: DataFrame) -> DataFrame:
        triggers = source.filter(events.is_trigger()).select(
            "site_id", *events.EVENT_ORDER
        )
        return (
            deduplicate_events(triggers)
            .groupBy(
                "site_id",
                times.time_bucket_index("event_time", self._gap_minutes).alias("slot"),
            )
            .agg(
                F.min("event_time").alias("first_at"),
                F.max("event_time").alias("last_at"),
                F.count("*").alias("triggers"),
            )
        )

    def _apply(self, batch: DataFrame) -> None:
        self._slots.merge(batch)
