"""Bucket notification audits: refresh delays, redundant triggers, snapshot gaps and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions import events, times
from serieslake.operators.skew import profile_key_skew
from serieslake.operators.timelines import Timeline, along_timelines, gaps
from serieslake.sources.objects import OBJECT_KEY


def compute_refresh_delays(sites: DataFrame, object_events: DataFrame) -> DataFrame:
    """Compute the delay between each series file write and the next JSON write at its site.

    Only JSON writes trigger a refresh, so this is how long the reports were stale. If no refresh
    has been triggered yet, `refreshed_at` and `wait_seconds` are null.
    """
    data_keys = sites.select(
        "site_id", F.col("data_key").alias("object_key"), F.lit(True).alias("is_data")
    )
    writes = (
        object_events.filter(events.is_creation())
        .join(data_keys, list(OBJECT_KEY), "left")
        .select(
            "site_id",
            *events.EVENT_ORDER,
            "is_data",
            events.is_trigger().alias("is_trigger"),
        )
        .filter(F.col("is_data") | F.col("is_trigger"))
    )

    def with_next_trigger(df: DataFrame, timeline: Timeline) -> DataFrame:
        trigger_time = F.when(F.col("is_trigger"), F.col("event_time"))
        deduplicated_df = df.distinct().withColumn("trigger_time", trigger_time)
        return timeline.with_next_known(deduplicated_df, "trigger_time", "refreshed_at")

    # Sort triggers last on timestamp ties, so they match writes with the same timestamp.
    order_by = ["event_time", "is_trigger", "event_id"]
    return (
        along_timelines(
            writes, ["site_id"], order_by, with_next_trigger, counted_on=object_events
        )
        .filter("is_data")
        .select(
            "event_id",
            "site_id",
            F.col("event_time").alias("written_at"),
            "refreshed_at",
            times.seconds_between(F.col("event_time"), F.col("refreshed_at")).alias(
                "wait_seconds"
            ),
        )
    )


def find_redundant_triggers(object_events: DataFrame) -> DataFrame:
    """For each JSON object, count the writes that triggered a refresh with unchanged content."""
    is_redundant = F.col("md5") == F.col("previous_md5")
    redundant_bytes = F.sum(F.when(is_redundant, F.col("size_bytes")))

    def count_writes(triggers: DataFrame, timeline: Timeline) -> DataFrame:
        return (
            timeline.with_previous(triggers.distinct(), "md5", "previous_md5")
            .groupBy(*OBJECT_KEY)
            .agg(
                F.count("*").alias("writes"),
                F.count_if(is_redundant).alias("redundant_writes"),
                F.zeroifnull(redundant_bytes).alias("redundant_bytes"),
            )
        )

    triggers = object_events.filter(events.is_trigger()).drop("event_name")
    return along_timelines(triggers, OBJECT_KEY, events.EVENT_ORDER, count_writes)


def find_snapshot_gaps(sites: DataFrame, object_events: DataFrame) -> DataFrame:
    """Find each site's date ranges with no snapshot write, within the period the log covers."""
    dated_events = object_events.withColumn("day", F.unix_date(F.to_date("event_time")))
    snapshot_keys = sites.select("site_id", F.col("snapshot_key").alias("object_key"))
    snapshot_days = (
        dated_events.filter(events.is_creation())
        .select(*OBJECT_KEY, "day")
        .distinct()
        .join(snapshot_keys, list(OBJECT_KEY), "left_semi")
    )
    # Sentinel days just outside the log's range avoid special-casing leading and trailing gaps.
    sentinel_days = dated_events.agg(
        F.array_compact(F.array(F.min("day") - 1, F.max("day") + 1))
    ).scalar()
    sentinels = sites.withColumn("days", sentinel_days).select(
        "site_id", F.explode("days").alias("day")
    )
    return gaps(
        sentinels.unionByName(snapshot_days.drop("object_key")), ["site_id"], "day"
    ).select(
        "site_id",
        F.date_from_unix_date("gap_start").alias("first_day"),
        F.date_from_unix_date("gap_end").alias("last_day"),
        (F.col("gap_end") - F.col("gap_start") + 1).alias("days"),
    )


def find_hot_keys(object_events: DataFrame, one_in: int = 100) -> DataFrame:
    """Find objects with at least `1 / one_in` of all creation events, including redeliveries.

    A fixed-size sketch filters out nearly all objects, and the remaining candidates are counted by
    key. `estimate` is therefore exact, while infrequent keys are rarely shuffled.
    """
    writes = object_events.filter(
        events.is_creation() & F.col("object_key").isNotNull()
    )
    total_writes, is_candidate = profile_key_skew(writes, OBJECT_KEY, one_in)
    return (
        writes.filter(F.lit(False) if is_candidate is None else is_candidate)
        .groupBy(*OBJECT_KEY)
        .agg(F.count("*").alias("estimate"))
        .withColumn("total", F.lit(total_writes).cast("bigint"))
        .filter(F.col("estimate") * one_in >= F.col("total"))
    )
