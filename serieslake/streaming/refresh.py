"""Refresh a site's reports whenever a JSON object is written to its bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions import events
from serieslake.operators.joins import fits_broadcast
from serieslake.operators.staging import staged
from serieslake.plans.reports.sites import SiteReports
from serieslake.sources.objects import ObjectSource, ObjectStore
from serieslake.sources.tables import GroupTable, MergeTable
from serieslake.streaming.jobs import UpdateJob

_TRIGGER = ["site_id", "event_id"]
_HISTORY_SCHEMA = (
    "site_id bigint, refresh_date date, series_id string, year int, value double,"
    " joined_rows bigint, mean_population double, stddev_population double,"
    " trigger struct<event_time: timestamp_ntz, event_id: bigint>"
)


class ReportRefresh(UpdateJob):
    """Recomputes the three reports only for sites with a new trigger event.

    An event only signals a change: both inputs are reread in full, so all of a site's triggers in
    a batch share one refresh, and redelivery or replay is idempotent. Triggers are upserted by ID,
    so each is counted once.
    """

    def __init__(self, sites: DataFrame, objects: ObjectSource, output_dir: str):
        super().__init__(sites.sparkSession, output_dir)
        self.reports = SiteReports(self._spark, output_dir)
        self._sites = sites.select("site_id", "data_key", "snapshot_key")
        self._objects = objects
        self._triggers = MergeTable(
            self._spark,
            f"{output_dir}/triggers",
            "site_id bigint, event_id bigint",
            _TRIGGER,
        )

    def result(self) -> DataFrame:
        """Return each refreshed site with its cumulative trigger count and report summary."""
        trigger_counts = (
            self._triggers.read().groupBy("site_id").agg(F.count("*").alias("triggers"))
        )
        return trigger_counts.join(self.reports.by_site(), "site_id")

    def _transform(self, source: DataFrame) -> DataFrame:
        return source.filter(events.is_trigger()).select(_TRIGGER)

    def _apply(self, batch: DataFrame) -> None:
        triggered_site_ids = (
            self._triggers.merge(batch.distinct()).select("site_id").distinct()
        )
        with staged(
            self._sites.join(triggered_site_ids, "site_id"), "triggered-sites"
        ) as sites:
            if not sites.isEmpty():
                self.reports.refresh(sites, self._objects)


class StoreEventConsumer(ReportRefresh):
    """Consumes notifications from an externally written store and maintains a report history.

    The history holds each site's per-series reports, keyed by the date of the latest trigger they
    cover. That trigger is committed with the day's rows as an extra marker row. Only a newer
    trigger updates the history, so late, redelivered and replayed notifications never alter it.
    """

    def __init__(self, sites: DataFrame, store_root: str, output_dir: str):
        super().__init__(sites, ObjectStore(sites.sparkSession, store_root), output_dir)
        self._history = GroupTable(
            self._spark,
            f"{output_dir}/history",
            _HISTORY_SCHEMA,
            ["site_id", "refresh_date"],
        )

    def result(self) -> DataFrame:
        """Return one row per site, `refresh_date` and series in that day's best-year report."""
        return self._history.read().filter(F.isnull("trigger")).drop("trigger")

    def _transform(self, source: DataFrame) -> DataFrame:
        return source.filter(events.is_trigger()).select("site_id", *events.EVENT_ORDER)

    def _apply(self, batch: DataFrame) -> None:
        super()._apply(batch.select(_TRIGGER))
        processed_triggers = self._history.read().filter(F.isnotnull("trigger"))
        processed_triggers = processed_triggers.groupBy("site_id").agg(
            F.max("trigger").alias("answered")
        )
        new_triggers = (
            batch.groupBy("site_id")
            .agg(F.max(F.struct(*events.EVENT_ORDER)).alias("trigger"))
            .join(processed_triggers, "site_id", "left")
            .filter("answered is null or trigger > answered")
            .select(
                "site_id",
                F.to_date("trigger.event_time").alias("refresh_date"),
                "trigger",
            )
        )
        with staged(new_triggers, "new-days") as marker_rows:
            if not marker_rows.isEmpty():
                refresh_dates = marker_rows.drop("trigger")
                refresh_dates = (
                    F.broadcast(refresh_dates)
                    if fits_broadcast(refresh_dates)
                    else refresh_dates
                )
                report_rows = self.reports.by_series(refresh_dates).join(
                    refresh_dates, "site_id"
                )
                self._history.replace(
                    marker_rows,
                    report_rows.unionByName(marker_rows, allowMissingColumns=True),
                )
