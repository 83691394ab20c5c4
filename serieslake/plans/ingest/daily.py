"""Scheduler entry point for the daily pipeline."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from serieslake.plans.ingest.mirror import sync_mirror
from serieslake.plans.ingest.snapshots import snapshot_apis
from serieslake.plans.reports.sites import SiteReports
from serieslake.sources.objects import ObjectStore
from serieslake.sources.tables import publish
from serieslake.sources.web import WebSources
from serieslake.streaming.refresh import ReportRefresh


class DailyRun(NamedTuple):
    """The stored reports of all sites, and the requests that failed in this run."""

    reports: SiteReports
    failures: DataFrame


def run_daily(
    sites: DataFrame, web: WebSources, store: ObjectStore, output_dir: str
) -> DailyRun:
    """Mirror the files, snapshot the APIs, and run the report refreshes triggered by JSON writes.

    The mirror runs first so that a refresh sees both new inputs. If an ingestion fails, the
    existing object is used. The refresh reads the store's event log from a checkpoint in
    `output_dir`, so it is safe to rerun at any time and completes any unfinished work.
    """
    mirror_run = sync_mirror(sites, web, store)
    snapshot_run = snapshot_apis(sites, web, store)
    failures = publish(
        mirror_run.failures.unionByName(snapshot_run.failures), f"{output_dir}/failures"
    )
    refresh = ReportRefresh(sites, store, output_dir)
    refresh.catch_up(store.event_stream())
    return DailyRun(refresh.reports, failures)
