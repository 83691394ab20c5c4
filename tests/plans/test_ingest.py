"""Tests for object store writes by the ingestion jobs. Sites, files and responses are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from serieslake.folders import Folder
from serieslake.plans.ingest import queries
from serieslake.plans.ingest.daily import run_daily
from serieslake.plans.ingest.dated_runs import run_in_order
from serieslake.plans.ingest.mirror import preview_sync, sync_mirror
from serieslake.plans.ingest.snapshots import snapshot_apis
from serieslake.plans.reports.sites import SiteReports
from serieslake.sources.files import FileTree
from serieslake.sources.objects import ObjectStore
from serieslake.sources.tables import MergeTable
from tests.brute_force import ingest, reading
from tests.support import tables
from tests.support.compare import assert_rows_equal
from tests.support.failures import stopping_at
from tests.support.ingestion import (
    LIVE_WEB,
    OBJECTS_SCHEMA,
    Site,
    read_logged_events,
    read_logged_keys,
    read_stored_files,
    create_sites_df,
)


@pytest.fixture
def site(tmp_path):
    return Site(tmp_path)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "store"


def test_sync_writes_only_changed_files_and_is_idempotent(spark, site, store, root):
    existing_names = ["changed", "same", "emptied", "unreachable", "unlisted"]
    store.restore(
        spark.createDataFrame(
            [(1, f"m/{name}", b"x", None) for name in existing_names], OBJECTS_SCHEMA
        )
    )
    cases = {
        "unreachable": (None, "failed"),
        "_new": (b"\xff\xfe", "insert"),
        "changed": (b"y", "update"),
        "same": (b"x", "unchanged"),
        "emptied": (b"", "update"),
        "born-empty": (b"", "unchanged"),
    }
    site.publish({name: content for name, (content, _) in cases.items()})
    sites = create_sites_df(spark, site, Site(root.parent, 2))

    preview_df = preview_sync(sites, LIVE_WEB, store)
    assert_rows_equal(preview_df, [(1, True, 1, 2, 2, 1, 3), (2, False, 0, 0, 0, 0, 0)])
    assert read_stored_files(root) == {f"1/m/{name}": b"x" for name in existing_names}

    run = sync_mirror(sites, LIVE_WEB, store)
    actions = [(f"m/{name}", action) for name, (_, action) in cases.items()]
    assert_rows_equal(run.files.select("object_key", "action"), actions)
    assert_rows_equal(
        run.failures.select("site_id", "kind"), [(1, "file"), (2, "listing")]
    )
    expected = {
        **dict.fromkeys(existing_names, b"x"),
        "_new": b"\xff\xfe",
        "changed": b"y",
        "emptied": b"",
    }
    assert read_stored_files(root) == {
        f"1/m/{name}": content for name, content in expected.items()
    }

    sync_mirror(sites, LIVE_WEB, store)
    assert read_logged_keys(root) == ["m/_new", "m/changed", "m/emptied"]
    assert {event["content_type"] for event in read_logged_events(root)} == {
        "text/plain"
    }


@pytest.fixture
def run_on(spark, site, store, root):
    def run(*days, **options):
        dates = F.explode(F.lit([date(2025, 3, day) for day in days]))
        runs = create_sites_df(spark, site).withColumn("run_date", dates)
        return run_in_order(
            runs, LIVE_WEB, store, str(root.parent / "ledger"), **options
        )

    return run


def test_failed_run_keeps_partial_writes_and_next_run_catches_up(run_on, site, root):
    site.publish({"c": b"1", "b": None, "a": b"3"})
    assert run_on(3).first().error.startswith("FileNotFoundError")
    assert read_stored_files(root) == {"1/m/c": b"1"}
    site.publish({"c": b"1", "b": b"2", "a": b"3"})
    ledger = run_on(4).drop("error")
    assert_rows_equal(
        ledger, [(1, date(2025, 3, 3), 3, 1, "b"), (1, date(2025, 3, 4), 3, 2, None)]
    )
    assert read_logged_keys(root) == ["m/a", "m/b", "m/c"]


@pytest.mark.parametrize(
    "step", [(ObjectStore, "put", 0), (Folder, "move_to", 0), (MergeTable, "merge", 2)]
)
def test_ledger_after_restart_matches_uninterrupted_run(run_on, site, root, step):
    site.publish({"a": b"1", "b": b"2"})
    with stopping_at(*step):
        run_on(3)
    assert_rows_equal(run_on(3).select("listed", "written"), [(2, 2)])
    assert read_logged_keys(root) == ["m/a", "m/b"]


def test_backfill_does_not_overwrite_files_seen_by_newer_run(
    spark, run_on, site, store, root
):
    store.restore(spark.createDataFrame([(1, "m/seen", b"new", None)], OBJECTS_SCHEMA))
    site.publish({"seen": b"new", "written": b"new"})
    run_on(5)
    site.publish({"seen": b"old", "written": b"old", "dropped": b"old"})
    assert_rows_equal(
        run_on(4, 5).select(F.day("run_date"), "written"), [(4, 1), (5, 1)]
    )
    assert read_stored_files(root) == {
        "1/m/seen": b"new",
        "1/m/written": b"new",
        "1/m/dropped": b"old",
    }


def test_failed_run_can_be_retried_for_same_date(run_on, site):
    site.publish({"a": b"1", "b": None})
    run_on(3)
    site.publish({"a": b"1", "b": b"2"})
    assert_rows_equal(run_on(3).select("written", "stopped_on"), [(1, "b")])
    assert_rows_equal(
        run_on(3, retry_failed=True).select("written", "stopped_on"), [(2, None)]
    )


def test_replay_stores_and_logs_every_write_counted_in_ledger(spark, data_set, root):
    data_dir = data_set("awkward-3")
    ledger = queries.mirror_daily_restart(spark, data_dir, str(root.parent))
    assert sum(run.written for run in ledger.collect()) == len(read_logged_events(root))
    input_tables = tables.load(data_dir)
    expected = reading.objects_by_key(input_tables)
    ingest.replay_daily_runs(input_tables, expected)
    tree = FileTree(f"file:{root}")
    assert {key: tree.read(*key) for key in expected} == expected


def test_snapshot_is_rewritten_on_unchanged_response_but_not_on_malformed_response(
    spark, site, store, root
):
    def run_snapshot():
        return (
            snapshot_apis(create_sites_df(spark, site), LIVE_WEB, store)
            .outcomes.first()
            .outcome
        )

    site.answer('{"data": [{"z": 1, "a": null}, {"z": "é"}], "source": []}')
    assert [run_snapshot(), run_snapshot()] == ["written", "written"]
    site.answer('{"data": [{"z": 2}')
    assert run_snapshot() == "bad_body"
    assert read_stored_files(root) == {
        "1/people.json": '[{"z": 1, "a": null}, {"z": "é"}]'.encode()
    }
    assert [event["content_type"] for event in read_logged_events(root)] == [
        "application/json"
    ] * 2


def test_restarted_daily_run_completes_pending_report_refresh(spark, site, store, root):
    def run():
        return run_daily(
            create_sites_df(spark, site), LIVE_WEB, store, str(root.parent / "reports")
        )

    site.publish({"s.data.0": b"series_id\tyear\tvalue\nA\t2013\t1\nA\t2014\t2\n"})
    site.answer(json.dumps({"data": [{"Year": "2014", "Population": 70}]}))
    with stopping_at(SiteReports, "write_with_population"):
        run()
    site.answer("Service unavailable")
    restarted = run()
    assert read_logged_keys(root) == ["m/s.data.0", "people.json"]
    assert_rows_equal(
        restarted.reports.by_series(), [(1, "A", 2014, 2.0, 2, 70.0, None)]
    )
    assert_rows_equal(restarted.failures.select("site_id", "kind"), [(1, "api")])
