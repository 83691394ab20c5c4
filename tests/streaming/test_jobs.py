"""Tests for how streaming jobs handle individual input records. All objects are synthetic."""

import pytest

from serieslake.plans.reports.sites import SiteReports
from serieslake.sources.lake import stream_table
from serieslake.streaming.mirror import MirrorUpdates
from serieslake.streaming.notifications import RefreshBursts, StoreInventory
from serieslake.streaming.refresh import ReportRefresh
from serieslake.streaming.reports import LiveBestYears
from tests.support.compare import assert_rows_equal
from tests.support.ingestion import (
    OBJECTS_SCHEMA,
    Site,
    read_logged_keys,
    read_stored_files,
    create_sites_df,
)
from tests.support.tables import append_rows, march_timestamp


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to an input table and returns the table as a stream."""

    def append_and_stream(table_name, *rows):
        append_rows(tmp_path, table_name, rows)
        return stream_table(spark, str(tmp_path), table_name)

    return append_and_stream


def test_refreshes_reports_only_for_sites_with_json_writes(spark, store, tmp_path, out):
    job = ReportRefresh(
        create_sites_df(spark, Site(tmp_path, 1), Site(tmp_path, 2)), store, out
    )

    def get_best_years_after(*writes):
        store.put(
            spark.createDataFrame([(*write, None) for write in writes], OBJECTS_SCHEMA)
        )
        job.catch_up(store.event_stream())
        return SiteReports(spark, out).best_years.read().select("site_id", "year")

    def make_series_files(year):
        return [
            (site_id, "m/s.data.0", b"series_id\tyear\nA\t%d" % year)
            for site_id in (1, 2)
        ]

    initial_df = get_best_years_after(
        *make_series_files(2013), (1, "a.json", b"[]"), (2, "a.json", b"[]")
    )
    assert_rows_equal(initial_df, [(1, 2013), (2, 2013)])
    assert_rows_equal(
        get_best_years_after(*make_series_files(2014), (1, "C.JSON", b"[]")), initial_df
    )
    assert_rows_equal(
        get_best_years_after((1, "a.json", b"[]")), [(1, 2014), (2, 2013)]
    )
    assert_rows_equal(job.result().select("site_id", "triggers"), [(1, 2), (2, 1)])


def test_revision_updates_best_year_and_stale_late_record_is_ignored(
    spark, arrive, out
):
    job = LiveBestYears(spark, out)

    def make_row(line_id, day, year, value):
        return line_id, 1, march_timestamp(day), "A", year, "Q01", value, None

    initial_df = job.catch_up(
        arrive("observations", make_row(1, 2, 2013, "9"), make_row(2, 2, 2014, "5"))
    )
    assert_rows_equal(initial_df, [("A", 2013, 9.0)])
    for revision in (make_row(3, 3, 2013, "1"), make_row(4, 1, 2013, "99")):
        assert_rows_equal(
            job.catch_up(arrive("observations", revision)), [("A", 2014, 5.0)]
        )


def test_late_trigger_merges_two_bursts(spark, arrive, out):
    job = RefreshBursts(spark, out)

    def make_trigger(minute):
        return (
            minute,
            1,
            march_timestamp(9, 2, minute),
            "ObjectCreated:Put",
            "a.json",
            1,
            None,
        )

    assert (
        job.catch_up(arrive("object_events", make_trigger(1), make_trigger(11))).count()
        == 2
    )
    merged_df = job.catch_up(arrive("object_events", make_trigger(6), make_trigger(1)))
    assert_rows_equal(
        merged_df, [(1, march_timestamp(9, 2, 1), march_timestamp(9, 2, 11), 3)]
    )


def test_inventory_stream_restores_deleted_object_only_on_newer_create_event(
    spark, arrive, out
):
    def make_event(day, event_type):
        return day, 1, march_timestamp(day), f"Object{event_type}", "a", day, None

    job = StoreInventory(spark, out)
    query = job.start(
        arrive("object_events", make_event(5, "Removed:Delete")),
        every="100 milliseconds",
    )
    try:
        for day, expected in [(4, []), (6, [(1, "a", march_timestamp(6), 6, None)])]:
            arrive("object_events", make_event(day, "Created:Put"))
            query.processAllAvailable()
            assert_rows_equal(job.result(), expected)
    finally:
        query.stop()


def test_stale_and_unchanged_downloads_are_not_written(
    spark, store, arrive, tmp_path, out
):
    job = MirrorUpdates(create_sites_df(spark, Site(tmp_path)), store, out)
    for fetch_id, (day, content) in enumerate([(5, b"new"), (4, b"late"), (6, b"new")]):
        download = (
            fetch_id,
            1,
            "https://files.example/a",
            march_timestamp(day),
            200,
            content,
        )
        state_df = job.catch_up(arrive("file_downloads", download))
    assert_rows_equal(state_df.select("object_key", "fetch_id"), [("m/a", 2)])
    assert read_stored_files(tmp_path / "store") == {"1/m/a": b"new"}
    assert read_logged_keys(tmp_path / "store") == ["m/a"]
