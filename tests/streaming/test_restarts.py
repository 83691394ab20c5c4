"""Tests that restarts do not change the final result of any streaming query."""

import shutil
from pathlib import Path

import pytest

from serieslake.catalog import QUERIES
from serieslake.streaming import queries, sql
from tests.brute_force import reports
from tests.support import tables
from tests.support.compare import assert_rows_equal
from tests.support.together import run_for_selected_tests

STREAMED_TABLES = {
    "event_report_refresh": "object_events",
    "stream_best_year": "observations",
    "stream_json_events": "object_events",
    "stream_mirror_updates": "file_downloads",
    "stream_population_stats": "api_responses",
    "stream_refresh_bursts": "object_events",
    "stream_store_inventory": "object_events",
    "stream_with_population": "observations",
    "stream_write_volume": "object_events",
}


def get_expected_rows(name, data_dir):
    if hasattr(reports, name):
        return getattr(reports, name)(tables.load(data_dir))
    return tables.run_sql(data_dir, getattr(sql, name.upper()))[1]


def remove_batch_commit(output_dir, batch_id):
    """Delete a batch's checkpoint commit to force a replay, simulating a crash after its write."""
    for file_name in (f"{batch_id}", f".{batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / file_name).unlink()


@pytest.fixture(scope="module")
def complete(data_set):
    return Path(data_set("awkward-5"))


@pytest.fixture(scope="module")
def final_rows(request, spark, complete, tmp_path_factory):
    """Collect each stream's rows after a simulated crash, with a third of its input arriving late."""

    def run_with_restart(name):
        work_dir = work_dirs[name]
        input_dir = work_dir / "arrived"
        output_dir = work_dir / "out"
        late_file = Path(f"{STREAMED_TABLES[name]}.parquet", "part-2.parquet")
        shutil.copytree(complete, input_dir)
        (input_dir / late_file).unlink()
        QUERIES[name](spark, str(input_dir), str(output_dir))
        remove_batch_commit(output_dir, 0)
        shutil.copy(complete / late_file, input_dir / late_file)
        return QUERIES[name](spark, str(input_dir), str(output_dir)).collect()

    work_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMED_TABLES}
    return run_for_selected_tests(request, run_with_restart)


def test_every_stream_is_covered():
    stream_names = {
        name for name, query in QUERIES.items() if query.__module__ == queries.__name__
    }
    assert stream_names == set(STREAMED_TABLES)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_unaffected_by_late_data_duplicates_and_batch_replay(
    final_rows, complete, name
):
    assert_rows_equal(final_rows[name].result(), get_expected_rows(name, complete))
