"""Tests that every batch job with persisted output can be rerun into the same directory."""

import pytest

from serieslake.catalog import QUERIES, QUERIES_WITH_OUTPUT
from serieslake.streaming import queries as streams
from tests.support.compare import assert_rows_equal
from tests.support.together import run_for_selected_tests

BATCH_JOBS = [name for name in QUERIES_WITH_OUTPUT if not hasattr(streams, name)]


@pytest.fixture(scope="module")
def both_runs(request, spark, data_set, tmp_path_factory):
    data_dir = data_set("awkward-6")
    output_dir = tmp_path_factory.mktemp("reruns")

    def run_twice(name):
        # A second sync is expected to report different actions; all other columns must match.
        runs = (
            QUERIES[name](spark, data_dir, str(output_dir / name)) for _ in range(2)
        )
        return [result.drop("action").collect() for result in runs]

    return run_for_selected_tests(request, run_twice)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_is_idempotent(both_runs, name):
    first, second = both_runs[name].result()
    assert first
    assert_rows_equal(second, first)
