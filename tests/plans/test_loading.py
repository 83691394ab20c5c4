"""Tests for the side outputs and persisted state of the loading jobs. Invalid input is synthetic."""

import pytest
from pyspark.sql import functions as F

from serieslake.operators.skew import MIN_HOT_ROWS
from serieslake.plans.loading import queries
from serieslake.plans.loading.batches import merge_backlog
from serieslake.plans.loading.observations import (
    CurrentObservations,
    validate_observations,
)
from serieslake.plans.loading.population import (
    PopulationTable,
    detect_schema_drift,
    parse_responses,
)
from serieslake.plans.loading.series_files import SeriesTable, load_with_labels
from serieslake.sources.population import read_population_files
from tests.brute_force import loading
from tests.support import tables
from tests.support.compare import assert_rows_equal, written_plans
from tests.support.failures import stopping_at
from tests.support.tables import create_input_df, march_timestamp


def test_quarantine_deduplicates_rows_and_preserves_raw_values(spark, tmp_path):
    valid = (1, 1, march_timestamp(1), "A  ", 2013, "Q01", "  1.5", " ")
    invalid = (2, 1, march_timestamp(1), "A  ", 2013, "Q02", " (NA)", "R ")
    result = validate_observations(
        create_input_df(spark, "observations", [valid, valid, invalid, invalid]),
        str(tmp_path),
    )
    assert_rows_equal(result.clean, [(1, "A", 2013, "Q01", 1.5, None)])
    assert_rows_equal(
        result.quarantine.select("problem", "raw.*"), [("bad_value", *invalid[3:])]
    )


@pytest.mark.parametrize("copies", [2, MIN_HOT_ROWS])
def test_sorts_before_shuffle_only_for_heavily_duplicated_rows(spark, tmp_path, copies):
    valid = (1, 1, march_timestamp(1), "A", 2013, "Q01", "1.5", None)
    invalid = (2, 1, march_timestamp(1), "A", 2013, "Q02", "-", None)
    with written_plans() as plans:
        result = validate_observations(
            create_input_df(spark, "observations", [valid, invalid] * copies),
            str(tmp_path),
        )
    sorted_before_shuffle = ["Sort" in plan.rpartition("Exchange")[2] for plan in plans]
    assert sorted_before_shuffle == [copies == MIN_HOT_ROWS] * 2
    assert_rows_equal(
        result.all_lines().select("line_id", "problem"), [(1, None), (2, "bad_value")]
    )


def test_late_or_replayed_batch_does_not_overwrite_revision(spark, tmp_path):
    revision = [(1, 1, march_timestamp(9), "A", 2013, "Q01", "-", "R")]
    late = [
        (2, 1, march_timestamp(1), "A", 2013, "Q01", "5", None),
        (3, 1, march_timestamp(1), " ", 1, "Q01", "6", ""),
    ]
    current = CurrentObservations(spark, str(tmp_path))
    for batch in (revision, late, late):
        current.merge(create_input_df(spark, "observations", batch))
    assert_rows_equal(
        current.table.read(), [("A", 2013, "Q01", None, "R", march_timestamp(9), 1)]
    )
    assert_rows_equal(current.quarantine.read(), late[1:])


class RecordingTarget(dict):
    def merge(self, df, batch):
        self[batch] = df.collect()

    def batches(self):
        return set(self)


def test_batches_cover_each_row_exactly_once_as_input_grows(spark):
    ids = [(-(2**63),), (-1,), (0,), (0,), (2**63 - 1,)]
    target = RecordingTarget()
    for available_ids in (ids[:2], ids, ids):
        merge_backlog(spark.createDataFrame(available_ids, "id bigint"), "id", target)
    assert len(target) == 6
    assert_rows_equal([row for batch in target.values() for row in batch], ids)


def test_merges_late_arriving_rows_with_lower_ids(spark, tmp_path):
    def make_row(line_id, day, series_id, value):
        return line_id, 1, march_timestamp(day), series_id, 2013, "Q01", value, None

    for new_rows in (
        [make_row(10, 1, "A", "1")],
        [make_row(5, 2, "A", "2"), make_row(6, 1, "B", "3")],
    ):
        tables.append_rows(tmp_path, "observations", new_rows)
        current_df = queries.observation_upsert(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_rows_equal(current_df.select("series_id", "value"), [("A", 2.0), ("B", 3.0)])


def test_null_element_does_not_drop_records_and_corrupt_file_is_flagged(
    spark, tmp_path
):
    (tmp_path / "a.json").write_text(
        '[{"Year":"2013","Population":10},null,{"Population":20}]'
    )
    (tmp_path / "b.json").write_text('[{"Year":')
    records = read_population_files(spark, str(tmp_path))
    actual_df = records.select(
        F.substring_index("file", "/", -1), "pos", "corrupt", "population"
    )
    expected = [
        ("a.json", pos, False, population)
        for pos, population in enumerate([10, None, 20])
    ]
    assert_rows_equal(actual_df, [*expected, ("b.json", 0, True, None)])


def test_schema_drift_flags_overflowing_number_in_string_field(spark):
    response = (1, 1, march_timestamp(3), 200, '{"data":[{"Nation":1e400}]}')
    drift = detect_schema_drift(
        create_input_df(spark, "api_responses", [response])
    ).filter("member = 'Nation'")
    assert_rows_equal(drift.select("problem"), [("wrong_type",)])


def test_lookup_is_scoped_to_site_and_stem_and_uses_last_row_per_key(spark, tmp_path):
    series_content = b"series_id\tyear\tperiod\nA\t2013\tQ01\nB\t2013\t\na\t2013\tQ02\n"
    files = {
        (1, "x.data.y.data.0"): series_content,
        (1, "x.data.y.catalog.tsv"): b"TITLE\tseries_id\nold\tA\nnew\t A \n\tB\n",
        (1, "x.data.y.periods.tsv"): b"period\tlabel\nQ01\tfirst\n\tnameless\n",
        (1, "x.periods.tsv"): b"period\tlabel\nQ02\tother stem\n",
        (2, "x.data.y.catalog.tsv"): b"series_id\ttitle\na\tother site\n",
    }
    rows = [(*key, content, None, march_timestamp(1)) for key, content in files.items()]
    labelled_df = load_with_labels(
        create_input_df(spark, "stored_objects", rows), str(tmp_path)
    )
    expected = [
        ("new", "first", True, True),
        (None, None, True, False),
        (None, None, False, False),
    ]
    assert_rows_equal(labelled_df.select(labelled_df.columns[-4:]), expected)


def test_interrupted_load_resumes_with_only_missing_rows(spark, data_set, tmp_path):
    data_dir = data_set("awkward-4")
    with stopping_at(PopulationTable, "merge", after_calls=2):
        queries.population_upsert(spark, data_dir, str(tmp_path))
    committed_paths = set(tmp_path.iterdir())
    loaded_ids = [
        row.fetch_id for row in PopulationTable(spark, str(tmp_path)).read().collect()
    ]
    resumed_df = queries.population_upsert(spark, data_dir, str(tmp_path))
    assert_rows_equal(resumed_df, loading.population_upsert(tables.load(data_dir)))
    new_rows_df = spark.read.parquet(
        *map(str, set(tmp_path.iterdir()) - committed_paths)
    )
    assert min(row.fetch_id for row in new_rows_df.collect()) > max(loaded_ids)


def test_invalid_responses_are_quarantined_with_body_and_reason(spark, tmp_path):
    cases = [(200, '{"data":[{"Year":2013}]}'), (200, '{"data":[]}'), (200, '{"data":')]
    cases += [(200, None), (503, '{"data":[{}]}'), (None, None)]
    responses = [
        (fetch_id, 1, march_timestamp(3), *case) for fetch_id, case in enumerate(cases)
    ]
    result = parse_responses(
        create_input_df(spark, "api_responses", responses), str(tmp_path)
    )
    assert_rows_equal(
        result.records.select("fetch_id", "pos", "year"), [(0, 0, "2013")]
    )
    reasons = ["bad_body", "bad_body", "http_error", "http_error"]
    assert_rows_equal(
        result.quarantine,
        [(*row, reason) for row, reason in zip(responses[2:], reasons)],
    )


def test_reload_processes_only_changed_files_and_is_idempotent(spark, tmp_path):
    def create_files_df(*texts):
        rows = [
            (site_id, f"series_id\tyear\n{text}".encode())
            for site_id, text in enumerate(texts, 1)
        ]
        return spark.createDataFrame(rows, "site_id bigint, content binary")

    table = SeriesTable(spark, str(tmp_path))
    table.load(create_files_df("A\t2013\nB\t2013", "C\t2013", "D\t2013"))
    for _ in range(2):
        table.reload_changed(create_files_df("A\t2014", "C\t2013", "", "E\t2015"))
    expected = [(1, "A", 2014, True), (2, "C", 2013, False), (4, "E", 2015, True)]
    assert_rows_equal(table.read().drop("period", "value"), expected)
    assert len(list(tmp_path.iterdir())) == 2
