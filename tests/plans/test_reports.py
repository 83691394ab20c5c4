"""Tests for the three standard reports, using text file input and hand-computed expected results."""

import json

import pyarrow.parquet as pq
import pytest

from serieslake.plans.reports import best_year, population
from serieslake.plans.reports.standard import write_best_years, write_reports
from serieslake.sources.lake import read_table
from serieslake.sources.observations import read_observation_files
from serieslake.sources.population import read_population_files
from tests.support.compare import assert_rows_equal

OBSERVATION_ROWS = [
    ("A", 2012, "Q01", "9.5"),
    ("A", 2013, "Q01", "100.25"),
    ("A", 2013, "Q02", "20.0"),
    ("B", 2014, "Q01", "-1.5"),
    ("B", 2015, "Q01", "-9"),
    ("C", 2016, "Q01", "5.0"),
    ("C", 2016, "Q02", "5.0"),
    ("C", 2017, "Q01", "6.0"),
    ("D", 2018, "Q02", "3.0"),
    ("D", 2019, "Q01", "3.0"),
    ("E", 2020, "Q01", ""),
]
POPULATION_BY_YEAR = dict(zip(range(2012, 2020), range(90, 170, 10)))


@pytest.fixture
def series_file(tmp_path):
    lines = ["series_id   \tyear\tperiod\t      value\tfootnote_codes"]
    lines += [
        f"{s:12}\t{year}\t{period}\t{v and v.rjust(11)}\t"
        for s, year, period, v in OBSERVATION_ROWS
    ]
    (tmp_path / "series").write_text("\n".join(lines))
    return str(tmp_path / "series")


@pytest.fixture
def snapshot(spark, tmp_path):
    def write_and_read(records):
        (tmp_path / "people.json").write_text(json.dumps(records, indent=4))
        return read_population_files(spark, str(tmp_path / "people.json"))

    return write_and_read


def test_all_three_reports(spark, series_file, snapshot, tmp_path):
    population_df = snapshot(
        [{"Year": str(year), "Population": n} for year, n in POPULATION_BY_YEAR.items()]
    )
    observations = read_observation_files(spark, series_file)
    reports = write_reports(
        observations, population_df, str(tmp_path / "out"), rank_by="number"
    )
    expected_best = [
        ("A", 2013, 100.25),
        ("B", 2014, -1.5),
        ("C", 2017, 6.0),
        ("D", 2018, 3.0),
    ]
    assert_rows_equal(reports.best_years, [*expected_best, ("E", 2020, None)])
    assert_rows_equal(
        reports.population_statistics, [(125.0, 18.708287)], tolerance=1e-6
    )
    expected_joined = [
        (f"{s:12}", year, period, POPULATION_BY_YEAR.get(year))
        for s, year, period, _ in OBSERVATION_ROWS[1:]
    ]
    assert_rows_equal(reports.with_population.drop("value"), expected_joined)


@pytest.mark.parametrize("infer_types, minus_nine", [(False, "-9"), (True, "-9.0")])
def test_ranks_values_as_strings(spark, series_file, infer_types, minus_nine):
    report = best_year.by_text(read_observation_files(spark, series_file, infer_types))
    expected_best = [
        ("A", "2012", "9.5"),
        ("B", "2015", minus_nine),
        ("C", "2017", "6.0"),
    ]
    assert_rows_equal(
        report, [*expected_best, ("D", "2018", "3.0"), ("E", "2020", None)]
    )


@pytest.mark.parametrize(
    "years, expected",
    [
        (["2012", "2018 ", "n/a", None], (0, None, None)),
        (["20150"], (1, 10.0, None)),
        ([2013, "2018"], (2, 10.0, 0.0)),
    ],
)
def test_statistics_compare_years_as_strings(snapshot, years, expected):
    population_df = snapshot([{"Year": year, "Population": 10} for year in years])
    assert_rows_equal(population.compute_statistics(population_df), [expected])


def test_field_type_mismatch_does_not_drop_record(snapshot):
    records = [
        {"Nation": "Ringøy", "ID Year": "x", "Population": 5, "Note": 1},
        {"Year": "2013"},
    ]
    expected = [
        (None, "Ringøy", None, None, 5, None),
        (None, None, None, "2013", None, None),
    ]
    assert_rows_equal(snapshot(records).drop("file", "pos", "corrupt"), expected)


def test_two_stage_ranking_matches_direct_ranking(spark, data_set):
    observations = read_table(spark, data_set("awkward-2"), "observations")
    two_stage_df = best_year.get_top_row(
        best_year.get_best_periods(observations.repartition(5))
    )
    assert_rows_equal(two_stage_df, best_year.by_number(observations))


def test_written_report_is_sorted_by_series_id(spark, data_set, tmp_path):
    observations = read_table(spark, data_set("sf0.001"), "observations")
    write_best_years(observations, str(tmp_path), "number")
    files = sorted(tmp_path.glob("best_years/*/*.parquet"))
    series_ids = [
        series_id
        for path in files
        for series_id in pq.read_table(path)["series_id"].to_pylist()
    ]
    assert series_ids and series_ids == sorted(series_ids)
