"""End-to-end tests of CLI arguments, output files and exit codes, using a fake site."""

import json
from pathlib import Path

import pytest

from serieslake.catalog import QUERIES, QUERIES_WITH_OUTPUT
from serieslake.cli import main
from serieslake.sources.tables import Table
from serieslake.streaming.refresh import StoreEventConsumer
from tests.support.compare import assert_rows_equal
from tests.support.ingestion import Site, read_stored_files, create_sites_df
from tests.support.tables import append_rows, column_names, march_timestamp

SERIES_TSV = (
    b"series_id \tyear\tperiod\t value\nA \t2013\tQ01\t   9.5\nA \t2014\tQ01\t100.25\n"
)


@pytest.fixture
def site(tmp_path):
    site = Site(tmp_path)
    site.publish({"s.data.0": SERIES_TSV})
    site.answer(json.dumps({"data": [{"Year": "2014", "Population": 70}]}))
    return site


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def ingest(run, site, tmp_path):
    sites_path = tmp_path / "sites.json"
    sites_path.write_text(
        json.dumps([dict(zip(column_names("sites"), site.settings()))])
    )
    return lambda *args: run(
        *args, "--sites", sites_path, "--store", tmp_path / "store"
    )


def test_reports_read_mirror_and_snapshot_output(spark, run, ingest, tmp_path, capsys):
    assert ingest("mirror", "--dry-run") == 0
    assert read_stored_files(tmp_path / "store") == {}
    assert ingest("mirror") == ingest("snapshot") == 0
    bucket = tmp_path / "store" / "objects" / "1"
    output_dir = tmp_path / "out"
    input_args = [
        "--observations",
        bucket / "m" / "s.data.0",
        "--population",
        bucket / "people.json",
    ]
    assert run("reports", *input_args, "--out", output_dir) == 0
    assert_rows_equal(
        Table(spark, str(output_dir / "best_years")).read(), [("A", "2013", "9.5")]
    )
    assert "mean_population" in capsys.readouterr().out


def test_daily_run_completes_and_exits_nonzero_on_failed_request(
    spark, ingest, site, tmp_path, capsys
):
    site.publish({"gone.txt": None, "s.data.0": SERIES_TSV})
    assert ingest("daily", "--out", tmp_path / "out") == 1
    assert "gone.txt" in capsys.readouterr().out
    assert_rows_equal(
        Table(spark, str(tmp_path / "out" / "best_years")).read(),
        [(1, "A", 2014, 100.25)],
    )


@pytest.mark.parametrize(
    "cells, shown",
    [
        (["5", "40"], "5.0"),
        (["5", "(NA)"], "5"),
        ([2 * 10**23], "2.0E23"),
        (["0.0005"], "5.0E-4"),
    ],
)
def test_values_are_ranked_as_strings_after_type_inference(
    spark, run, tmp_path, cells, shown
):
    lines = "".join(f"A\t2013\t  {cell}\n" for cell in cells)
    (tmp_path / "series").write_text(f"series_id\tyear\tvalue\tperiod\n{lines}")
    (tmp_path / "people").write_text("[]")
    input_args = [
        "--observations",
        tmp_path / "series",
        "--population",
        tmp_path / "people",
    ]
    assert run("reports", *input_args, "--infer-types", "--out", tmp_path / "out") == 0
    assert_rows_equal(
        Table(spark, str(tmp_path / "out" / "best_years")).read(),
        [("A", "2013", shown)],
    )


def test_external_writes_trigger_refreshes_without_changing_past_days(
    spark, ingest, site, tmp_path
):
    bucket = tmp_path / "store" / "objects" / "1"
    (bucket / "m").mkdir(parents=True)
    path_args = [
        "--events",
        tmp_path / "object_events.parquet",
        "--out",
        tmp_path / "out",
    ]
    writes = [
        (1, 3, "a.json"),
        (2, 4, "m/s.data.0"),
        (3, 3, "a.json"),
        (4, 5, "a.json"),
    ]
    for value, day, key in writes:
        (bucket / "m" / "s.data.0").write_text(
            f"series_id\tyear\tvalue\nA\t2013\t{value}\n"
        )
        event = day, 1, march_timestamp(day), "ObjectCreated:Put", key, None, None
        append_rows(tmp_path, "object_events", [event])
        assert ingest("follow", *path_args) == 0
    consumer = StoreEventConsumer(
        create_sites_df(spark, site), str(tmp_path / "store"), str(tmp_path / "out")
    )
    assert {row.refresh_date.day: row.value for row in consumer.result().collect()} == {
        3: 1,
        5: 4,
    }


def test_mirror_with_ledger_stops_at_first_failed_file(ingest, site, tmp_path):
    site.publish({"first.txt": b"1", "gone.txt": None, "s.data.0": SERIES_TSV})
    assert ingest("mirror", "--ledger", tmp_path / "ledger") == 1
    assert read_stored_files(tmp_path / "store") == {"1/m/first.txt": b"1"}


def test_query_writes_output_tables_and_result_rows(spark, run, data_set, tmp_path):
    path_args = ["--out", tmp_path / "out", "--result", tmp_path / "rows"]
    assert (
        run(
            "query", "object_digest_manifest", "--data", data_set("sf0.001"), *path_args
        )
        == 0
    )
    stored_df = Table(spark, str(tmp_path / "out")).read()
    assert not stored_df.isEmpty()
    assert_rows_equal(spark.read.parquet(str(tmp_path / "rows")), stored_df)


def test_query_without_output_tables_rejects_out_option(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("query", "listing_links", "--data", tmp_path, "--out", tmp_path)
    assert "keeps no tables" in capsys.readouterr().err


def test_readme_lists_all_queries_and_marks_those_with_output():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert {name for name in QUERIES if f"`{name}`" in readme} == set(QUERIES)
    assert {name for name in QUERIES if f"`{name}`\\*" in readme} == set(
        QUERIES_WITH_OUTPUT
    )
