"""Tests for reading whitespace-padded TSV files. The corrupted files are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from serieslake.operators.staging import staging_area
from serieslake.sources.delimited import (
    SERIES_COLUMNS,
    read_tsv,
    series_lines,
    stage_file_lines,
    trim_string_columns,
)
from tests.support.compare import assert_rows_equal, session_settings

HEADER = "name   \t year\t   Value\n"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "first").write_text(f'{HEADER}"a  \t2013\t  1.5\n\t\t\n\n')
    (tmp_path / "second").write_bytes(
        b"NAME\tyear\tvalue \r\nb\t2014\t    2\textra\r\nc\r\n"
    )
    return tmp_path


def test_columns_default_to_string_and_all_rows_are_kept(spark, folder):
    df = read_tsv(spark, str(folder))
    assert df.columns == ["name", "year", "Value"]
    expected = [('"a  ', "2013", "  1.5"), (None, None, None), ("b", "2014", "    2")]
    assert_rows_equal(df, [*expected, ("c", None, None)])


def test_schema_columns_are_resolved_by_name(spark, folder):
    df = trim_string_columns(
        read_tsv(spark, str(folder), "value double, name string, absent int")
    )
    expected = [
        (1.5, '"a', None),
        (None, None, None),
        (2.0, "b", None),
        (None, "c", None),
    ]
    assert_rows_equal(df, expected)


def test_inferred_type_falls_back_to_string_on_invalid_value(spark, folder):
    expected_dtypes = [("name", "string"), ("year", "int"), ("Value", "double")]
    assert read_tsv(spark, str(folder), infer_types=True).dtypes == expected_dtypes
    (folder / "third").write_text(f"{HEADER}d\t2015\t-\n")
    assert (
        dict(read_tsv(spark, str(folder), infer_types=True).dtypes)["Value"] == "string"
    )


def test_handles_added_missing_and_reordered_columns(spark, folder):
    (folder / "third file").write_text(
        "\ufeff\nyear\tunit\tname\tvalue\n2015\tkg\td\t3\n"
    )
    (folder / "up%20to date.gz").write_bytes(
        gzip.compress(b"VALUE\tname\n4\te\nvalue\tname\n")
    )
    df = read_tsv(spark, str(folder))
    assert df.columns == ["name", "year", "Value", "unit"]
    assert df.count() == 6
    assert_rows_equal(
        df.filter("name > 'c'"), [("d", "2015", "3", "kg"), ("e", None, "4", None)]
    )


def test_large_file_among_small_files_is_split_across_partitions(spark, folder):
    (folder / "large").write_text(
        "value\tname\n" + "".join(f"{n}\tz\n" for n in range(20_000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        df = read_tsv(spark, str(folder), "name string, value int").filter("name = 'z'")
        rows = df.select("value", F.spark_partition_id().alias("task")).collect()
    assert sorted(row.value for row in rows) == list(range(20_000))
    assert len({row.task for row in rows}) > 4


def test_rejects_explicit_schema_with_type_inference(spark, folder):
    with pytest.raises(ValueError, match="not both"):
        read_tsv(spark, str(folder), "year int", infer_types=True)


def test_each_series_file_is_parsed_with_its_own_header(spark):
    files = [
        (
            1,
            b"\n  \nVALUE\tunit\t series_id\tyear\tvalue\r\n 1.5\tkg\tA\xff \t2013\t9\r\n\n-\n",
        ),
        (2, b"series_id\tyear\tperiod\tvalue\tfootnote_codes\nB\t13\tQ01\t2\tR\tmore"),
        (3, b"series_id\tyear\n"),
        (4, b""),
    ]
    expected = [
        (1, 4, "A�", 2013, None, 1.5, None),
        (1, 6, None, None, None, None, None),
        (2, 2, "B", None, "Q01", 2.0, "R"),
    ]
    assert_rows_equal(
        series_lines(spark.createDataFrame(files, "file int, content binary")), expected
    )


def test_large_file_is_parsed_in_parallel_and_preserves_line_numbers(spark):
    numbers = [number if number % 7 else "" for number in range(1502, 20_001)]
    content = "\n" * 1500 + "\r\n".join(map(str, ["value", *numbers]))
    lines = series_lines(spark.createDataFrame([(content.encode(),)], "content binary"))
    rows = lines.select(
        "line_no", "value", F.spark_partition_id().alias("task")
    ).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(number, number) for number in numbers if number]
    )
    assert len({row.task for row in rows}) > 4


def test_stage_file_lines_handles_small_and_large_files(spark):
    texts = ["value\n1\n", "value\n" + "2\n" * 40_000, "", "\n" * 80_000]
    rows = [(file_id, text.encode()) for file_id, text in enumerate(texts)]
    files = spark.createDataFrame([*rows, (9, None)], "file int, content binary")
    with staging_area(spark, "lines") as stage:
        lines = stage_file_lines(files, SERIES_COLUMNS, stage)
        assert_rows_equal(
            lines.groupBy("file", "value").count(), [(0, 1.0, 1), (1, 2.0, 40_000)]
        )
