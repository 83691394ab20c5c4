"""Tests that padded cells are parsed strictly and invalid values never fail a job."""

from pyspark.sql import functions as F

from serieslake.functions import cells
from tests.support.compare import assert_column_mapping

VALID_NUMBERS = {"  100.25": 100.25, "+3 ": 3.0, "-0.5": -0.5, "007": 7.0}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "-",
    "(NA)",
    "NaN",
    "1,204.5",
    "1e3",
    ".5",
    "5.",
    "1d",
    "5\n",
    "٣",
]


def test_trims_only_spaces(spark):
    trimmed = {" a ": "a", "\ta  ": "\ta ", "  ": None, "": None, None: None}
    assert_column_mapping(spark, cells.text, trimmed)
    assert_column_mapping(
        spark, cells.is_filled, {cell: bool(text) for cell, text in trimmed.items()}
    )


def test_number_accepts_only_plain_decimals(spark):
    expected = {**VALID_NUMBERS, **dict.fromkeys(INVALID_NUMBERS)}
    assert_column_mapping(spark, cells.number, expected)
    assert_column_mapping(
        spark, cells.is_number, {cell: cell in VALID_NUMBERS for cell in expected}
    )


def test_whole_number_rejects_signs_decimals_and_overflow(spark):
    expected = {
        "2018 ": 2018,
        "02018": 2018,
        "+2018": None,
        "2018.0": None,
        "9" * 30: None,
    }
    assert_column_mapping(spark, cells.whole_number, expected)


def test_year_requires_exactly_four_digits(spark):
    expected = {" 2013": 2013, "0999": 999, "999": None, "20150": None, "n/a": None}
    assert_column_mapping(spark, cells.four_digit_year, expected)


def test_common_type_infers_narrowest_compatible_type(spark):
    expected = {
        "-2147483648||+1": "int",
        "1|2147483648": "bigint",
        "9223372036854775808": "double",
        " 1": "double",
        "1|1.5": "double",
        "1| ": "string",
        "1.5|NaN": "string",
        "|": "string",
    }
    columns_df = spark.createDataFrame(
        [(column,) for column in expected], "column string"
    )
    cells_df = columns_df.withColumn("cell", F.explode(F.split("column", "[|]")))
    assert (
        dict(cells_df.groupBy("column").agg(cells.common_type(F.col("cell"))).collect())
        == expected
    )
