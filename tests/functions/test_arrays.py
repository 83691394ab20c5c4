"""Tests that array aggregations ignore nulls."""

from pyspark.sql import functions as F

from serieslake.functions import arrays
from tests.support.compare import assert_column_mapping


def parse_doubles(text):
    return F.from_json(text, "array<double>")


def test_median(spark):
    expected = {
        "[9, 1, 2]": 2,
        "[4, null, 1]": 2.5,
        "[5]": 5,
        "[null]": None,
        "[]": None,
    }
    assert_column_mapping(
        spark, lambda text: arrays.median(parse_doubles(text)), expected
    )


def test_total(spark):
    expected = {"[3, -4]": -1, "[2, null]": 2, "[]": 0}
    assert_column_mapping(
        spark, lambda text: arrays.total(parse_doubles(text)), expected
    )
