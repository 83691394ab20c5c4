"""Tests that time arithmetic ignores the session time zone, where DST starts 2025-03-09 02:00."""

from datetime import date, datetime

from pyspark.sql import functions as F

from serieslake.functions import times
from tests.support.compare import assert_column_mapping
from tests.support.tables import march_timestamp


def test_hour_start_truncates_to_hour(spark):
    expected = {
        march_timestamp(9, 2, 30): march_timestamp(9, 2),
        march_timestamp(9, 3): march_timestamp(9, 3),
        datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23),
    }
    assert_column_mapping(
        spark, lambda _: times.hour_start("input"), expected, "timestamp_ntz"
    )


def test_seconds_between_rounds_down(spark):
    midnight = F.expr("TIMESTAMP_NTZ '2025-03-09 00:00:00'")
    expected = {
        march_timestamp(9): 0,
        march_timestamp(9, 0, 0, 1, 999_999): 1,
        march_timestamp(9, 4): 4 * 3600,
    }
    assert_column_mapping(
        spark,
        lambda end: times.seconds_between(midnight, end),
        expected,
        "timestamp_ntz",
    )


def test_quarter_end_includes_last_microsecond(spark):
    expected = {
        march_timestamp(31, 23, 59, 59, 999_999): date(2025, 3, 31),
        datetime(2025, 4, 1): date(2025, 6, 30),
    }
    assert_column_mapping(
        spark, lambda _: times.quarter_end("input"), expected, "timestamp_ntz"
    )
