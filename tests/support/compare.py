"""Helpers for order-independent row comparison and query plan inspection."""

import contextlib
import io
import math

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.folders import Folder


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or list as sorted tuples, with nulls first."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_rows_equal(result, expected, tolerance=1e-9):
    """Assert that rows match in any order, including duplicates. Floats may differ by `tolerance`."""
    actual = collect_sorted_rows(result)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row} where {expected_row} was expected"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"


def assert_column_mapping(spark, column_fn, expected, input_type="string"):
    """Assert that `column_fn` maps each key in `expected` to its value."""
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"input {input_type}"
    )
    assert (
        dict(input_df.select("input", column_fn(F.col("input"))).collect()) == expected
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextlib.contextmanager
def written_plans():
    """Yield a list that captures the physical plans of staged or stored DataFrames from any thread."""
    plans, original_write = [], Folder.write

    def capture_plan_and_write(folder, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(folder, df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write", capture_plan_and_write)
        yield plans


@contextlib.contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected
