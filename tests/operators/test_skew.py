"""Tests that hot keys are detected and processed separately without changing results."""

import pytest
from pyspark.sql import functions as F

from serieslake.operators import skew
from serieslake.operators.skew import profile_key_skew, run_per_key
from tests.support.compare import assert_rows_equal, get_physical_plan

ROW_COUNT = 60_000


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third have a null key, and the rest are spread over 1,000 keys."""
    key = F.when(F.col("id") >= ROW_COUNT / 3, F.col("id") % 1000)
    return spark.range(ROW_COUNT, numPartitions=12).withColumn("key", key)


def count_parities(rows):
    return (
        rows.groupBy("key", F.col("id") % 2).count().groupBy("key").agg(F.max("count"))
    )


def test_skew_profile_flags_hot_key_with_few_false_positives(rows):
    total, may_be_frequent = profile_key_skew(rows, ["key"], one_in=10)
    candidates = [
        row.key
        for row in rows.filter(may_be_frequent).select("key").distinct().collect()
    ]
    assert total == ROW_COUNT
    assert None in candidates and len(candidates) < 50


def test_uniform_small_or_empty_input_has_no_hot_keys(rows):
    assert profile_key_skew(rows.dropna(), ["key"], one_in=10).may_be_frequent is None
    assert (
        profile_key_skew(rows, ["key"], one_in=10, min_rows=ROW_COUNT).may_be_frequent
        is None
    )
    assert profile_key_skew(rows.filter("id < 0"), ["key"], one_in=10) == (0, None)


def test_run_per_key_matches_direct_transform(rows):
    assert_rows_equal(run_per_key(rows, ["key"], count_parities), count_parities(rows))


def test_unskewed_keys_are_shuffled_once(rows):
    assert (
        get_physical_plan(run_per_key(rows.dropna(), ["key"], count_parities)).count(
            "Exchange"
        )
        == 1
    )


def test_hot_key_spans_multiple_partitions(rows):
    partitioned_df = run_per_key(
        rows, ["key"], lambda df: df.withColumn("task", F.spark_partition_id())
    )
    assert partitioned_df.filter("key IS NULL").select("task").distinct().count() > 1
    assert partitioned_df.count() == ROW_COUNT


@pytest.mark.parametrize("total", [40_000, 160_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, total):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2000)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1000)
    # The null key is a small fraction of the input but still has too many rows for one task.
    rows = spark.range(total).withColumn(
        "key", F.when(F.col("id") % 25 > 0, F.col("id"))
    )
    partitioned_df = run_per_key(
        rows, ["key"], lambda df: df.withColumn("task", F.spark_partition_id())
    )
    sizes = [size for _, size in partitioned_df.groupBy("task").count().collect()]
    assert sum(sizes) == total
    assert max(sizes) < 3000
