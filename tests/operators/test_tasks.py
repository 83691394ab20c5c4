"""Tests for even repartitioning and concurrent Spark actions."""

import threading

import pytest
from pyspark.sql import functions as F
from serieslake.operators.tasks import run_concurrently, repartition_evenly


def test_repartition_applies_after_group_by_on_same_columns(spark):
    df = repartition_evenly(
        spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count(), ["key"], 8
    )
    assert df.select(F.spark_partition_id()).distinct().count() == 8


def test_actions_run_concurrently_and_return_in_order(spark):
    barrier = threading.Barrier(2, timeout=60)

    def count_after_barrier(num_rows):
        barrier.wait()
        return spark.range(num_rows).count()

    counts = run_concurrently(
        spark, lambda: count_after_barrier(5), lambda: count_after_barrier(2)
    )
    assert counts == [5, 2]


def test_failed_action_does_not_cancel_other_actions(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
