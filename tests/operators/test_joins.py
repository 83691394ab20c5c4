"""Test that only small lookup tables are broadcast and that salting preserves join results."""

import pytest
from pyspark.sql import functions as F

from serieslake.operators.joins import lookup_join, salted_join, with_group_aggregate
from tests.support.compare import assert_rows_equal, get_physical_plan, session_settings


@pytest.mark.parametrize(
    "limit, strategy", [(4, "BroadcastHashJoin"), (3, "SortMergeJoin")]
)
def test_lookup_join_keeps_unmatched_rows_and_fans_out_duplicate_keys(
    spark, limit, strategy
):
    df = spark.createDataFrame([(1,)] * 40 + [(2,), (3,), (None,)], "year int")
    lookup = spark.createDataFrame(
        [(1, 10), (2, 20), (2, 21), (None, 0)], "year int, figure int"
    )
    joined = lookup_join(df, lookup, ["year"], max_broadcast_rows=limit)
    assert strategy in get_physical_plan(joined)
    assert_rows_equal(
        joined, [(1, 10)] * 40 + [(2, 20), (2, 21), (3, None), (None, None)]
    )


def test_salted_join_distributes_hot_key_without_aqe_or_broadcast(spark):
    df = spark.range(900).withColumn(
        "key", F.when(F.col("id") < 100, F.col("id")).otherwise(0)
    )
    lookup = spark.range(50).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, conf):
        joined = salted_join(df, lookup, ["key"], ["id"], "left")
        assert_rows_equal(joined, df.join(lookup, "key", "left"))
        partition_sizes = joined.groupBy(F.spark_partition_id()).count().collect()
        assert max(size for _, size in partition_sizes) < 450


def test_with_group_aggregate_adds_group_total_to_every_row(spark):
    df = spark.range(1000).withColumn("is_large", F.col("id") >= 10)
    totals = with_group_aggregate(df, ["is_large"], "total", F.sum, F.col("id"))
    expected = [(False, 45, 10), (True, sum(range(10, 1000)), 990)]
    assert_rows_equal(totals.groupBy("is_large", "total").count(), expected)
