"""Parallelism helpers for jobs where input size is a poor proxy for processing cost."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores in the cluster."""
    return spark.sparkContext.defaultParallelism


def shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of partitions needed to give every shuffle task some work."""
    return max(task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_evenly(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition `df` into exactly `num_partitions` partitions, defaulting to `task_count`."""
    # Partition by a hash of the keys. After a groupBy on the same columns, Spark would skip a
    # repartition on the keys themselves and then coalesce the partitions by size in bytes.
    return df.repartition(
        num_partitions or task_count(df.sparkSession), F.xxhash64(*keys)
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], rows_per_task: int, total_rows: int
) -> DataFrame:
    """Repartition to about `rows_per_task` rows per task, or fewer if needed to use all cores.

    Use this for small rows that are expensive to process. Task size stays bounded as the input
    grows, so retrying a failed task is cheap.
    """
    return repartition_evenly(
        df, keys, max(task_count(df.sparkSession), -(-total_rows // rows_per_task))
    )


def repartition_small_scan(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a file scan only if it has too few partitions to use half of the cores."""
    if 2 * df.rdd.getNumPartitions() >= task_count(df.sparkSession):
        return df
    return repartition_evenly(df, keys)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
