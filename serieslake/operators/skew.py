"""Data skew detection and hot key handling."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.operators.tasks import shuffle_task_count

_log = logging.getLogger(__name__)

# A key with fewer rows than this is never worth splitting, regardless of its share of the data.
MIN_HOT_ROWS = 10_000

# A task can group and sort this many narrow rows in a few hundred MB of memory.
ROWS_PER_TASK = 1_000_000

# A bucket may contain a frequent key once it reaches this multiple of the average bucket size.
_BUCKETS_PER_SHARE = 8

Job = Callable[[DataFrame], DataFrame]


class SkewProfile(NamedTuple):
    """The `total` row count and a predicate matching all frequent keys (None if there are none)."""

    total: int
    may_be_frequent: Column | None


def profile_key_skew(
    df: DataFrame, keys: Sequence[str], one_in: int, min_rows: int = 1
) -> SkewProfile:
    """Find candidates for keys with at least `min_rows` rows and `1 / one_in` of all rows.

    Rows are counted in a fixed number of hash buckets, so only the key columns are read, no keys
    are shuffled, and the collected result does not grow with the data. There are no false
    negatives, but all other keys in a flagged bucket also match the predicate.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(one_in * _BUCKETS_PER_SHARE))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size >= min_rows and size * one_in >= total_rows
    ]
    return SkewProfile(
        total_rows, bucket.isin(sorted(hot_buckets)) if hot_buckets else None
    )


def run_per_key(
    df: DataFrame,
    keys: Sequence[str],
    job: Job,
    hot_key_job: Job | None = None,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Run a job whose groupings and windows all include `keys`, usually with a single shuffle.

    Non-hot keys are repartitioned once, after which every step of the job is partition-local. A key
    is hot if it would fill half of a task. Hot keys skip that repartition and go through
    `hot_key_job`, or by default through `job`, with each step partially aggregating before its own
    shuffle. Both paths produce the same result.

    The partition count scales with the input to keep tasks at about `ROWS_PER_TASK` rows. Spark
    would size partitions by compressed bytes, a poor proxy for memory use, and would never exceed
    the session's shuffle partition count.

    Hot key detection eagerly scans the key columns, and scans them again if the partition count
    grows. If `df` is expensive to filter, pass its source table as `counted_on`.
    """
    num_partitions = shuffle_task_count(df.sparkSession)
    profiled_df = df if counted_on is None else counted_on
    total_rows, is_hot = profile_key_skew(
        profiled_df, keys, 2 * num_partitions, MIN_HOT_ROWS
    )
    if total_rows > num_partitions * ROWS_PER_TASK:
        num_partitions = -(-total_rows // ROWS_PER_TASK)
        is_hot = profile_key_skew(
            profiled_df, keys, 2 * num_partitions, MIN_HOT_ROWS
        ).may_be_frequent

    def repartition_by_key(input_df: DataFrame) -> DataFrame:
        return (
            input_df.repartition(num_partitions, *keys)
            if total_rows > ROWS_PER_TASK
            else input_df.repartition(*keys)
        )

    if is_hot is None:
        return job(repartition_by_key(df))
    _log.info("Keeping hot values of %s apart", ", ".join(keys))
    non_hot_result = job(repartition_by_key(df.filter(~is_hot)))
    return non_hot_result.unionByName((hot_key_job or job)(df.filter(is_hot)))
