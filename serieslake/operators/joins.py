"""Joins that keep tasks balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.operators.tasks import shuffle_task_count

# About 16 MB for a lookup table with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000


def fits_broadcast(lookup_df: DataFrame, max_rows: int | None = None) -> bool:
    """Run a count to check whether a table of fixed-width columns is small enough to broadcast."""
    max_rows = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    return lookup_df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    max_broadcast_rows: int | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join a batch or streaming DataFrame to a static lookup table of fixed-width columns.

    The lookup is counted first and broadcast if it is small, which avoids shuffling `df`.
    Otherwise each key is salted across all tasks, since keys such as the year have low cardinality.
    For a high-cardinality lookup, pass `salt_by` to fall back to `salted_join` instead.
    """
    if fits_broadcast(lookup_df, max_broadcast_rows):
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    if salt_by:
        return salted_join(df, lookup_df, join_keys, salt_by, "left")
    num_salts = shuffle_task_count(df.sparkSession)
    # Hashing the partition id spreads out duplicate rows and keeps salts stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(num_salts))
    replicated_lookup = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted_df = df.withColumn("_salt", salt)
    return salted_df.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], "left"
    ).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join an arbitrarily skewed DataFrame to a lookup table of any size.

    Rows are salted by a hash of the `salt_by` columns, and each key's few lookup rows are
    replicated only for the salts that occur. Rare keys therefore add almost no overhead, and no
    particular session config is required. `how` must be `inner` or a left join variant. The keys
    of `df` are scanned twice.
    """
    num_salts = shuffle_task_count(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*salt_by), F.lit(num_salts)))
    replicated_lookup = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    agg_fn: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add column `name` with the minimum, maximum or sum of `value` over each row's group.

    A plain window would shuffle each group into a single task. This salts each group and merges
    only the partial aggregates. Keys must not be null. `df` is scanned twice, and its rows should
    be mostly distinct.
    """
    num_salts = shuffle_task_count(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(num_salts)))
    aggregates = (
        salted_df.groupBy(*keys, "_salt")
        .agg(agg_fn(value).alias(name))
        .withColumn(name, agg_fn(F.col(name)).over(Window.partitionBy(*keys)))
    )
    return salted_df.join(aggregates, [*keys, "_salt"]).drop("_salt")
