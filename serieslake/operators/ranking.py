"""Top-N selection per group.

The rank filter directly follows its window, so Spark also pushes it down before the shuffle
(`WindowGroupLimit` in the plan). Each task shuffles only its local top rows per group,
regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per group by `order_by`, with a 1-based rank in `place`."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(F.col("place") <= n)


def get_first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per group by `order_by`."""
    return get_top_n_per_group(rows, keys, order_by, 1).drop("place")


def get_latest_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per group by the `order_by` columns, such as a timestamp and an id."""
    return get_first_per_group(rows, keys, [F.desc(name) for name in order_by])


def one_copy(rows: DataFrame, row_id: str) -> DataFrame:
    """Deduplicate by `row_id`, which is cheaper than comparing whole rows.

    Rows with the same id are assumed to be identical.
    """
    return get_latest_per_group(rows, [row_id], [row_id])
