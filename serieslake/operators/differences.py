"""Change detection between two versions of a keyed dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def diff_versions(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Return the keys that were added, removed or revised between two versions.

    `df` contains both versions, distinguished by the boolean column `is_new`. For duplicate keys
    within a version, the row with the highest `order_col` is used. The result has the keys,
    `change`, and `value_col` prefixed with `old_` and `new_`. The comparison is null-safe. A single
    aggregation both deduplicates and pairs the versions.
    """
    old_order = F.when(~F.col("is_new"), F.col(order_col))
    new_order = F.when(F.col("is_new"), F.col(order_col))
    old_value = F.max_by(value_col, old_order)
    new_value = F.max_by(value_col, new_order)
    change_type = (
        F.when(F.count(old_order) == 0, "added")
        .when(F.count(new_order) == 0, "removed")
        .when(~old_value.eqNullSafe(new_value), "revised")
    )
    diff_df = df.groupBy(*keys).agg(
        change_type.alias("change"),
        old_value.alias(f"old_{value_col}"),
        new_value.alias(f"new_{value_col}"),
    )
    return diff_df.filter(F.col("change").isNotNull())


def explode_versions(old: Column, new: Column, output_col: str) -> Column:
    """Unpivot `old` and `new` into two rows, with an `is_new` flag and the value in `output_col`."""
    return F.stack(F.lit(2), F.lit(False), old, F.lit(True), new).alias(
        "is_new", output_col
    )
