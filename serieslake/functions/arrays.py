"""Arithmetic on short arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column) -> Column:
    """Return the sum of the non-null values."""
    return F.aggregate(
        values, F.lit(0.0), lambda acc, value: F.coalesce(acc + value, acc)
    )


def median(values: Column) -> Column:
    """Return the median of the non-null values, or null if there are none."""

    def compute_median(sorted_values: Column) -> Column:
        last_idx = F.size(sorted_values) - 1
        lower_idx = F.floor(last_idx / 2).cast("int")
        upper_idx = F.ceil(last_idx / 2).cast("int")
        return (F.get(sorted_values, lower_idx) + F.get(sorted_values, upper_idx)) / 2

    # Bind the sorted array to a lambda variable so that it is sorted only once.
    return F.transform(F.array(F.sort_array(F.array_compact(values))), compute_median)[
        0
    ]
