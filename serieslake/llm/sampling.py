"""Bounded random samples, for the few models that are fitted in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62
# Oversample in the hash filter in case the distinct count was overestimated.
_OVERSAMPLING_FACTOR = 4


def sample_values(
    df: DataFrame, column: str, size: int, approx_distinct: int
) -> DataFrame:
    """Deterministically sample up to `size` of a column's roughly `approx_distinct` distinct values.

    Values are filtered by hash first, so the sort stays small regardless of table size.
    """
    value_hash = F.pmod(F.xxhash64(column), F.lit(_HASH_RANGE))
    threshold = min(
        _HASH_RANGE,
        _HASH_RANGE * _OVERSAMPLING_FACTOR * size // max(approx_distinct, 1),
    )
    return (
        df.select(column)
        .filter(value_hash < threshold)
        .distinct()
        .orderBy(value_hash)
        .limit(size)
    )
