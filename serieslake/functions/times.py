"""Arithmetic on UTC timestamps stored without a time zone.

Spark's `date_trunc` and `timestamp_diff` convert such timestamps through the session time zone and
return wrong results around DST transitions. These functions do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to a later `end`."""
    return (end - start).cast("bigint")


def time_bucket_index(time_column: str, minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.floor(
        seconds_between(_origin_timestamp(), F.col(time_column)) / (60 * minutes)
    )


def hour_start(time_column: str) -> Column:
    """Truncate the timestamp to the hour."""
    return _origin_timestamp() + time_bucket_index(time_column, 60) * F.expr(
        "INTERVAL 1 HOUR"
    )


def quarter_start(time_column: str) -> Column:
    """Return the first day of the timestamp's calendar quarter."""
    return F.trunc(F.to_date(time_column), "quarter")


def quarter_end(time_column: str) -> Column:
    """Return the last day of the timestamp's calendar quarter."""
    return F.last_day(F.add_months(quarter_start(time_column), 2))


def _origin_timestamp() -> Column:
    return F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
