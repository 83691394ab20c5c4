"""Predicates for validating recorded HTTP responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Requests are ordered by time, with the ID as a tiebreaker.
FETCH_ORDER = ("fetched_at", "fetch_id")

FIRST_ERROR_STATUS = 400


def is_successful() -> Column:
    """Return whether `status` is a non-error code. Null (a failed connection) is an error."""
    status = F.col("status")
    return status.isNotNull() & (status < FIRST_ERROR_STATUS)


def is_valid_response(payload_column: str) -> Column:
    """Return whether the request succeeded with a non-null, possibly empty, payload."""
    return is_successful() & F.col(payload_column).isNotNull()
