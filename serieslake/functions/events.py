"""Predicates for classifying object store event notifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Events are ordered by time, with the ID as a tiebreaker.
EVENT_ORDER = ("event_time", "event_id")

# Event name prefixes for creations and removals, and the key suffix whose writes trigger a refresh.
CREATED_PREFIX = "ObjectCreated:"
REMOVED_PREFIX = "ObjectRemoved:"
TRIGGER_SUFFIX = ".json"


def is_creation() -> Column:
    """Return whether the event creates or overwrites an object."""
    return F.col("event_name").startswith(CREATED_PREFIX)


def is_trigger() -> Column:
    """Return whether the event is a write to a `.json` key, which triggers a report refresh."""
    return is_creation() & F.col("object_key").endswith(TRIGGER_SUFFIX)


def is_object_change() -> Column:
    """Return whether the event creates or removes a key. Excludes tagging and test events."""
    is_removal = F.col("event_name").startswith(REMOVED_PREFIX)
    return F.col("object_key").isNotNull() & (is_creation() | is_removal)
