"""Registry of queries by name, used by the CLI. Each query is a function of `(spark, data_dir)`."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from serieslake.plans.audits import queries as audits
from serieslake.plans.ingest import queries as ingest
from serieslake.plans.loading import queries as loading
from serieslake.plans.models import queries as models
from serieslake.plans.reports import queries as reports
from serieslake.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (ingest, loading, reports, audits, models, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Queries that persist tables, files or checkpoints to the directory passed as `out`.
QUERIES_WITH_OUTPUT = tuple(
    name
    for name, query in QUERIES.items()
    if "out" in inspect.signature(query).parameters
)
