"""Snapshots of each site's population API records, stored under a fixed object key."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions import documents
from serieslake.operators.staging import checkpoint, staged
from serieslake.operators.tasks import run_concurrently, repartition_small_scan
from serieslake.plans.ingest.mirror import failures
from serieslake.sources import population
from serieslake.sources.objects import OBJECT_KEY, ObjectSource, ObjectStore
from serieslake.sources.web import BAD_BODY, WebSources

_CONTENT_TYPE = "application/json"
_INVALID_ENVELOPE_ERROR = "The body is not a JSON object whose member data is an array."


class SnapshotRun(NamedTuple):
    """The outcome for each endpoint, and the endpoints that failed with their errors."""

    outcomes: DataFrame
    failures: DataFrame


def snapshot_apis(
    endpoints: DataFrame, web: WebSources, store: ObjectStore
) -> SnapshotRun:
    """Fetch each `api_url` and store the envelope's `data` array at the site's `snapshot_key`.

    The snapshot is written even if nothing changed, because the write triggers the daily report
    refresh. If the request fails or the body is invalid, the existing snapshot is kept.
    `outcome` is `written` or the failure type.
    """
    requests = endpoints.select(
        "site_id",
        F.col("api_url").alias("url"),
        F.col("snapshot_key").alias("object_key"),
    )
    body = F.col("body")
    is_invalid = F.col("content").isNull()
    parsed = (
        web.api.fetch(requests)
        .withColumn("body", F.try_validate_utf8(F.col("content").cast("string")))
        .withColumn("content", documents.envelope_data(body).cast("binary"))
        .select(
            *requests.columns,
            "content",
            F.when(is_invalid, F.coalesce("failure", F.lit(BAD_BODY))).alias("failure"),
            F.when(
                is_invalid, F.coalesce("error", F.lit(_INVALID_ENVELOPE_ERROR))
            ).alias("error"),
        )
    )
    with staged(parsed, "snapshots") as snapshots:
        valid_snapshots = repartition_small_scan(
            snapshots.filter(~is_invalid), OBJECT_KEY
        )
        _, results = run_concurrently(
            endpoints.sparkSession,
            lambda: store.put(
                valid_snapshots.withColumn("content_type", F.lit(_CONTENT_TYPE))
            ),
            lambda: checkpoint(snapshots.drop("content"), "snapshot-outcomes"),
        )
    outcomes = results.select(
        "site_id",
        F.col("object_key").alias("snapshot_key"),
        F.coalesce("failure", F.lit("written")).alias("outcome"),
    )
    return SnapshotRun(outcomes, failures(results, "api", "url"))


def compute_control_totals(sites: DataFrame, objects: ObjectSource) -> DataFrame:
    """Return the number of `records` and the `population_sum` of each readable stored snapshot."""
    valid_snapshots = population.read_snapshots(sites, objects).filter(
        F.col("records").isNotNull()
    )
    exact_sum = F.sum(F.col("population").cast("decimal(28, 0)"))
    return (
        population.extract_population(valid_snapshots)
        .groupBy("site_id")
        .agg(
            F.count("pos").alias("records"),
            exact_sum.try_cast("bigint").alias("population_sum"),
        )
    )
