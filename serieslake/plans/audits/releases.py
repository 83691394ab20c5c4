"""Audits of release contents, revision sizes and conflicting values across sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.operators.ranking import get_latest_per_group
from serieslake.operators.skew import run_per_key
from serieslake.operators.timelines import Timeline, along_timelines
from serieslake.sources.observations import (
    OBSERVATION_KEY,
    RELEASE_ORDER,
    has_value,
    clean_keyed_rows,
)

_RELEASE_KEYS = ("site_id", "released_at")


def summarize_releases(observations: DataFrame) -> DataFrame:
    """Count the `first_published`, `revised` and `repeated` observations in each release.

    Each row is compared with the previous release of the same observation from any site. A release
    that contains only repeated values does not require a report refresh.
    """

    def with_previous_value(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = get_latest_per_group(
            df, [*OBSERVATION_KEY, *_RELEASE_KEYS], ["line_id"]
        )
        values = deduplicated.select(
            *OBSERVATION_KEY, *_RELEASE_KEYS, "line_id", "figure"
        )
        return timeline.with_previous(values, "figure", "earlier")

    # Wrap the value in a struct to distinguish a null value from a missing previous row.
    keyed_rows = clean_keyed_rows(observations).withColumn("figure", F.struct("value"))
    is_first = F.col("earlier").isNull()
    is_unchanged = F.col("figure.value").eqNullSafe(F.col("earlier.value"))
    return (
        along_timelines(keyed_rows, OBSERVATION_KEY, RELEASE_ORDER, with_previous_value)
        .groupBy(*_RELEASE_KEYS)
        .agg(
            F.count_if(is_first).alias("first_published"),
            F.count_if(~is_first & ~is_unchanged).alias("revised"),
            F.count_if(~is_first & is_unchanged).alias("repeated"),
        )
    )


def compute_revision_sizes(observations: DataFrame) -> DataFrame:
    """Compute the count and size of revisions between consecutive values, per series.

    `observations` counts observations with a numeric value, and `revised` those that changed at
    least once, even if they later reverted. `moves` is the total number of revisions. Averaged over
    these, `mean_revision` measures bias in early values and `mean_absolute_revision` their
    uncertainty.
    """
    delta = F.nullif(F.col("value") - F.col("before"), F.lit(0.0))

    def aggregate_revisions(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = get_latest_per_group(
            df, [*OBSERVATION_KEY, "line_id"], ["line_id"]
        )
        return (
            timeline.with_previous(deduplicated, "value", "before")
            .groupBy(*OBSERVATION_KEY)
            .agg(
                F.count(delta).alias("moves"),
                F.sum(delta).alias("net"),
                F.sum(F.abs(delta)).alias("gross"),
            )
        )

    numeric_rows = clean_keyed_rows(observations).filter(has_value())
    numeric_rows = numeric_rows.select(*OBSERVATION_KEY, *RELEASE_ORDER, "value")
    return (
        along_timelines(
            numeric_rows, OBSERVATION_KEY, RELEASE_ORDER, aggregate_revisions
        )
        .groupBy("series_id")
        .agg(
            F.count("*").alias("observations"),
            F.count_if(F.col("moves") > 0).alias("revised"),
            F.sum("moves").alias("moves"),
            F.try_divide(F.sum("net"), F.sum("moves")).alias("mean_revision"),
            F.try_divide(F.sum("gross"), F.sum("moves")).alias(
                "mean_absolute_revision"
            ),
        )
    )


def find_conflicts(observations: DataFrame) -> DataFrame:
    """Return the observations whose latest value differs across sites.

    `sites` counts the sites whose latest value is non-null; `lowest` and `highest` give the range.
    """

    def compare_sites(df: DataFrame) -> DataFrame:
        return (
            get_latest_per_group(df, [*OBSERVATION_KEY, "site_id"], RELEASE_ORDER)
            .groupBy(*OBSERVATION_KEY)
            .agg(
                F.count("value").alias("sites"),
                F.min("value").alias("lowest"),
                F.max("value").alias("highest"),
            )
            .filter(F.col("lowest") < F.col("highest"))
        )

    return run_per_key(clean_keyed_rows(observations), OBSERVATION_KEY, compare_sites)
