"""Validation and revision tracking for released observations."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions import cells
from serieslake.operators.ranking import get_latest_per_group, one_copy
from serieslake.operators.skew import run_per_key
from serieslake.operators.tasks import run_concurrently
from serieslake.operators.timelines import Timeline, along_timelines
from serieslake.sources.lake import SCHEMAS
from serieslake.sources.observations import (
    OBSERVATION_KEY,
    RELEASE_ORDER,
    clean_rows,
    has_key,
    has_plausible_year,
    clean_keyed_rows,
)
from serieslake.sources.tables import MergeTable, publish

_DATA_COLUMNS = (*OBSERVATION_KEY, "value", "footnote_codes")
_CURRENT_SCHEMA = (
    "series_id string, year int, period string, value double, footnote_codes string,"
    " released_at timestamp_ntz, line_id bigint"
)


class ValidationResult(NamedTuple):
    """Valid typed rows, and quarantined rows with their `problem` and `raw` values."""

    clean: DataFrame
    quarantine: DataFrame

    def all_lines(self) -> DataFrame:
        """Return valid and quarantined rows with typed columns; `problem` is null if valid."""
        return self.clean.unionByName(
            self.quarantine.drop("raw"), allowMissingColumns=True
        )


def validate_observations(observations: DataFrame, output_dir: str) -> ValidationResult:
    """Validate and deduplicate rows, overwriting `clean` and `quarantine` in `output_dir`."""
    problem = (
        F.when(~cells.is_filled("series_id"), "no_series")
        .when(~has_plausible_year(), "bad_year")
        .when(~cells.is_filled("period"), "no_period")
        .when(~cells.is_filled("value"), "no_value")
        .when(~cells.is_number("value"), "bad_value")
    )
    raw_rows = observations.select("line_id", *_DATA_COLUMNS)
    valid_rows = raw_rows.filter(problem.isNull())
    invalid_rows = raw_rows.filter(problem.isNotNull()).withColumns(
        {"raw": F.struct(*_DATA_COLUMNS), "problem": problem}
    )

    def clean_and_deduplicate(df: DataFrame) -> DataFrame:
        # Deduplicating before the shuffle sorts a whole input split, so it only helps with hot keys.
        drop_duplicates = partial(one_copy, row_id="line_id")
        return run_per_key(
            clean_rows(df), ["line_id"], drop_duplicates, counted_on=observations
        )

    tables = run_concurrently(
        observations.sparkSession,
        lambda: publish(clean_and_deduplicate(valid_rows), f"{output_dir}/clean"),
        lambda: publish(
            clean_and_deduplicate(invalid_rows), f"{output_dir}/quarantine"
        ),
    )
    return ValidationResult(*tables)


class CurrentObservations:
    """A stored table with the latest row for each series, year and period.

    Newer releases overwrite values and late-arriving older ones do not, so merges are idempotent
    and order-independent. Raw rows with an incomplete key go to `quarantine`.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = MergeTable(
            spark,
            f"{output_dir}/current",
            _CURRENT_SCHEMA,
            OBSERVATION_KEY,
            RELEASE_ORDER,
        )
        self.quarantine = MergeTable(
            spark,
            f"{output_dir}/quarantine",
            SCHEMAS["observations"],
            ["line_id"],
            ["released_at"],
        )

    def merge(self, observations: DataFrame, batch_name: str | None = None) -> None:
        """Upsert a batch of raw rows. A named batch is skipped if it was already merged."""
        run_concurrently(
            observations.sparkSession,
            lambda: self.table.merge(clean_keyed_rows(observations), batch_name),
            lambda: self.quarantine.merge(observations.filter(~has_key()), batch_name),
        )

    def batches(self) -> set[str]:
        """Return the names of the batches merged into both tables."""
        return self.table.batches() & self.quarantine.batches()


def build_revision_history(observations: DataFrame) -> DataFrame:
    """Build each observation's SCD Type 2 history, with version numbers and validity intervals.

    Ties on `released_at` go to the highest `line_id`. Values are compared numerically, so
    republishing a value with trailing zeros or a different footnote is not a revision.
    """

    def build_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        releases = get_latest_per_group(
            df, [*OBSERVATION_KEY, "released_at"], ["line_id"]
        )
        return timeline.runs(
            releases.select(*OBSERVATION_KEY, "released_at", "value"), "value"
        )

    return along_timelines(
        clean_keyed_rows(observations), OBSERVATION_KEY, ["released_at"], build_versions
    ).select(
        *OBSERVATION_KEY,
        F.col("run").cast("int").alias("version"),
        "value",
        F.col("first.released_at").alias("valid_from"),
        F.col("following.released_at").alias("valid_to"),
    )
