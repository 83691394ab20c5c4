"""Read, clean and deduplicate observations from time series files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions import cells
from serieslake.operators.ranking import get_latest_per_group
from serieslake.operators.skew import Job, run_per_key
from serieslake.sources.delimited import read_tsv, trim_string_columns

OBSERVATION_KEY = ("series_id", "year", "period")
# Order rows by release time, with `line_id` as the tiebreaker.
RELEASE_ORDER = ("released_at", "line_id")

QUARTERS = ("Q01", "Q02", "Q03", "Q04")
# Period codes for the annual values of quarterly and monthly series.
WHOLE_YEAR_PERIODS = ("Q05", "M13")

_FILE_SCHEMA = (
    "series_id string, year int, period string, value string, footnote_codes string"
)


def read_observation_files(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read raw observations from TSV files, with a numeric `year` and untrimmed strings.

    If `infer_types` is True, an all-numeric `value` column is read as doubles.
    """
    return read_tsv(spark, path, None if infer_types else _FILE_SCHEMA, infer_types)


def clean_rows(observations: DataFrame) -> DataFrame:
    """Trim strings, convert blanks to null, and parse `value` as a number (null if invalid)."""
    if dict(observations.dtypes)["value"] == "string":
        observations = observations.withColumn("value", cells.number("value"))
    return trim_string_columns(observations)


def clean_keyed_rows(observations: DataFrame) -> DataFrame:
    """Drop raw rows missing a series ID, year or period, and clean the rest."""
    return clean_rows(observations.filter(has_key()))


def get_latest_observations(df: DataFrame) -> DataFrame:
    """Deduplicate `clean_keyed_rows` output to the latest row per key, even if `value` is null."""
    return get_latest_per_group(df, OBSERVATION_KEY, RELEASE_ORDER)


def apply_per_series(
    observations: DataFrame, job: Job, hot_key_job: Job | None = None
) -> DataFrame:
    """Run a per-series job on the key and `value` columns of the latest observations.

    Uses `run_per_key` to handle skew: regular series need one shuffle, while frequently republished
    series are deduplicated before their rows are brought into one partition.
    """

    def with_deduplication(step: Job) -> Job:
        return lambda df: step(
            get_latest_observations(df).select(*OBSERVATION_KEY, "value")
        )

    return run_per_key(
        clean_keyed_rows(observations),
        ["series_id"],
        with_deduplication(job),
        with_deduplication(hot_key_job or job),
        counted_on=clean_rows(observations),
    )


def has_series_and_year() -> Column:
    """Check whether a raw row has a series ID and year."""
    return cells.is_filled("series_id") & F.col("year").isNotNull()


def has_key() -> Column:
    """Check whether a raw row has a series ID, year and period."""
    return has_series_and_year() & cells.is_filled("period")


def has_plausible_year() -> Column:
    """Check whether `year` has four digits."""
    return F.col("year").isNotNull() & F.col("year").between(1000, 9999)


def has_value() -> Column:
    """Check whether a cleaned row has a non-null `value`."""
    return F.col("value").isNotNull()


def is_quarter() -> Column:
    """Check whether a raw row's period is in `QUARTERS`."""
    return F.trim("period").isin(*QUARTERS)


def quarter_number() -> Column:
    """Return the number of quarters since the start of year 0 for a cleaned quarterly row."""
    quarter_offset = F.array_position(F.lit(list(QUARTERS)), F.col("period")) - 1
    return F.col("year").cast("bigint") * 4 + quarter_offset
