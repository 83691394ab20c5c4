"""Find the best year of each series under several ranking criteria.

Unless documented otherwise, the best year is that of the highest-valued row; nothing is summed.
Nulls rank last, so a series with no values still gets a row. Ties go to the earliest year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions import cells, times
from serieslake.operators import outliers
from serieslake.operators.ranking import get_latest_per_group, get_first_per_group
from serieslake.operators.skew import run_per_key
from serieslake.sources.observations import (
    OBSERVATION_KEY,
    RELEASE_ORDER,
    WHOLE_YEAR_PERIODS,
    clean_rows,
    has_series_and_year,
    has_value,
    clean_keyed_rows,
    apply_per_series,
)

_SERIES_KEY = ("series_id",)


def get_top_row(df: DataFrame, keys: Sequence[str] = _SERIES_KEY) -> DataFrame:
    """Return the `year` and `value` of the highest-valued row in each group.

    Aggregating by year first would give the same result at the cost of a second shuffle.
    """
    top_row = F.max(_ranking_key("value"))
    return df.groupBy(*keys).agg(
        top_row["year"].alias("year"), top_row["value"].alias("value")
    )


def get_top_period(df: DataFrame) -> DataFrame:
    """Return the highest-valued row per series and year. Ties go to the smallest period."""
    sort_order = [F.desc_nulls_last("value"), F.asc_nulls_last("period")]
    return get_first_per_group(
        df.select(*OBSERVATION_KEY, "value"), ["series_id", "year"], sort_order
    )


def by_text(observations: DataFrame) -> DataFrame:
    """Rank trimmed values lexicographically, so `9.5` ranks above `100.25`.

    Nothing is validated, so non-numeric placeholders are ranked too, and a null `series_id` forms
    its own group. All three output columns are strings. Values read as doubles are formatted as
    doubles for ranking and output, so `5` becomes `5.0`.
    """
    if observations.select("value").dtypes[0][1] == "double":
        observations = observations.withColumn(
            "value", cells.format_double(F.col("value"))
        )
    text_df = observations.withColumns(
        {
            col_name: F.trim(F.col(col_name).cast("string"))
            for col_name in ("series_id", "value")
        }
    )
    return get_top_row(text_df).withColumn("year", F.trim(F.col("year").cast("string")))


def by_number(observations: DataFrame) -> DataFrame:
    """Rank values numerically across all releases."""
    return get_top_row(clean_rows(observations.filter(has_series_and_year())))


def get_best_periods(observations: DataFrame) -> DataFrame:
    """Return the period with the highest numeric value per series and year, across all releases."""
    return get_top_period(clean_rows(observations.filter(has_series_and_year())))


def rank_by_total(observations: DataFrame) -> DataFrame:
    """Rank years by the `total` of their current values; `periods` counts the values summed.

    Annual values are excluded to avoid double counting. Totals are rounded to six decimal places
    so that floating-point summation order cannot break a tie.
    """

    def get_top_total(current_df: DataFrame) -> DataFrame:
        totals_df = (
            current_df.filter(has_value())
            .groupBy("series_id", "year")
            .agg(
                F.round(F.sum("value"), 6).alias("total"), F.count("*").alias("periods")
            )
        )
        return get_first_per_group(
            totals_df, _SERIES_KEY, [F.desc("total"), F.asc("year")]
        )

    return apply_per_series(
        observations.filter(~F.trim("period").isin(*WHOLE_YEAR_PERIODS)), get_top_total
    )


def preview(report_df: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return a report's first `num_rows` rows ordered by `series_id`, with a 1-based `pos`."""
    head_df = report_df.orderBy("series_id").limit(num_rows)
    return head_df.select(
        F.row_number().over(Window.orderBy("series_id")).alias("pos"), "*"
    )


def audit_ranking_order(observations: DataFrame) -> DataFrame:
    """Return the series whose lexicographic and numeric top rows differ, with both results."""
    cleaned_df = clean_rows(
        observations.filter(has_series_and_year()).withColumn("text", F.col("value"))
    )
    text_max = F.max(_ranking_key("text"))
    numeric_max = F.max(_ranking_key("value"))
    top_rows_df = cleaned_df.groupBy("series_id").agg(
        text_max["year"].alias("text_year"),
        text_max["value"].alias("text_value"),
        numeric_max["year"].alias("numeric_year"),
        numeric_max["value"].alias("numeric_value"),
    )
    same_year = F.col("text_year") == F.col("numeric_year")
    same_value = cells.number("text_value").eqNullSafe(F.col("numeric_value"))
    return top_rows_df.filter(
        F.col("numeric_value").isNotNull() & ~(same_year & same_value)
    )


def rank_without_outliers(observations: DataFrame, sigmas: float = 3) -> DataFrame:
    """Rank current values after sigma-clipping outliers, such as misplaced decimal points.

    `kept` and `dropped` count the values retained and removed for each series.
    """

    def select_ranking_columns(current_df: DataFrame) -> DataFrame:
        return current_df.filter(has_value()).select(
            "series_id", "value", _earliest_year_tiebreaker(), "year"
        )

    clipped_df = outliers.clip(
        apply_per_series(observations, select_ranking_columns), _SERIES_KEY, sigmas
    )
    return clipped_df.select("series_id", "kept", "dropped", "top.year", "top.value")


def backfill_quarter_ends(observations: DataFrame) -> DataFrame:
    """Backfill the point-in-time best-year report for the end of each quarter with a release.

    All dates are computed in one pass. An observation's latest row in a quarter stays valid until
    a later quarter revises it. Rows with the same series and validity interval are reduced to the
    top row, and only that row is exploded across the `as_of` dates in the interval.
    """
    releases_df = observations.withColumn("since", times.quarter_start("released_at"))
    release_quarters = releases_df.agg(F.collect_set("since")).scalar()
    quarter = F.col("quarter")
    valid_to = F.col("until")
    next_revision_quarter = F.lead("since").over(
        Window.partitionBy(*OBSERVATION_KEY).orderBy("since")
    )

    def get_top_rows_per_quarter(df: DataFrame) -> DataFrame:
        quarterly_df = get_latest_per_group(
            df, [*OBSERVATION_KEY, "since"], RELEASE_ORDER
        )
        intervals_df = quarterly_df.withColumn("until", next_revision_quarter).filter(
            has_value()
        )
        candidates_df = (
            get_top_row(intervals_df, ["series_id", "since", "until"])
            .withColumn("quarters", release_quarters)
            .withColumn("quarter", F.explode("quarters"))
            .filter(
                (quarter >= F.col("since")) & (valid_to.isNull() | (quarter < valid_to))
            )
        )
        return get_top_row(candidates_df, ["series_id", "quarter"])

    reports_df = run_per_key(
        clean_keyed_rows(releases_df),
        _SERIES_KEY,
        get_top_rows_per_quarter,
        counted_on=clean_rows(observations),
    )
    return reports_df.select(
        times.quarter_end("quarter").alias("as_of"), "series_id", "year", "value"
    )


def _ranking_key(value_col: str) -> Column:
    return F.struct(
        F.col(value_col).alias("value"), _earliest_year_tiebreaker(), "year"
    )


def _earliest_year_tiebreaker() -> Column:
    return (-F.col("year").try_cast("bigint")).alias("earliness")
