"""Reconcile published annual values with those derived from quarterly or monthly data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.sources.observations import QUARTERS, apply_per_series


class Cadence(NamedTuple):
    """A publication frequency with its sub-annual (`parts`) and annual (`whole`) period codes."""

    name: str
    parts: tuple[str, ...]
    whole: str


CADENCES = (
    Cadence("quarterly", QUARTERS, "Q05"),
    Cadence("monthly", tuple(f"M{month:02}" for month in range(1, 13)), "M13"),
    Cadence("annual", (), "A01"),
)


def reconcile_annual_values(observations_df: DataFrame) -> DataFrame:
    """Compare the `published` and `derived` annual values per series, year and `cadence`.

    `derived` is the mean of the current sub-annual values (counted in `parts`), or null if any is
    missing. `annual_value` is the published value, falling back to the derived one.
    """
    period, value = F.col("period"), F.col("value")
    cadence_name = F.coalesce(
        *(
            F.when(period.isin(*cadence.parts, cadence.whole), cadence.name)
            for cadence in CADENCES
        )
    )
    expected_count = F.coalesce(
        *(
            F.when(F.col("cadence") == cadence.name, len(cadence.parts))
            for cadence in CADENCES
        )
    )
    is_annual = period.isin([cadence.whole for cadence in CADENCES])

    def reconcile(current_df: DataFrame) -> DataFrame:
        return (
            current_df.groupBy("series_id", "year", cadence_name.alias("cadence"))
            .agg(
                F.count(F.when(~is_annual, value)).alias("parts"),
                F.avg(F.when(~is_annual, value)).alias("derived"),
                F.max(F.when(is_annual, value)).alias("published"),
            )
            .withColumn(
                "derived", F.when(F.col("parts") == expected_count, F.col("derived"))
            )
            .withColumn("difference", F.col("published") - F.col("derived"))
            .withColumn("annual_value", F.coalesce("published", "derived"))
        )

    period_codes = [
        code for cadence in CADENCES for code in (*cadence.parts, cadence.whole)
    ]
    return apply_per_series(
        observations_df.filter(F.trim("period").isin(period_codes)), reconcile
    )
