"""Per-group least-squares linear regressions, all fitted in a single aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions import cells
from serieslake.plans.reports.population import FIRST_YEAR, compute_per_capita
from serieslake.sources.objects import ObjectSource
from serieslake.sources.population import extract_population, read_snapshots


def regress_level_on_population(
    observations_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Regress each series' yearly mean on population in millions; `years` is the sample size.

    Slope and intercept are null if the population is constant across the sample.
    """
    x = F.col("population") / 1_000_000
    y = F.col("mean_value")
    has_variance = F.min(x) < F.max(x)
    return (
        compute_per_capita(observations_df, population_df)
        .filter(x.isNotNull())
        .groupBy("series_id")
        .agg(
            F.count("*").alias("years"),
            F.when(has_variance, F.regr_slope(y, x)).alias("slope"),
            F.when(has_variance, F.regr_intercept(y, x)).alias("intercept"),
        )
    )


def fill_population_gaps(
    sites_df: DataFrame,
    objects: ObjectSource,
    start_year: int = FIRST_YEAR,
    end_year: int = 2024,
) -> DataFrame:
    """Return the population per site, nation and year from `start_year` to `end_year` inclusive.

    Observed years use the mean of their values. Missing years are flagged as `estimated` and
    imputed from a linear fit to all of the nation's observed years, or left null if only one year
    is observed.
    """
    nation_key = ["site_id", "id_nation"]
    observed_df = (
        extract_population(read_snapshots(sites_df, objects), integer_nations=False)
        .withColumn("year", cells.four_digit_year("year"))
        .dropna(subset=["id_nation", "year", "population"])
        .groupBy(*nation_key, "year")
        .agg(F.avg("population").alias("figure"))
    )
    in_range_entry = F.when(
        F.col("year").between(start_year, end_year), F.struct("year", "figure")
    )
    models_df = observed_df.groupBy(nation_key).agg(
        F.regr_slope("figure", "year").alias("slope"),
        F.avg("year").alias("mean_year"),
        F.avg("figure").alias("mean_figure"),
        F.map_from_entries(F.collect_list(in_range_entry)).alias("figures"),
    )
    observed_value = F.try_element_at("figures", "year")
    predicted_value = F.col("mean_figure") + F.col("slope") * (
        F.col("year") - F.col("mean_year")
    )
    return models_df.withColumn(
        "year", F.explode(F.sequence(F.lit(start_year), F.lit(end_year)))
    ).select(
        *nation_key,
        "year",
        F.coalesce(observed_value, predicted_value).alias("population"),
        observed_value.isNull().alias("estimated"),
    )
