"""Tests that estimates meet their accuracy bounds, are deterministic and have no target leakage."""

import bisect
import math
import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from serieslake.plans.models import sql
from serieslake.plans.models.change_forecast import backtest_last_day, forecast_next_run
from serieslake.plans.models.profiles import (
    estimate_distinct_counts,
    estimate_value_quantiles,
)
from serieslake.plans.models.quarterly_forecast import forecast_year
from serieslake.plans.models.shapes import cluster_by_shape
from serieslake.sources.lake import read_table
from serieslake.sources.observations import QUARTERS
from serieslake.sources.sql import CLEANED_CTE, KEYED_CTE
from tests.support.compare import assert_rows_equal, session_settings
from tests.support.tables import create_input_df, march_timestamp, run_sql


def observations(spark, records):
    """Build an observations DataFrame from (series_id, year, period, value) tuples."""
    rows = [
        (line_id, 1, march_timestamp(1), *key, str(value), None)
        for line_id, (*key, value) in enumerate(records)
    ]
    return create_input_df(spark, "observations", rows)


@pytest.mark.parametrize("name", ["sf0.1", "awkward-0"])
def test_distinct_counts_are_within_five_percent(spark, data_set, name):
    data_dir = data_set(name)
    counts = "count(*), count(DISTINCT series_id), count(DISTINCT (series_id, period))"
    _, exact = run_sql(
        data_dir, f"WITH {KEYED_CTE} SELECT year, {counts} FROM keyed GROUP BY year"
    )
    estimated = estimate_distinct_counts(
        read_table(spark, data_dir, "observations")
    ).collect()
    for estimate, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_order_and_partitioning(spark):
    columns = {
        "series_id": F.col("id").cast("string"),
        "year": F.lit(2020),
        "period": F.lit("Q01"),
    }
    df = spark.range(50_000, numPartitions=1).withColumns(
        {**columns, "value": F.lit("1")}
    )
    duplicated_df = df.union(df).repartition(7)
    assert_rows_equal(
        estimate_distinct_counts(duplicated_df).drop("lines"),
        estimate_distinct_counts(df).drop("lines"),
    )


@pytest.mark.parametrize("name", ["sf0.1", "awkward-0"])
def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_set, name
):
    data_dir = data_set(name)
    from_clause = (
        "FROM cleaned WHERE year IS NOT NULL AND value IS NOT NULL GROUP BY year"
    )
    _, rows = run_sql(
        data_dir,
        f"WITH {CLEANED_CTE} SELECT year, list_sort(list(value)) {from_clause}",
    )
    values_by_year = dict(rows)
    estimated = estimate_value_quantiles(
        read_table(spark, data_dir, "observations")
    ).collect()
    assert len(estimated) == 5 * len(values_by_year)
    for year, percent, n, estimate in estimated:
        values = values_by_year[year]
        assert n == len(values) and estimate in values
        assert bisect.bisect_left(values, estimate) <= (percent + 1) / 100 * n + 1
        assert bisect.bisect_right(values, estimate) >= (percent - 1) / 100 * n - 1


def test_forecasts_fit_trend_and_seasonality_despite_outlier_without_leakage(spark):
    def true_value(year, quarter):
        return 100.0 + 2 * (4 * (year - 2024) + quarter) + [0, 7, -3, 5][quarter]

    history = {
        (year, q): true_value(year, q) for year in range(2014, 2024) for q in range(4)
    }
    history[2023, 3] *= 10
    del history[2019, 1]
    records = [
        ("A", year, QUARTERS[quarter], value)
        for (year, quarter), value in history.items()
    ]
    records += [
        ("A", 2024, "Q02", -1e6),
        ("A", 2025, "Q01", 1e6),
        ("A", 2023, "Q05", 1e6),
    ]
    records += [("short", year, "Q01", 1) for year in range(2017, 2025)]
    actuals = [None, -1e6, None, None]
    expected = [
        ("A", QUARTERS[q], actuals[q], history[2023, 3], true_value(2024, q))
        for q in range(4)
    ]
    assert_rows_equal(forecast_year(observations(spark, records)), expected)


@pytest.mark.parametrize("name", ["sf0.01", "awkward-0"])
def test_non_prediction_columns_match_reference_sql(spark, data_set, name):
    data_dir = data_set(name)
    forecast_df = forecast_year(read_table(spark, data_dir, "observations"))
    assert_rows_equal(
        forecast_df.drop("forecast"), run_sql(data_dir, sql.QUARTERS_TO_FORECAST)[1]
    )
    backtest_df = backtest_last_day(read_table(spark, data_dir, "file_downloads"))
    assert_rows_equal(
        backtest_df.drop("probability"), run_sql(data_dir, sql.LAST_DAY_CHANGES)[1]
    )


def test_forecasts_are_finite_for_extreme_inputs(spark):
    extreme_values = ["9" * 308, "-" + "9" * 308, "9" * 400, "0"]
    records = [
        ("huge", year, *pair)
        for year in (2022, 2023)
        for pair in zip(QUARTERS, extreme_values)
    ]
    records += [("ancient", year, "Q03", 5) for year in [-(2**31), *range(7)]]
    forecasts = [
        row.forecast for row in forecast_year(observations(spark, records)).collect()
    ]
    assert len(forecasts) == 8 and all(map(math.isfinite, forecasts))


def test_forecasts_beat_last_value_baseline_on_holdout_year(spark, data_set):
    forecasts = forecast_year(read_table(spark, data_set("sf0.1"), "observations"))
    rows = forecasts.filter("actual != baseline").collect()
    beats_baseline = [
        abs(row.forecast - row.actual) < abs(row.baseline - row.actual) for row in rows
    ]
    assert len(beats_baseline) >= 1000 and fmean(beats_baseline) >= 0.55


def test_change_probabilities_beat_base_rate_on_holdout_day(spark, data_set):
    data_dir = data_set("sf0.1")
    _, [(base_rate,)] = run_sql(data_dir, sql.EARLIER_CHANGE_RATE)
    rows = backtest_last_day(read_table(spark, data_dir, "file_downloads")).collect()
    assert len(rows) >= 1000 and all(0 <= row.probability <= 1 for row in rows)
    brier_score = fmean((row.probability - row.changed) ** 2 for row in rows)
    assert brier_score <= 0.9 * fmean((base_rate - row.changed) ** 2 for row in rows)


def test_change_probabilities_have_no_target_leakage(spark):
    def run_backtest(history_by_url):
        fetches = [
            (url, day, body)
            for url, history in history_by_url.items()
            for day, body in enumerate(history)
        ]
        downloads = [
            (
                download_id,
                1,
                url,
                march_timestamp(day + 1),
                404 if body == "-" else 200,
                body.encode(),
            )
            for download_id, (url, day, body) in enumerate(fetches)
        ]
        rows = backtest_last_day(
            create_input_df(spark, "file_downloads", downloads)
        ).collect()
        return {row.url: row.changed for row in rows}, {
            row.url: row.probability for row in rows
        }

    other_histories = {"gone": "abab-", "new": "----a", "back": "a---b"}
    labels, probabilities = run_backtest(
        {"busy": "ababa", "calm": "aaaaa", **other_histories}
    )
    assert labels == {"busy": True, "calm": False, "back": True}
    assert probabilities["calm"] < probabilities["back"] < probabilities["busy"]
    assert (
        run_backtest({"busy": "ababb", "calm": "aaaab", **other_histories})[1]
        == probabilities
    )


def test_previous_day_forecast_matches_backtest(spark, data_set):
    downloads = read_table(spark, data_set("awkward-0"), "file_downloads")
    backtest_df = backtest_last_day(downloads).drop("changed")
    forecast_df = forecast_next_run(downloads.filter("day(fetched_at) < 9")).drop(
        "last_seen"
    )
    assert 0 < backtest_df.count() <= forecast_df.count()
    assert_rows_equal(
        forecast_df.join(backtest_df, ["site_id", "url"], "left_semi"), backtest_df
    )


def test_clusters_by_shape_regardless_of_scale(spark):
    rng = random.Random(0)
    years = range(2005, 2025)
    peaks = (2005, 2014, 2024)
    records = [
        (
            f"{peak} in {scale}",
            year,
            "A01",
            f"{scale * (50 - abs(year - peak) + rng.random()):f}",
        )
        for peak in peaks
        for scale in (0.01, 1, 7, 5000)
        for year in years
        if year == peak or rng.random() > 0.1
    ]
    records += [("flat", year, "A01", 0.1) for year in years] + [
        ("short", 2020, "A01", 1)
    ]
    df = observations(spark, records)
    clustered = cluster_by_shape(df, clusters=3).collect()
    assert_rows_equal(cluster_by_shape(df.repartition(3), clusters=3), clustered)
    assert {row.series_id for row in clustered if row.cluster is None} == {
        "flat",
        "short",
    }
    for row in filter(lambda row: row.cluster, clustered):
        peak = int(row.series_id[:4])
        assert row.cluster == peaks.index(peak) + 1 and row.similarity > 0.8
        assert row.best_year == row.cluster_best_year == peak


def test_short_series_is_clustered_on_overlapping_years(spark):
    years = range(2000, 2020)
    shapes = {
        "zigzag": lambda year: abs(year - 2017) + 30 * (year < 2010),
        "rise": lambda year: max(year, 2014),
    }
    records = [
        (name, year, "A01", shape(year))
        for name, shape in shapes.items()
        for year in years
    ]
    records += [
        ("short", year, "A01", 5 * shapes["zigzag"](year)) for year in years[-4:]
    ]
    rows = {
        row.series_id: row
        for row in cluster_by_shape(observations(spark, records), 2).collect()
    }
    assert rows["short"].cluster == rows["zigzag"].cluster != rows["rise"].cluster
    assert rows["short"].similarity == pytest.approx(1)


def test_series_with_rare_years_form_separate_cluster_regardless_of_partitioning(spark):
    rng = random.Random(1)
    year_ranges = {f"recent {i}": range(2015, 2025) for i in range(100)}
    year_ranges |= {f"old {i}": range(1960, 1990) for i in range(4)}
    records = [
        (name, year, "A01", f"{abs(year - 1970) + rng.random():f}")
        for name, years in year_ranges.items()
        for year in years
    ]
    clustered = cluster_by_shape(
        observations(spark, records), clusters=3, max_passes=3
    ).collect()
    old_series = [row for row in clustered if row.series_id.startswith("old")]
    assert all(
        row.similarity > 0.9 and row.cluster_best_year == 1989 for row in old_series
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(
            cluster_by_shape(observations(spark, records), clusters=3, max_passes=3),
            clustered,
        )
