"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from serieslake.catalog import QUERIES
from serieslake.operators import joins
from serieslake.plans.reports import best_year, population
from serieslake.sources.delimited import file_cells, series_lines
from serieslake.sources.lake import read_table, read_tables
from serieslake.sources.observations import get_latest_observations, clean_keyed_rows
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    session_settings,
    written_plans,
)


@pytest.fixture
def data_dir(data_set):
    return data_set("sf0.001")


def get_pre_shuffle_plan(plan):
    return plan.rpartition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize("ranking", [best_year.by_text, best_year.by_number])
def test_best_year_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, data_dir, ranking
):
    plan = get_physical_plan(ranking(read_table(spark, data_dir, "observations")))
    assert plan.count("Exchange") == 1
    assert "partial_max" in get_pre_shuffle_plan(plan)
    assert "ReadSchema: struct<series_id:string,year:int,value:string>" in plan


def test_superseded_rows_are_dropped_before_shuffle(spark, data_dir):
    plan = get_physical_plan(
        get_latest_observations(
            clean_keyed_rows(read_table(spark, data_dir, "observations"))
        )
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_pre_shuffle_plan(plan))


def test_population_join_pushes_down_filter_and_avoids_shuffle(spark, data_dir):
    plan = get_physical_plan(
        population.join_population(
            *read_tables(spark, data_dir, "observations", "population")
        )
    )
    assert "GreaterThanOrEqual(year,2013)" in plan
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "best_year_by_total",
        "redundant_snapshot_writes",
        "series_forecast",
        "series_quarter_gaps",
        "series_range_stats",
        "year_over_year_change",
    ],
)
def test_multi_step_job_shuffles_once_without_hot_keys(spark, data_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "footnote_codes" not in plan


@pytest.mark.parametrize("read", [series_lines, file_cells])
def test_small_and_large_files_are_decoded_once_each(spark, data_dir, read):
    plan = get_physical_plan(read(read_table(spark, data_dir, "stored_objects")))
    small_files_plan, large_files_plan, _ = plan.split("FileScan")
    assert (
        small_files_plan.count("makeValid") == large_files_plan.count("makeValid") == 1
    )
    assert (
        "Exchange" not in small_files_plan and large_files_plan.count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_ingest_and_report",
        "file_change_forecast",
        "mirror_orphans",
        "recursive_listing_crawl",
        "site_observations_with_population",
    ],
)
def test_joins_on_site_or_kind_are_salted_when_too_large_to_broadcast(
    spark, data_dir, monkeypatch, name
):
    expected = QUERIES[name](spark, data_dir).collect()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, conf_overrides), written_plans() as plans:
        result = QUERIES[name](spark, data_dir)
        assert re.search(
            r"Join \[(site_id|kind)#[^]]*_salt",
            "".join([*plans, get_physical_plan(result)]),
        )
        assert_rows_equal(result, expected)
