"""Compare each exact query with its SQL equivalent or brute-force reference implementation."""

import re

import pytest

from serieslake.catalog import QUERIES
from serieslake.operators import skew
from serieslake.plans.audits import sql as audit_sql
from serieslake.plans.ingest import sql as ingest_sql
from serieslake.plans.loading import sql as loading_sql
from serieslake.plans.models import sql as model_sql
from serieslake.plans.reports import sql as report_sql
from serieslake.streaming import sql as stream_sql
from tests.brute_force import ingest, listings, loading, reports
from tests.support import tables
from tests.support.compare import assert_rows_equal, get_physical_plan, written_plans
from tests.support.together import run_for_selected_tests

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        audit_sql,
        ingest_sql,
        loading_sql,
        model_sql,
        report_sql,
        stream_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (ingest, listings, loading, reports)
    for name in QUERIES
    if hasattr(module, name)
}
# These queries have no exact result. Their accuracy is covered by the model tests.
APPROXIMATE_QUERIES = {
    "approx_series_counts",
    "approx_value_quantiles",
    "file_change_forecast",
    "next_run_changes",
    "series_forecast",
    "series_shape_clusters",
}
# These queries extrapolate a linear fit, which magnifies floating-point error.
TOLERANCES = {"series_population_regression": 1e-6, "population_gap_fill": 1e-6}
EXPENSIVE_OPERATORS_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


@pytest.fixture(scope="module")
def data_dir(data_set, data_set_name):
    return data_set(data_set_name)


@pytest.fixture(scope="module")
def loaded_tables(data_dir):
    return tables.load(data_dir)


@pytest.fixture(scope="module")
def plans_of_writes(data_set_name):
    with written_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, data_set_name, plans_of_writes):
    """Map each selected query name to a future holding its DataFrame and collected rows."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.collect()

    with pytest.MonkeyPatch.context() as monkeypatch:
        if data_set_name.startswith("skewed"):
            monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
        return run_for_selected_tests(request, run_query)


def test_all_queries_have_test_coverage():
    assert set(QUERIES) == {
        *SQL_STATEMENTS,
        *REFERENCE_IMPLEMENTATIONS,
        *APPROXIMATE_QUERIES,
    }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql(outcomes, data_dir, name):
    result_df, rows = outcomes[name].result()
    expected_columns, expected_rows = tables.run_sql(data_dir, SQL_STATEMENTS[name])
    assert result_df.columns == expected_columns
    assert_rows_equal(rows, expected_rows, TOLERANCES.get(name, 1e-9))


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(outcomes, loaded_tables, name):
    _, rows = outcomes[name].result()
    assert_rows_equal(
        rows, REFERENCE_IMPLEMENTATIONS[name](loaded_tables), TOLERANCES.get(name, 1e-9)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_cross_joins_or_row_wise_python_udfs(outcomes, name):
    result_df, _ = outcomes[name].result()
    assert not re.search(EXPENSIVE_OPERATORS_PATTERN, get_physical_plan(result_df))


def test_write_plans_have_no_cross_joins_or_row_wise_python_udfs(plans_of_writes):
    assert not [
        plan for plan in plans_of_writes if re.search(EXPENSIVE_OPERATORS_PATTERN, plan)
    ]
