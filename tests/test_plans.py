"""Tests that each plan with reference SQL returns exactly the same rows as that SQL, on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from rosterdock.plans import catalog
from tests.helpers import row_multiset, run_sql

# Spark planning and scheduling dominate the runtime on small tables, so run several plans concurrently.
MAX_CONCURRENT_PLANS = 6


def plans_with_reference_sql():
    """Yield a (plan, SQL) test case for each plan that has a SQL constant named after it."""
    for name, plan in catalog().items():
        sql_module_name = f"{plan.__module__}_sql"
        if find_spec(sql_module_name) and (
            statement := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            yield pytest.param(plan, statement, id=name)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected plans concurrently and yield their futures, keyed by plan and data directory fixture name."""

    def run_plan(plan, data_dir):
        return plan(spark.newSession(), data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_PLANS)
    yield {
        (case["plan"], case["tables"]): pool.submit(
            run_plan, case["plan"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize(("plan", "statement"), list(plans_with_reference_sql()))
def test_plan_matches_reference_sql(request, results, plan, statement, tables):
    actual = results[plan, tables].result()
    expected = run_sql(request.getfixturevalue(tables), statement)
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert row_multiset(actual) == row_multiset(expected)
