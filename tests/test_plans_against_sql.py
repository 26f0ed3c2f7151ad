"""Tests that each plan with a reference SQL query matches it on sample, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from reachmill.plans.catalog import get_all_plans
from tests.support import assert_matches_sql, get_final_plan


def get_reference_sql(name, plan):
    module_name = f"{plan.__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


PLANS_WITH_SQL = {
    name: (plan, sql)
    for name, plan in get_all_plans().items()
    if (sql := get_reference_sql(name, plan))
}


@pytest.fixture(scope="module")
def results(request, spark, tables_dir):
    """Run the selected plans concurrently, since a single plan on small tables leaves most cores idle."""

    def run_plan(name):
        result_df = PLANS_WITH_SQL[name][0](spark, tables_dir)
        return result_df, get_final_plan(result_df)

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_plan, name)
            for name in PLANS_WITH_SQL
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(results, tables_dir, name):
    result_df, physical_plan = results[name].result()
    assert_matches_sql(result_df, PLANS_WITH_SQL[name][1], tables_dir)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", physical_plan)
