"""Test each query that has a reference SQL statement against it, on sample and edge-case tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from fillrate.plans.catalogue import discover_queries
from tests.comparison import assert_matches_sql, capture_executed_plans

QUERIES = discover_queries()


def statement_of(name):
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


def compare(spark, name, folder):
    def run_comparison():
        assert_matches_sql(QUERIES[name](spark, folder), statement_of(name), folder)

    plans = capture_executed_plans(spark, run_comparison)
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in plans


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in module_items
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (name, tables): pool.submit(compare, spark, name, data_dirs[tables])
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", list(filter(statement_of, QUERIES)))
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
