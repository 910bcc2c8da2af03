"""Compare every deterministic query with its reference SQL on real, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from carestrata.cli import available_queries
from tests.helpers import LARGE_DATA_SETTINGS, assert_matches_sql, settings

QUERIES = available_queries()


def check(spark, name, folder):
    query = QUERIES[name]
    reference_sql = getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    df = query(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan
    if reference_sql:
        assert_matches_sql(df, folder, reference_sql)
    else:
        df.toArrow()


@pytest.fixture(scope="module", params=["given", "awkward_at_scale", "empty"])
def outcomes(request, spark, data_dir, awkward_dir, empty_dir):
    """Yield futures for the selected checks, run concurrently since query planning dominates their runtime."""
    folder, spark_conf = {
        "given": (f"{data_dir}/sf0.01", {}),
        "awkward_at_scale": (awkward_dir, LARGE_DATA_SETTINGS),
        "empty": (empty_dir, {}),
    }[request.param]
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    with settings(spark, spark_conf):
        pool = ThreadPoolExecutor(6)
        yield {
            case["name"]: pool.submit(check, spark, case["name"], folder)
            for case in selected_cases
            if case["outcomes"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    outcomes[name].result()
