"""Compare every query that can be expressed in SQL against its reference SQL in DuckDB.

Each query runs on the sample data, on empty tables, and on edge-case rows with settings that simulate large inputs.
"""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.conftest import CLUSTER_SETTINGS

# Physical operators that evaluate a Cartesian product or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def collect_query_cases():
    for area in ("graph", "batches", "csv_files", "scoring", "metrics", "streams"):
        query_module = importlib.import_module(f"hopweave.queries.{area}")
        for name, sql in vars(
            importlib.import_module(f"hopweave.queries.{area}_sql")
        ).items():
            query = getattr(query_module, name.lower(), None)
            if (
                name.isupper()
                and getattr(query, "__module__", None) == query_module.__name__
            ):
                yield pytest.param(query, sql, id=query.__name__)


def run(query, session, data_dir):
    result_df = query(session, data_dir)
    return (
        result_df.toArrow(),
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.fixture(scope="module")
def inputs(spark, medium_dir, odd_dir, empty_dir):
    cluster_session = spark.newSession()
    for name, value in CLUSTER_SETTINGS.items():
        cluster_session.conf.set(name, str(value))
    return {
        "sample": (spark, medium_dir),
        "odd": (cluster_session, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def running(request, inputs):
    """Submit the selected cases to a thread pool, since a single query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    keys = [(case["query"], case["data"]) for case in selected_cases]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, data): pool.submit(run, query, *inputs[data]) for query, data in keys
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize(("query", "sql"), list(collect_query_cases()))
def test_query_matches_reference_sql(inputs, running, query, sql, data):
    actual, plan = running.pop((query, data)).result()
    assert_same_rows(actual, run_sql(sql, inputs[data][1]))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
