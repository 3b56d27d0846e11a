"""Verify that each query with a reference SQL statement matches its columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from staylake import statements
from tests.compare import assert_same_rows, spark_types, run_reference_sql

PACKAGES = (
    "ingest",
    "models",
    "plans",
    "history",
    "quality",
    "audits",
    "analytics",
    "streaming",
)
MODULES = [import_module(f"staylake.{package}.queries") for package in PACKAGES]
QUERIES = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if name in statements.names() and function.__module__ == module.__name__
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Futures for the selected queries, run concurrently since one query leaves most cores idle."""

    def run_query(name: str, source: str):
        df = QUERIES[name](spark, source)
        return df.dtypes, df.collect()

    selected_cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["source"]),
        )
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, source, name):
    dtypes, rows = results[name, source].result()
    expected = run_reference_sql(source, name)
    assert dtypes == spark_types(expected)
    assert_same_rows(rows, expected.fetchall())
