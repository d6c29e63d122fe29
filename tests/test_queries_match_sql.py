"""Check that each query with a SQL equivalent matches DuckDB's columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from herdflow.queries.catalog import QUERIES
from tests.helpers import assert_same_rows, run_sql

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def data_dirs(sample_dir, awkward_dir):
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(spark, request, data_dirs):
    """Yield a future per selected case. Cases run concurrently, as small jobs leave cores idle."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql(results, data_dirs, name, tables):
    expected = run_sql(data_dirs[tables], SQL_STATEMENTS[name])
    actual = results.pop((name, tables)).result()
    assert expected.num_rows
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
