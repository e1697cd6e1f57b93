"""Compare each entry point that has a SQL equivalent with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortlens.catalog import discover_entry_points
from tests.support import assert_same_rows, run_sql, get_reference_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_entry_points().items()
    if get_reference_sql(query)
}


@pytest.fixture(
    scope="module", params=["sample_tables", "awkward_tables", "empty_tables"]
)
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Submit the selected entry points to a thread pool up front, since a single query leaves most cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: query(spark, tables).toArrow(), QUERIES_WITH_SQL[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_reference_sql(name, tables, results):
    actual = results[name].result()
    expected = run_sql(tables, get_reference_sql(QUERIES_WITH_SQL[name]))
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
