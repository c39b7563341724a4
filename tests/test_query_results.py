"""Check that every query with reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pitchledger.plans.catalog import get_reference_sql, discover_queries
from tests.support import assert_same_table, run_sql

SQL_DEFINED_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one query on small tables uses few cores."""

    def run_query(name, tables):
        return SQL_DEFINED_QUERIES[name](spark, tables).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(
        request.getfixturevalue(tables), get_reference_sql(SQL_DEFINED_QUERIES[name])
    )
    assert_same_table(results[name, tables].result(), expected)
