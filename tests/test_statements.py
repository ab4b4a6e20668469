"""Test that every query with a reference SQL statement returns the same rows as that statement.

Small Spark jobs spend most of their time waiting, so a fixture runs a test's selected queries
concurrently, and each parametrized case then reports the result of its own query.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from earshot.registry import all_queries
from earshot.statements import all_statements
from tests import limits
from tests.compare import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in all_statements()]


def submit_selected_checks(request, spark, folder: str) -> dict[str, Future]:
    def check_query(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folder), name, folder)

    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [case.callspec.params["name"] for case in cases]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return submit_selected_checks(request, spark, sample)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd):
    return submit_selected_checks(request, spark, odd)


@pytest.fixture(scope="module")
def beyond_limits(request, spark, odd):
    with limits.shrunk(spark):
        return submit_selected_checks(request, spark, odd)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty):
    return submit_selected_checks(request, spark, empty)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_sql_return_no_data_on_empty_tables(spark, empty, name):
    result = QUERIES[name](spark, empty)
    count_cols = [
        column for column in ("row_cnt", "hit_cnt") if column in result.columns
    ]
    assert (
        result.filter(f"{count_cols[0]} > 0") if count_cols else result
    ).collect() == []


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(on_odd_rows, name):
    on_odd_rows[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_with_salted_joins_and_split_blocks(beyond_limits, name):
    beyond_limits[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
