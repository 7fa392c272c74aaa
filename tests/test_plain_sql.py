"""Check that every query with a reference SQL statement matches its DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kitchenscope.queries.catalog import discover_queries, get_duckdb_queries
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_dicts,
    run_sql,
    spark_settings,
)


@pytest.fixture(scope="module", params=["given", "odd"])
def finished(request, spark, small_data, odd_data):
    """Run the selected queries concurrently for speed; return the data directory and futures."""
    data_dir, conf = (
        (small_data, {}) if request.param == "given" else (odd_data, LARGE_SCALE_CONF)
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    names = [case["name"] for case in cases if case["finished"] == request.param]
    queries = discover_queries()

    def run_query(name):
        return collect_dicts(queries[name](spark, data_dir))

    with spark_settings(spark, conf), ThreadPoolExecutor(6) as pool:
        return data_dir, {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", sorted(get_duckdb_queries()))
def test_query_matches_reference_sql(finished, name):
    data_dir, futures = finished
    actual = futures[name].result()
    expected = run_sql(name, data_dir)
    assert expected, "an empty result would prove nothing"
    assert_same_rows(actual, expected)
    assert list(actual[0]) == list(expected[0])
