"""Test that each query with a reference SQL statement returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from airseries.cli import discover_queries
from airseries.plans import sql
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_queries()
SQL_QUERY_NAMES = sorted(
    {file.stem for file in Path(sql.__file__).parent.glob("*.sql")} & set(QUERIES)
)


@pytest.fixture(scope="module")
def results(spark, odd):
    """Run the queries in a thread pool, since query planning dominates on such small inputs."""

    def run_query(name):
        return QUERIES[name](spark, odd).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in SQL_QUERY_NAMES}


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql_on_edge_cases(results, odd, name):
    expected = run_sql(sql.load_statement(name), odd)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "forecast_ready_series",
        "training_series",
        "poll_outcomes",
        "squared_residual_acf",
    ],
)
def test_query_matches_reference_sql_on_long_series(spark, medium, name):
    assert_same_rows(
        QUERIES[name](spark, medium), run_sql(sql.load_statement(name), medium)
    )
