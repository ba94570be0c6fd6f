"""Check that each query with a SQL spec matches the result of running that spec in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logscope.catalog import QUERIES
from logscope.sql_specs import load_specs
from tests.compare import assert_tables_equal, run_sql
from tests.conftest import LARGE_INPUT_CONFIG

SPECS = load_specs()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' queries, run concurrently since small jobs leave cores idle.

    Queries on the edge-case tables (``odd_tables``) use the large-input Spark config.
    """

    def run_query(query_name, tables_dir, spark_conf):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, str(value))
        return QUERIES[query_name](session, tables_dir).toArrow()

    futures = {}
    pool = ThreadPoolExecutor(max_workers=4)
    for item in request.session.items:
        if item.module is request.module:
            query_name, fixture_name = (
                item.callspec.params["name"],
                item.callspec.params["tables"],
            )
            spark_conf = LARGE_INPUT_CONFIG if fixture_name == "odd_tables" else {}
            tables_dir = request.getfixturevalue(fixture_name)
            futures[query_name, fixture_name] = pool.submit(
                run_query, query_name, tables_dir, spark_conf
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SPECS)
@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_query_matches_sql_spec(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), SPECS[name])
    assert expected.num_rows > 0
    assert_tables_equal(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_empty_input_returns_no_rows(results, name, tables):
    assert results[name, tables].result().num_rows == 0
