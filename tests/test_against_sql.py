"""Check that every query with an exact result matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from friperie.duckdb_sql import load_sql, statement_files
from friperie.reports import available_queries
from tests.support import assert_same_rows, run_sql

QUERIES = available_queries()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently; running them serially would leave most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, folder): pool.submit(
                run_query, name, request.getfixturevalue(folder)
            )
            for name, folder in ((case["name"], case["folder"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & statement_files().keys()))
@pytest.mark.parametrize("folder", ["data_dir", "rough_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, folder):
    expected = run_sql(request.getfixturevalue(folder), load_sql(name))
    assert_same_rows(results[name, folder].result(), expected)
