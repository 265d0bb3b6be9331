"""Compare each exact-result query with its reference SQL on captured, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tarnflow.settings import MIN_SLICE_ROWS
from tests.expected import EXACT_QUERIES
from tests.support import assert_matches_sql, connect_duckdb, data_dir

SQL = dict(EXACT_QUERIES)

# The edge-case ("odd") tables also exercise the large-data code paths and a session time zone far from UTC.
SETTINGS = {
    "captured": {},
    "odd": {
        MIN_SLICE_ROWS.name: 8,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def folders(odd_dir, empty_dir):
    return {"captured": data_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases concurrently, since a single small query leaves most cores idle."""
    sessions = {tables: spark.newSession() for tables in SETTINGS}
    for tables, settings in SETTINGS.items():
        for name, value in settings.items():
            sessions[tables].conf.set(name, str(value))

    def run_query(query, tables: str):
        return query(sessions[tables], folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query_matches_reference_sql(results, folders, query, tables):
    assert_matches_sql(
        results[query, tables].result(), connect_duckdb(folders[tables]), SQL[query]
    )
