"""Check queries on typical, edge-case and empty data against reference SQL, or smoke-test them."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from patchfirst.cross_checks import has_sql
from patchfirst.registry import discover_queries
from tests.support import assert_matches_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def checks(request, spark, data_root, odd_extract, empty_extract):
    """Run the selected checks concurrently, since a single check leaves most cores idle."""
    data_dirs = {
        "ordinary": str(data_root / "sf0.01"),
        "odd": odd_extract,
        "empty": empty_extract,
    }

    def run_check(name: str, extract: str) -> None:
        result = QUERIES[name](spark, data_dirs[extract]).toArrow()
        if has_sql(name):
            assert_matches_sql(result, name, data_dirs[extract])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["extract"]): pool.submit(run_check, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
@pytest.mark.parametrize("extract", ["empty", "odd"])
def test_query_runs_without_error(checks, name, extract):
    checks[name, extract].result()
