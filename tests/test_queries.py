"""Compare every exact query with its reference SQL or brute-force implementation."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from gleanery.queries import QUERIES
from tests.expected import EXACT_QUERIES, compute_expected_rows
from tests.support import assert_same_rows, collect_rows


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize("name", EXACT_QUERIES)
        metafunc.parametrize("tables", metafunc.config.getoption("tables").split(","))


@pytest.fixture(scope="module")
def results(request, spark, tables_dir):
    """Yield futures for the selected queries, run concurrently as one query on small tables leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> list[dict]:
        return collect_rows(QUERIES[name](spark, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], tables_dir(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_query_returns_the_expected_rows(results, tables_dir, name, tables):
    actual = results[name, tables].result()
    if name == "new_project_rows":
        assert all(
            re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row.pop("download_date"))
            for row in actual
        )
    assert_same_rows(actual, compute_expected_rows(name, tables_dir(tables)))
    assert actual or tables in (
        "empty",
        "sf0.001",
    ), "the tables give this query nothing to show"


def test_only_approximate_and_model_queries_lack_an_exact_comparison():
    for name in QUERIES.keys() - EXACT_QUERIES:
        assert name.startswith("approx_") or QUERIES[name].__module__.endswith(
            ".models"
        )
