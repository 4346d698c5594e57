"""Check that each work list emits the expected requests for hand-written cases and drains after valid responses.

All responses are synthetic, including the malformed ones.
"""

import json
from itertools import count

from gleanery.queries import QUERIES
from gleanery.schemas import API_RESPONSES, FEED_PAGES, LISTING_PAGES, SEARCH_PAGES
from gleanery.settings import SearchSite, Settings
from tests.support import collect_rows, write_tables

BASE_URL = "https://grove.example"


def simulate_request_rounds(
    spark, folder, query: str, tables: dict, respond
) -> list[list[dict]]:
    """Return each round's requests until none remain, appending ``respond(request)`` to the first table for each."""
    rounds = []
    while len(rounds) < 6:
        data_dir = write_tables(folder / str(len(rounds)), tables)
        if not (
            pending := collect_rows(
                QUERIES[query](
                    spark, data_dir, Settings(search=SearchSite(terms=("fresh",)))
                )
            )
        ):
            return rounds
        next(iter(tables.values())).extend(
            row | {"attempt": 9, "http_status": 200} | respond(row) for row in pending
        )
        rounds.append(pending)
    raise AssertionError(f"still asking for {rounds[-1]}")


def brief(requests: list[dict], columns: str) -> set[tuple]:
    assert len(requests) == len(
        distinct_rows := {
            tuple(row[name] for name in columns.split()) for row in requests
        }
    )
    return distinct_rows


def search_body(*datasets: dict) -> str:
    return json.dumps(
        {
            "_embedded": {
                "stash:datasets": [dataset | {"license": "CC0"} for dataset in datasets]
            }
        }
    )


def make_pagination_rows(
    cases: list[tuple], id_column: str, target_column: str
) -> list[dict]:
    """Build one pagination sequence per ``(target, *outcomes)`` case; each outcome is a page body or HTTP status."""
    return [
        {
            id_column: sequence_id,
            target_column: target,
            "page": page,
            "http_status": 200,
        }
        | {"http_status" if isinstance(outcome, int) else "body": outcome}
        for sequence_id, (target, *outcomes) in enumerate(cases)
        for page, outcome in enumerate(outcomes, 1)
    ]


def test_searches_are_resumed_or_restarted_until_complete(spark, tmp_path):
    nonempty_body = search_body({})
    search_ids = count(100)
    cases = [
        ("missing", nonempty_body),
        ("failed", nonempty_body, 503),
        ("gone", nonempty_body, 410),
        ("cut", nonempty_body, nonempty_body[:-2]),
        ("cut", "<html>"),
    ]
    cases += [("redone", nonempty_body), ("redone", nonempty_body, search_body())]
    first_round, second_round = simulate_request_rounds(
        spark,
        tmp_path,
        "next_search_requests",
        {SEARCH_PAGES: make_pagination_rows(cases, "search_id", "query_string")},
        lambda row: (
            {"search_id": next(search_ids), "body": nonempty_body}
            if row["search_id"] is None
            else {"body": search_body()}
        ),
    )
    assert brief(first_round, "search_id query_string page reason") == {
        (0, "missing", 2, "missing"),
        (1, "failed", 2, "failed"),
        (None, "cut", 1, "restart"),
        (None, "fresh", 1, "never searched"),
    }
    assert brief(second_round, "query_string page") == {("cut", 2), ("fresh", 2)}


def test_file_lists_are_requested_in_fallback_order(spark, tmp_path):
    links = {"stash:files": {"href": "/dead"}, "stash:version": {"href": "/version"}}
    datasets = [{"identifier": doi, "_links": links} for doi in "ab"] + [
        {"identifier": doi} for doi in "cd"
    ]
    statuses = {
        "/dead": 503,
        "c/versions": 404,
        "c/files": 503,
        "d/versions": 404,
        "d/files": 410,
    }
    responses = [
        {
            "response_id": response_id,
            "url": BASE_URL + ("" if path == "/dead" else "/api/v2/datasets/") + path,
        }
        | {"http_status": status}
        for response_id, (path, status) in enumerate(statuses.items())
    ]
    response_ids = count(100)
    rounds = simulate_request_rounds(
        spark,
        tmp_path,
        "next_file_list_requests",
        {
            API_RESPONSES: responses,
            SEARCH_PAGES: [{"http_status": 200, "body": search_body(*datasets)}],
        },
        lambda row: {
            "response_id": next(response_ids),
            "body": json.dumps({"_links": {"stash:files": {"href": "/list"}}}),
        },
    )
    assert [
        brief(requests, "url route reason doi datasets") for requests in rounds
    ] == [
        {
            (f"{BASE_URL}/version", "version_link", "missing", "a", 2),
            (f"{BASE_URL}/api/v2/datasets/c/files", "direct", "failed", "c", 1),
        },
        {(f"{BASE_URL}/list", "version_link", "missing", "a", 2)},
    ]
