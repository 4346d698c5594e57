"""Fuzz tests: corrupt bodies never fail a job and are flagged malformed exactly when Python's strict parsers fail.

All response bodies are synthetic.
"""

import json
from random import Random
from xml.parsers.expat import ExpatError, ParserCreate

import pytest

from gleanery.schemas import API_RESPONSES, FEED_PAGES, SEARCH_PAGES
from gleanery.sources import feed, file_lists, search
from tests.support import collect_rows, create_table_df, read_table_rows

FUZZ_FRAGMENTS = [
    *'{}[]",:\\<>/&;= \n',
    "null",
    "1e9",
    "]]>",
    "<![CDATA[",
    "<!--",
    "<x>",
    "</x>",
    "<x/>",
    "&#0;",
    "\\u12",
]


def is_json(body: str) -> bool:
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def is_xml(body: str) -> bool:
    try:
        ParserCreate().Parse(body, True)
    except ExpatError:
        return False
    return True


def damaged(body: str, rng: Random) -> str:
    """Randomly mutate a body. The XML declaration is removed first because parsers differ on what it may contain."""
    body = body.removeprefix('<?xml version="1.0"?>')
    start = rng.choice(
        [
            rng.randrange(len(body)),
            rng.randrange(len(body)),
            len(body) - rng.randrange(3),
        ]
    )
    end = start + rng.choice([0, 0, 1, 5, 40, len(body)])
    return (
        body[:start]
        + rng.choice(["", body, body[start:], *rng.sample(FUZZ_FRAGMENTS, 5)])
        + body[end:]
    )


@pytest.mark.parametrize(
    "table, parse, is_sound",
    [
        (
            SEARCH_PAGES,
            lambda pages_df: search.parse_search_pages(pages_df, search.RECORD_FIELDS),
            is_json,
        ),
        (API_RESPONSES, file_lists.parse_api_responses, is_json),
        (
            FEED_PAGES,
            lambda pages_df: feed.parse_feed_pages(pages_df, list(feed.RECORD_FIELDS)),
            is_xml,
        ),
    ],
    ids=["search", "api", "feed"],
)
def test_malformed_detection_matches_strict_parser(
    spark, tables_dir, table, parse, is_sound
):
    rng, key = Random(9), table.key[0]
    valid_bodies = [
        row["body"]
        for row in read_table_rows(tables_dir("awkward"), table)
        if is_sound(row["body"] or "")
    ]
    bodies = [damaged(rng.choice(valid_bodies), rng) for _ in range(4000)]
    responses = [
        {key: i, "http_status": 200, "body": body} for i, body in enumerate(bodies)
    ]
    parsed = collect_rows(parse(create_table_df(spark, table, responses)))
    assert len(parsed) == len(bodies)
    assert [
        bodies[row[key]]
        for row in parsed
        if (row["state"] != "malformed") != is_sound(bodies[row[key]])
    ] == []


def test_search_parsing_handles_duplicate_keys_with_default_session_config(spark):
    default_session = spark.newSession()
    assert default_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    duplicate_key_body = '{"_embedded": {"stash:datasets": [{"license": {"uri": "first", "uri": "last"}}]}}'
    pages = [
        {"http_status": 200, "body": body}
        for body in (duplicate_key_body, duplicate_key_body + "],[")
    ]
    parsed_df = search.parse_search_pages(
        create_table_df(default_session, SEARCH_PAGES, pages), ["license"]
    )
    assert sorted(parsed_df.select("state", "hits.license").collect()) == [
        ("malformed", []),
        ("ok", ["last"]),
    ]


def test_feed_parsing_preserves_inline_markup_as_text(spark):
    record = "<record><header/><metadata><dc><title>Foo <i>bar</i> baz</title></dc></metadata></record>"
    page = {
        "http_status": 200,
        "body": f"<OAI-PMH><ListRecords>{record}</ListRecords></OAI-PMH>",
    }
    parsed_df = feed.parse_feed_pages(
        create_table_df(spark, FEED_PAGES, [page]), ["title"]
    )
    assert parsed_df.first().entries[0].title == "Foo <i>bar</i> baz"
