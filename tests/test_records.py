"""Check that pruning text columns leaves canonical records otherwise unchanged."""

import json

import pytest

from gleanery.catalog.rows import CHILD_TEXTS, DISCOVERY_ORDER
from gleanery.schemas import FEED_PAGES, LISTING_PAGES, SEARCH_PAGES
from gleanery.sources.records import RECORD_COLUMNS, build_canonical_records
from gleanery.sources.tables import TableFolder
from tests.support import assert_same_rows, collect_rows, write_tables
from tests.test_harvest import FakeSource


def make_search_page(search_id, page, *datasets):
    body = json.dumps(
        {
            "_embedded": {
                "stash:datasets": [{"license": "CC0"} | dataset for dataset in datasets]
            }
        }
    )
    return {"search_id": search_id, "page": page, "http_status": 200, "body": body}


def make_feed_page(feed_id, *contents):
    header = "<header><identifier>oai:KSD3892</identifier></header>"
    records = "".join(
        f"<record>{header}<metadata><dc>{content}</dc></metadata></record>"
        for content in contents
    )
    return {
        "feed_id": feed_id,
        "http_status": 200,
        "body": f"<OAI-PMH><ListRecords>{records}</ListRecords></OAI-PMH>",
    }


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Write synthetic tables with null keys, null text, duplicates and malformed content in the pruned fields."""
    null_key = {"identifier": None, "keywords": "a; b", "authors": None, "title": None}
    mistyped = {
        "identifier": 1.50,
        "title": {"deep": [1]},
        "abstract": [None],
        "fieldOfScience": {"a": 1},
        "authors": "Ann",
    }
    linked = {"_links": {"self": {"href": "/one"}}, "keywords": ["c", None]}
    first_page = make_search_page(1, 1, null_key, null_key, mistyped, linked)
    malformed_page = make_search_page(3, 1, {"title": "?"})
    searches = [
        first_page,
        first_page,
        make_search_page(1, 2, linked, mistyped),
        make_search_page(None, 1, null_key),
        make_search_page(2, None, mistyped),
    ]
    searches += [
        malformed_page | {"body": malformed_page["body"].replace("?", r"\q")},
        make_search_page(4, 1) | {"body": None},
    ]

    xml_fragments = [
        "<title>a <i>b</i> c</title>",
        "<title>a<title>b</title>c</title>",
        "<title><title>b</title></title>",
        "<description><subject>inner</subject><br/></description>",
        "<description><![CDATA[</description>]]><!-- c --></description> <date/>",
        '<title lang="fi"/>text<language> </language>',
    ]
    studies_page = make_feed_page(1, "", "text", "<title>only</title>", "<subject/>")
    feeds = [
        studies_page,
        studies_page,
        make_feed_page(None, "<creator>Bo</creator>"),
        make_feed_page(2) | {"body": None},
    ]
    for feed_id, fragment in enumerate(
        [*xml_fragments, "<title>&nothing;</title>", "<title><i></title>"], 3
    ):
        feeds.append(
            make_feed_page(
                feed_id,
                f"{fragment}<creator>Bo</creator>",
                fragment,
                "<subject>d</subject>",
            )
        )
    tables = {SEARCH_PAGES: searches, FEED_PAGES: feeds, LISTING_PAGES: []}
    return TableFolder(spark, write_tables(tmp_path_factory.mktemp("odd"), tables))


@pytest.fixture(scope="module")
def whole(spark, landed):
    return collect_rows(build_canonical_records(spark, landed))


@pytest.mark.parametrize("texts", [CHILD_TEXTS, ("subject_area", "doi")])
def test_pruning_text_columns_preserves_records(spark, landed, whole, texts):
    assert {row["source"] for row in whole} == {"Grove", "KSD"}
    expected = [
        {column: row[column] for column in ("source", *DISCOVERY_ORDER, *texts)}
        for row in whole
    ]
    assert_same_rows(
        collect_rows(build_canonical_records(spark, landed, texts=texts)), expected
    )
    assert build_canonical_records(spark, landed).columns == [
        *RECORD_COLUMNS,
        "source_rank",
    ]


def test_custom_source_does_not_need_to_implement_column_pruning(spark):
    records = build_canonical_records(
        spark, {}, [FakeSource(spark)], texts=["keywords"]
    )
    assert (
        collect_rows(records.drop(*DISCOVERY_ORDER))
        == [{"source": "Attic", "keywords": "a; b"}] * 2
    )
