"""Table-driven tests for the row-level rules. All inputs, including the malformed ones, are synthetic."""

from datetime import UTC, date, datetime
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from gleanery.downloads.outcomes import retry_delay_seconds
from gleanery.downloads.verdicts import RETRY, with_verdict
from gleanery.functions import content, documents, files, licenses, links, text, times
from gleanery.schemas import FETCH_LOG
from gleanery.settings import DEFAULTS, Repository, Settings
from gleanery.vocabulary import FAILED_LARGE, FAILED_LOGIN, FAILED_SERVER, SUCCEEDED
from tests.support import frame, collect_rows, create_table_df

LIMIT = 524288000


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases: dict, data_type: str = "string"):
        input_df = frame(spark, f"value {data_type}", [(value,) for value in cases])
        actual = [
            row["result"]
            for row in collect_rows(
                input_df.select(column_fn(F.col("value")).alias("result"))
            )
        ]
        assert dict(zip(cases, actual)) == cases

    return assert_outputs


def test_stripped_trims_all_unicode_whitespace_and_nothing_else(check):
    zero_width_space = "\N{ZERO WIDTH SPACE}"
    check(
        text.stripped,
        {
            "\t\xa0 a b\x85\n": "a b",
            text.WHITESPACE: "",
            zero_width_space: zero_width_space,
        },
    )
    check(
        text.is_blank,
        {None: True, "": True, "\N{IDEOGRAPHIC SPACE}": True, " x": False},
    )


def test_splitting_preserves_order_and_duplicates(check):
    check(text.pieces, {"b; a;;\xa0; b;c ": ["b", "a", "b", "c"], "": [], None: []})


def test_tokenization_extracts_alphanumeric_sequences(check):
    check(text.words, {"Naïve R&D_2019, ½": ["naïve", "r", "d", "2019"], None: []})


def test_integer_parsing_returns_null_for_invalid_input(check):
    check(
        text.integer,
        {
            " 12 ": 12,
            "-3": -3,
            "1.0": None,
            "1e3": None,
            "5, 5": None,
            "7\n": None,
            "9" * 30: None,
        },
    )


def test_extension_is_suffix_after_last_dot_in_full_name(check):
    check(
        files.extension,
        {
            "a.b.TXT": "txt",
            "noext": "",
            "foo.": "",
            "a.b/c": "b/c",
            ".hidden": "hidden",
        },
    )
    check(
        files.file_class,
        {
            "qdpx": "analysis",
            "mx24bac": "analysis",
            "csv": "primary",
            "zip": "additional",
        },
    )


def test_file_name_sanitization(check):
    cases = {
        "a b/(ä)😀.txt": "a b_(_)_.txt",
        "s" * 120 + ".tar.gz": "s" * 95 + ".gz",
        "n" * 120: "n" * 100,
        "a." + "e" * 120: "a." + "e" * 120,
        "": "file",
    }
    check(files.safe_file_name, cases)
    check(files.safe_file_name, {name: name for name in cases.values()})


def test_landing_folder_omits_empty_path_segment(check):
    check(
        lambda folder: files.landing_folder(F.lit("Grove"), folder),
        {"10/x": "files/Grove/10_x", "": "files/Grove"},
    )


def test_license_normalization(check):
    cases = {
        "Public Domain 1.0": "CC0",
        "cc-by 4.0": "CC BY 4.0",
        "cc-by-nc 4.0": "CC BY 4.0",
        "CC BY-NC-ND": "CC BY-NC-ND",
        "Edition 2.1, cc by-sa 4.0": "CC BY-SA 2.1",
        f"cc by {'1' * 300_000} 10.25": "CC BY 10.25",
        "odbl 1.0": "ODbL",
        "ODC-BY": "ODC-By",
        "pddl": "PDDL",
        " Ask Us ": " Ask Us ",
        "": "",
    }
    check(licenses.normalized_license, cases)
    check(licenses.normalized_license, {name: name for name in cases.values()})


def test_open_licenses_match_by_substring(check):
    tokens = {"submitted": "mit", "GPL or CC0": "cc0"} | dict.fromkeys(
        ["cc  by", "/publicdomain/zero/", "", None]
    )
    check(licenses.open_token, tokens)
    check(
        licenses.is_open_license,
        {value: token is not None for value, token in tokens.items()},
    )


def test_open_license_tokens_are_configurable(check):
    check(
        lambda value: licenses.is_open_license(value, ["EUPL (1.2)"]),
        {"eupl (1.2)": True, "eupl 102": False},
    )
    check(lambda value: licenses.is_open_license(value, []), {"CC0": False})


def test_html_markers_are_detected_only_in_first_500_bytes(check):
    cases = {b"\xff" * 495 + b"<HTML": True, b"<!DocType": True}
    cases |= {b"\xff" * 496 + b"<html": False, b"": False, None: False}
    check(content.has_html_marks, cases, "binary")


def test_percent_encoding_follows_path_segment_rules(check):
    check(
        links.percent_encoded,
        {
            value: quote(value, safe="")
            for value in ("doi:10.5/a b", "*~+%7E_.-", "ä😀")
        },
    )


def test_host_extraction(check):
    check(
        links.host,
        {
            "HTTPS://Id.Example:1/x": "id.example",
            "a://b?c://d": "b",
            "relative/login": "",
        },
    )


def test_json_parsing_requires_single_valid_value(check):
    cases = {
        ' {"a": 1}\n': True,
        "[]": True,
        '{"a": {"b": 1}': False,
        '{"a": 1}}': False,
        "{}{}": False,
        "": False,
    }
    cases |= {
        "{},{}": False,
        "{'a': 1}": False,
        '{"other": NaN}': False,
        '{"other": [1,]}': False,
        None: False,
    }
    cases |= {"{}],[": False, "],[{}": False}
    check(
        lambda body: documents.parse_json_document(body, "a: string").isNotNull(), cases
    )


def test_json_schema_mismatch_nulls_only_the_mismatched_value(check):
    cases = {
        '{"a": [{"b": "x"}, 7, [], null, {"b": "y"}]}': ["x", None, None, None, "y"],
        '{"a": ""}': None,
    }
    check(
        lambda body: documents.parse_json_document(body, "a: array<struct<b: string>>")[
            "root"
        ]["a"]["b"],
        cases,
    )


def test_xml_parsing_requires_single_well_formed_root(check):
    well_formed = [
        "<a/>",
        "<p:a xmlns:p='u'><b/></p:a >\n<!-- end -->",
        "<?xml version='1.0'?><!DOCTYPE a><a></a>",
    ]
    malformed = [None, "", "text", "<a><b></b>", "<a>&nbsp;</a>"]
    malformed += ["<a></a>tail", "<a></a><b></b>", "<a/><b/>", "<a></a><a></a>"]
    cases = dict.fromkeys(well_formed, True) | dict.fromkeys(malformed, False)
    check(
        lambda body: documents.parse_xml_document(body, "b string").isNotNull(), cases
    )


def test_utc_day_ignores_session_time_zone(check):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 0, tzinfo=UTC),
    ]
    check(
        times.utc_day,
        dict(zip(timestamps, [date(2025, 3, 3), date(1969, 12, 31)])),
        "timestamp",
    )


def test_download_rules_assign_expected_verdicts(spark):
    cases = [
        ({"file_url": ""}, (1, FAILED_SERVER), (1, FAILED_SERVER)),
        ({"net_error": True}, (2, RETRY), (2, RETRY)),
        (
            {"final_url": "https://s.example/AUTHOR.csv"},
            (3, FAILED_LOGIN),
            (10, SUCCEEDED),
        ),
        ({"http_status": 403}, (4, FAILED_LOGIN), (3, FAILED_LOGIN)),
        ({"http_status": 404}, (5, FAILED_SERVER), (4, FAILED_SERVER)),
        ({"http_status": None}, (6, RETRY), (5, RETRY)),
        ({"content_type": "TEXT/html"}, (7, FAILED_LOGIN), (6, FAILED_LOGIN)),
        (
            {"content_type": "text/html", "file_name": "a.htm"},
            (13, SUCCEEDED),
            (6, FAILED_LOGIN),
        ),
        ({"source": "KSD", "probe_head": b"<html"}, (8, FAILED_LOGIN), (10, SUCCEEDED)),
        ({"content_length": "9" * 40}, (9, FAILED_LARGE), (7, FAILED_LARGE)),
        (
            {"head": b"<html", "bytes_read": LIMIT + 1},
            (10, FAILED_LOGIN),
            (8, FAILED_LARGE),
        ),
        (
            {"file_name": "a.xml", "head": b" <a/>"},
            (10, FAILED_LOGIN),
            (9, FAILED_LOGIN),
        ),
        ({"bytes_read": LIMIT + 1}, (11, FAILED_LARGE), (8, FAILED_LARGE)),
        ({"file_name": "a.zip"}, (12, FAILED_LOGIN), (9, FAILED_LOGIN)),
        (
            {"file_name": "a.ZIP", "content_length": str(LIMIT), "bytes_read": LIMIT},
            (13, SUCCEEDED),
            (10, SUCCEEDED),
        ),
    ]
    valid_attempt = {
        "source": "Grove",
        "file_name": "a.csv",
        "file_url": "u",
        "http_status": 200,
    }
    attempts = [
        valid_attempt | case | {"method": method}
        for case, _, _ in cases
        for method in ("GET", "POST")
    ]
    actual = (
        with_verdict(create_table_df(spark, FETCH_LOG, attempts))
        .select("rule", "verdict")
        .collect()
    )
    assert actual == [verdict for _, *verdicts in cases for verdict in verdicts]


def test_retry_delay_seconds(spark):
    cases = [
        ({"http_status": 429, "retry_after": " 10"}, 15),
        ({"http_status": 429, "retry_after": "0", "attempt": 2}, 60),
        (
            {
                "http_status": 429,
                "retry_after": "Wed, 05 Mar 2025 12:39:30 GMT",
                "attempt": 11,
            },
            300,
        ),
        ({"http_status": 503, "attempt": 3}, 45),
        ({"http_status": 503, "net_error": True}, 0),
        ({"http_status": 500}, 0),
        ({"http_status": 429, "method": "POST", "attempt": 3}, 6),
    ]
    delays = (
        create_table_df(spark, FETCH_LOG, [case for case, _ in cases])
        .select(retry_delay_seconds())
        .collect()
    )
    assert delays == [(seconds,) for _, seconds in cases]


def test_settings_override_only_specified_keys():
    settings = Settings.from_json(
        """{"search": {"max_pages": 2, "repository": {"id": 5}, "open_license_tokens": ["eupl"]},
            "further_repositories": [{"source": "Attic", "id": 7, "url": "u"}]}"""
    )
    assert (settings.search.max_pages, settings.search.open_license_tokens) == (
        2,
        ("eupl",),
    )
    assert settings.search.repository == Repository("Grove", 5, "https://grove.example")
    assert settings.repositories[-1] == Repository("Attic", 7, "u")
    assert settings.feed == DEFAULTS.feed
    with pytest.raises(ValueError, match="max_page"):
        Settings.from_json('{"search": {"max_page": 2}}')
