"""Tests for secret scanning against a Python regex baseline. All credentials are fake."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import frames
from gleanery.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
)
from gleanery.llm.trigrams import (
    MATCH_ALL,
    Query,
    search_index,
    trigram_index,
    trigram_query,
)
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_extra_columns
from tests.support import final_plan

HEX = "0123456789abcdef01234567"
ACCESS_KEY = "AKIA" + "TEST" * 4


def matches_term(text: str, term: Query | str) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        matches_term(text, subterm) for subterm in term.terms
    )


def collect_secret_spans(df) -> list[list[tuple]]:
    return [
        [(span.kind, span.start, span.end) for span in row.secrets]
        for row in df.orderBy("doc_id").collect()
    ]


def test_secret_spans_match_brute_force(spark):
    rng = Random(2)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀é",
    ]
    parts += [
        "abc",
        "abcdef",
        HEX,
        HEX[1:],
        HEX.upper(),
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        "AKIA",
        "token=",
        "İ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)),
    ]
    texts += [
        "token=token = abcdefg",
        *("é" * 500 + "x" * shift + ACCESS_KEY for shift in range(18, 28)),
    ]
    texts += ["ü" * 300_000 + f" passwd:{HEX}", f"é {HEX}" * 20_000, f"é {HEX}" * 128]
    result_df = find_secrets(
        documents(spark, texts, [7 * i - 500 for i in range(len(texts))]), BASE_RULES
    )
    assert collect_secret_spans(result_df) == [
        brute_force.find_baseline_secrets(text) for text in texts
    ]


def test_detects_known_credential_formats_beyond_base_rules(spark):
    fake_secrets = {
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "0" * 12,
        "stripe": "sk_live_" + "x" * 24,
        "google": "AIza" + "x" * 35,
        "jwt": ".".join(["eyJ" + "x" * 9] * 3),
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nxxxx\n-----END TEST PRIVATE KEY-----",
    }
    result_df = find_secrets(
        documents(spark, [f"é {secret} é" for secret in fake_secrets.values()])
    )
    assert collect_secret_spans(result_df) == [
        [(kind, 2, 2 + len(secret))] for kind, secret in fake_secrets.items()
    ]


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in RULES[:7]),
        "ab(cd|e)f?gh",
        "(abc)+d*ef[gh]i",
        "a{3,}b|x.z",
        "ab[^c]def",
    ],
)
@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_term(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))), trigram_query(pattern)
    )


@pytest.mark.parametrize(
    "pattern",
    [
        "[0-9a-f]{24,}",
        "ab",
        "abc|d",
        "(abc)?",
        "(abc)*x",
        r"\p{L}abc",
        "[a[b]]cd",
        "éée",
    ],
)
def test_pattern_without_required_trigram_falls_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_trigram_index_prunes_candidates_and_is_reusable(spark):
    input_df = documents(
        spark, ["Token", "tok oke", "nothing", "aki kia", ACCESS_KEY, "ken oke tok"]
    )
    index_df = trigram_index(input_df)
    (block,) = search_index(
        index_df, [trigram_query(rule.pattern) for rule in BASE_RULES[:2]]
    ).collect()
    assert tuple(block) == (0, 0b100001, 0b011000)
    assert collect_secret_spans(find_secrets(input_df, index=index_df))[3:5] == [
        [],
        [("access", 0, 20)],
    ]
    assert (
        collect_secret_spans(
            find_secrets(input_df, index=index_df.filter("trigram != 'kia'"))
        )[4]
        == []
    )


def test_overlapping_secrets_are_redacted_once_and_ties_follow_rule_order(spark):
    texts = [f'é token = "{HEX}" 😀 {ACCESS_KEY}﻿!', HEX, None, "clean"]
    redacted = (
        redact_secrets(documents(spark, texts), marker="#").orderBy("doc_id").collect()
    )
    assert [row.text for row in redacted] == ['é #" 😀 #﻿!', "#", None, "clean"]
    rules = [Rule("long", "abcd"), Rule("brief", "ab")]
    assert collect_secret_spans(find_secrets(documents(spark, ["abcd"]), rules)) == [
        [("long", 0, 4), ("brief", 0, 2)]
    ]


@pytest.mark.parametrize("broadcast_cells", [0, 100])
def test_handles_edge_case_ids_and_column_name_collisions_without_python_udfs(
    spread_out, monkeypatch, broadcast_cells
):
    monkeypatch.setattr(frames, "BROADCAST_CELLS", broadcast_cells)
    docs_df = documents(
        spread_out,
        [ACCESS_KEY, "clean", ACCESS_KEY, ACCESS_KEY],
        [None, 1, 2**63 - 1, 2**63 - 1],
    )
    input_df = with_extra_columns(
        docs_df, "secrets", "block", "_block", "_candidates_0", "_key_hash"
    )
    result_df = find_secrets(input_df)
    assert result_df.columns == input_df.columns
    assert list(map(len, collect_secret_spans(result_df))) == [1, 0, 1, 1]
    assert not re.search("EvalPython|MapIn", final_plan(result_df))
    assert find_secrets(documents(spread_out, [])).collect() == []
