"""Compare tree-reduced BPE with tiktoken, which encodes each regex match without splitting it."""

import os
import unicodedata
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import bpe
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import frame


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def tokenizers(request):
    path = Path(os.environ["TOKENIZER_DIR"]) / request.param
    return bpe.Vocabulary.load(path), brute_force.load_tiktoken_encoding(path)


def assert_same_encoding(tokenizers, texts: list[str], leaf_bytes: int) -> None:
    vocabulary, reference = tokenizers
    token_ids = bpe.encode_texts(pa.array(texts, pa.binary()), vocabulary, leaf_bytes)
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert bpe.decode_ids(token_ids, vocabulary.tokens).to_pylist() == [
        text.encode() for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text("aeinrst'l 0\n.=é漢😀", max_size=60), min_size=1, max_size=4
    ),
    leaf=st.integers(1, 20),
)
def test_encoding_is_independent_of_split_points(tokenizers, texts, leaf):
    assert_same_encoding(tokenizers, texts, leaf)


@pytest.mark.parametrize("leaf_bytes", [1, 7, 128])
def test_windows_expand_to_encode_long_runs_correctly(tokenizers, leaf_bytes):
    runs = [
        unit * length
        for unit in ("a", "-", "=", " ", "\n", "0", "ab", "漢")
        for length in (63, 130, 1001)
    ]
    assert_same_encoding(
        tokenizers, [*runs, generate_text(Random(3), 3000).replace(" ", "")], leaf_bytes
    )


def test_very_long_pretoken_matches_reference(tokenizers):
    assert_same_encoding(tokenizers, ["a" * 50_001, "x" + "-" * 30_000], 128)


def test_all_tokens_and_assigned_code_points_match_reference(tokenizers):
    tokens = [
        token.decode(errors="ignore")
        for token in tokenizers[0].tokens.drop_null().to_pylist()
    ]
    assigned = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    assert_same_encoding(
        tokenizers, [*tokens, "".join(f" {character}'s" for character in assigned)], 128
    )


def test_code_points_unassigned_in_python_match_reference(tokenizers):
    unassigned = [
        chr(code) for code in range(0x40000) if unicodedata.category(chr(code)) == "Cn"
    ]
    assert_same_encoding(
        tokenizers,
        ["plain's", "".join(f" {character}'s" for character in unassigned)],
        128,
    )


def test_edge_case_rows_round_trip_to_original_bytes(spark, tokenizers):
    vocabulary, reference = tokenizers
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(Random(4), 400_000, "éo"),
        "after",
    ]
    input_df = with_extra_columns(
        documents(spark, texts), "token_ids", "decoded"
    ).coalesce(2)
    result = (
        bpe.decode(bpe.encode(input_df, vocabulary), vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    assert result.column_names == input_df.columns
    assert result["token_ids"].to_pylist() == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_unknown_ids_decode_to_null(spark, tokenizers):
    input_df = frame(
        spark,
        "token_ids array<int>",
        [([0],), (None,), ([0, None],), ([-1],), ([10**6],), ([],)],
    )
    decoded = bpe.decode(input_df.coalesce(1), tokenizers[0]).toArrow()["decoded"]
    assert decoded.to_pylist() == [b"!", None, None, None, None, b""]
