"""Tests for benchmark contamination detection against a brute-force word n-gram comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import decontamination
from gleanery.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import frame, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("bytes_per_pass", [10**6, 400])
def test_contamination_matches_brute_force(spark, bytes_per_pass):
    rng = Random(13)

    def generate_random_words(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice(" _,\n\x00")
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_random_words(rng.choice([3, 4, 5, 9, 20])))
        for item_id in range(2, 30)
    ]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "one two"),
        (101, None),
        (102, "?!"),
        (103, "😀😀"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_words(rng.randint(1, 60)) for _ in range(400)),
        f"{generate_text(rng, 400_000)} {items[2][1]}",
    ]
    input_df = with_extra_columns(
        documents(spark, texts), "n_hit", "spans", "_found", "_more"
    )
    result_df = find_contamination(
        input_df,
        with_extra_columns(frame(spark, ITEMS_SCHEMA, items)),
        5,
        bytes_per_pass,
    )
    expected = brute_force.compute_contamination(texts, items, 5)
    assert (
        collect_rows(result_df.orderBy("doc_id").select("n_words", "n_hit", "item_ids"))
        == expected
    )
    assert sum(row["n_hit"] > 0 for row in expected) > 100


def test_scan_ignores_hash_collisions_and_cross_document_ngrams(monkeypatch):
    monkeypatch.setattr(
        decontamination, "longer_grams", lambda hashes, *_: np.zeros_like(hashes)
    )
    benchmark = decontamination._Benchmark.of(
        pa.table({"item_id": ["x", "y"], "text": [b"a b c", b"c b a"]}), 3
    )
    result = benchmark.scan(pa.array([b"a c b a", b"b a b", b"c a c"]))
    assert result.field("item_ids").to_pylist() == [["y"], [], []]


def test_removes_contaminated_spans_or_drops_documents(spark):
    benchmark_df = frame(spark, ITEMS_SCHEMA, [(1, "What is two plus two?")])
    texts = ["é😀 WHAT is two; plus two? Four. Is two plus", "what is three", None]
    input_df = with_extra_columns(
        documents(spark, texts, [1, None, None]), "contaminated", "spans"
    )
    cleaned_df = remove_contaminated_spans(input_df, benchmark_df, window=3)
    filtered_df = drop_contaminated(input_df, benchmark_df, window=3)
    assert [row.text for row in cleaned_df.collect()] == ["é😀 ? Four. ", *texts[1:]]
    assert (
        cleaned_df.columns == input_df.columns
        and filtered_df.collect() == input_df.collect()[1:]
    )


def test_empty_inputs_have_no_contamination(spark):
    (row,) = find_contamination(
        documents(spark, ["a b"]), frame(spark, ITEMS_SCHEMA, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
    assert (
        find_contamination(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
