"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import near_duplicates
from gleanery.llm.minhash import (
    SimilaritySettings,
    generate_candidate_pairs,
    compute_signatures,
)
from gleanery.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows


def make_numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    "shingle_words, percent, block_rows", [(3, 85, 1024), (5, 80, 2)]
)
def test_near_duplicate_groups_match_brute_force(
    spark, shingle_words, percent, block_rows
):
    rng = Random(shingle_words)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for n_words, n_copies in ((40, 10), (150, 80), (1030, 6), (30_000, 3)):
        original = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + n_words // 35))
            for _ in range(n_copies)
        ]
    transitive_chain = [
        make_numbered_words(shift, shift + 100) for shift in range(0, 200, 5)
    ]
    shared_prefix = generate_text(rng, 100)
    texts += transitive_chain + [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 30))}" for _ in range(300)
    ]
    rng.shuffle(texts)

    input_df = with_extra_columns(
        documents(spark, texts), "set", "digest", "kept"
    ).repartition(3)
    result_df = find_near_duplicates(
        input_df, SimilaritySettings(shingle_words, percent / 100), block_rows
    )
    assert_same_rows(
        collect_rows(result_df),
        brute_force.near_duplicates(dict(enumerate(texts)), shingle_words, percent),
    )


def test_pair_matches_at_similarity_threshold_but_not_below():
    similarity = SimilaritySettings(3, 0.85)
    full_text = make_numbered_words(0, 102).encode()
    assert similarity.links(full_text, make_numbered_words(0, 87).encode())
    assert not similarity.links(full_text, make_numbered_words(0, 86).encode())
    assert not similarity.links(b" ", b" ")


@pytest.mark.parametrize("shingles", [20, 1100, 2300])
def test_pairs_at_threshold_share_lsh_bucket_and_pass_parity_filter(shingles):
    similarity = SimilaritySettings(3, 0.85)
    lengths = (shingles + 2, shingles * 85 // 100 + 2)
    texts = [
        make_numbered_words(0, length, f"p{pair}w").encode()
        for pair in range(200)
        for length in lengths
    ]
    signatures = pa.RecordBatch.from_struct_array(
        compute_signatures(pa.array(texts), similarity)
    )
    left_hashes = (
        signatures["left"].flatten().to_numpy().reshape(200, 2, similarity.halves)
    )
    assert (left_hashes[:, 0] == left_hashes[:, 1]).any(axis=1).all()
    assert (left_hashes[:, 0] == left_hashes[:, 1]).mean() == pytest.approx(
        0.85**4, abs=0.03
    )

    for name, values in {
        "tile": np.arange(400) // 2,
        "run": np.arange(400),
        "component": np.arange(400),
    }.items():
        signatures = signatures.append_column(name, pa.array(values))
    assert np.hstack(
        list(generate_candidate_pairs(signatures, similarity, first_only=False))
    ).shape == (2, 200)


def test_large_near_duplicate_group_needs_few_exact_comparisons(spark, monkeypatch):
    rng = Random(1)
    pair_counts = []
    verify_pairs = near_duplicates._confirmed

    def count_and_verify_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify_pairs)
    original = generate_text(rng, 200)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1500)] + [
        original
    ] * 1500
    result_df = find_near_duplicates(documents(spark, texts), block_rows=100)
    assert result_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(pair_counts) <= 3 * 1500


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_numbered_words(0, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
        (9, ""),
    ]
    input_df = with_extra_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]),
        "kept",
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [
        (row.doc_id, row.kept) for row in deduplicated_df.orderBy("doc_id").collect()
    ] == [(doc_id, "extra") for doc_id in (None, 3, 7, 8, 9)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_duplicate_ids_are_resolved_independently_of_row_order(spark):
    input_df = with_extra_columns(
        documents(
            spark, ["pear", "apple", "cherry", "plum", "fig", None], [1, 1, 2, 2, 3, 3]
        )
    )
    deduplicated_df = drop_near_duplicates(input_df.coalesce(1)).orderBy("doc_id")
    assert deduplicated_df.columns == input_df.columns
    assert [row[:2] for row in deduplicated_df.collect()] == [
        (1, "apple"),
        (2, "cherry"),
        (3, None),
    ]
