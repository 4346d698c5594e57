"""Tests for the subword quality classifier on held-out texts. The low-quality examples are synthetic."""

from random import Random
from statistics import mean

import pytest

from gleanery.llm.quality import score_quality, train_quality_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import frame

LABELS_SCHEMA = "doc_id bigint, quality int"


def example(rng: Random, n_words: int) -> tuple[str, int]:
    text = generate_text(rng, n_words)
    repetitive_text = " ".join(
        word for word in text.split()[: n_words // 3] for _ in range(3)
    )
    low_quality_texts = [text.upper(), text.replace(" ", " | "), repetitive_text]
    return (text, 1) if rng.random() < 0.7 else (rng.choice(low_quality_texts), 0)


def score_texts(spark, texts, model) -> list[float]:
    scored_df = score_quality(
        with_extra_columns(documents(spark, texts), "score"), model
    )
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(10)
    texts, labels = zip(
        *(example(rng, rng.randint(20, 90)) for _ in range(4000)), (None, 0), ("", 0)
    )
    edge_case_labels = [(0, labels[0]), (1, None), (2, 7), (None, 1), (10**6, 1)]
    train_df = with_extra_columns(documents(spark, texts), "label", "quality")
    return train_quality_model(
        train_df,
        frame(spark, LABELS_SCHEMA, [*enumerate(labels), *edge_case_labels]),
        max_examples=3000,
    )


def test_classifies_held_out_texts_accurately(spark, model):
    rng = Random(11)
    texts, labels = zip(
        *(example(rng, n_words) for n_words in [50] * 300 + [60_000] * 4)
    )
    assert (
        mean(
            (score >= 0.7) == label
            for score, label in zip(score_texts(spark, texts, model), labels)
        )
        >= 0.98
    )


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, model):
    rng = Random(12)
    text_with_low_quality_suffix = (
        f"{generate_text(rng, 3000)} {generate_text(rng, 40_000).upper()}"
    )
    first_score, *edge_case_scores = score_texts(
        spark,
        [text_with_low_quality_suffix, *EDGE_CASE_TEXTS, *reversed(EDGE_CASE_TEXTS)],
        model,
    )
    assert first_score < 0.5 and all(0 <= score <= 1 for score in edge_case_scores)
    assert (
        edge_case_scores == edge_case_scores[::-1]
        and edge_case_scores[0] == edge_case_scores[1]
    )


def test_empty_training_set_scores_every_text_one_half(spark):
    model = train_quality_model(
        documents(spark, []), frame(spark, LABELS_SCHEMA, []), epochs=1
    )
    assert score_texts(spark, ["text", None], model) == [0.5, 0.5]
    assert score_texts(spark, [], model) == []
