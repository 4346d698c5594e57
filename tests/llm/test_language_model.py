"""Tests for the log-bilinear language model: exact token counts, normalised probabilities and training."""

from random import Random

import numpy as np
import pytest

from gleanery.llm import log_bilinear
from gleanery.llm.language_model import SMOOTHING, score_texts, train_language_model
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows


def generate_random_parameters(n_units: int, dimension: int) -> dict:
    initial_parameters = log_bilinear.initial_parameters(np.ones(n_units), dimension)
    return {
        name: np.random.default_rng(len(name)).normal(size=values.shape)
        for name, values in initial_parameters.items()
    }


def test_probabilities_sum_to_one_in_every_context():
    parameters = generate_random_parameters(9, 4)
    trigrams = np.indices((9, 9, 9)).reshape(3, -1).T
    log_probs = log_bilinear.log_probabilities(
        parameters, log_bilinear.log_normalisers(parameters), trigrams
    )
    assert np.exp(log_probs).reshape(9, 81).sum(axis=0) == pytest.approx(1, abs=1e-5)


def test_contrastive_gradients_match_finite_differences():
    parameters = generate_random_parameters(5, 3)
    noise = np.array([1, 1, 4])
    log_expected = np.linspace(-1, 1, 5)
    trigrams = np.random.default_rng(0).integers(5, size=(12, 3))

    def compute_loss(params: dict) -> float:
        predicted = (
            params["context"][trigrams[:, 1:]].reshape(12, 6) @ params["position"]
        )
        logits = predicted @ params["target"].T + params["bias"] - log_expected
        return (
            np.logaddexp(0, -logits[np.arange(12), trigrams[:, 0]]).sum()
            + np.logaddexp(0, logits[:, noise]).sum()
        )

    for name, gradient in log_bilinear.contrastive_gradients(
        parameters, trigrams, noise, log_expected
    ).items():
        step = 1e-7 * np.random.default_rng(1).normal(size=gradient.shape)
        loss_delta = compute_loss(
            parameters | {name: parameters[name] + step}
        ) - compute_loss(parameters)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


@pytest.mark.parametrize("frequent_words", [5, 10_000])
def test_word_counts_are_exact_regardless_of_broadcast_vocabulary_size(
    spark, frequent_words
):
    rng = Random(5)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        *(generate_text(rng, 30) for _ in range(40)),
    ]
    texts = [*train_texts, "never seen words", generate_text(rng, 400_000)]
    model = train_language_model(
        documents(spark, train_texts),
        word_units=5,
        frequent_words=frequent_words,
        steps=1,
    )
    assert model.unit_masses.sum() == pytest.approx(
        model.n_tokens + SMOOTHING * (model.n_distinct + 509)
    )

    doc_ids = [None, None, 1, 1, *range(2, len(texts) - 2)]
    actual = collect_rows(
        score_texts(
            with_extra_columns(documents(spark, texts, doc_ids), "score", "word"), model
        )
    )
    assert all(
        -np.inf < row.pop("score") < 0 and row.pop("perplexity") > 1 for row in actual
    )
    assert_same_rows(
        actual,
        [
            {"doc_id": doc_id} | row
            for doc_id, row in zip(
                doc_ids, brute_force.compute_unigram_scores(train_texts, texts)
            )
        ],
    )


def test_learns_word_order_from_two_word_context(spark):
    rng = Random(6)

    def generate_sentence() -> str:
        return " ".join(f"open{i} and close{i}" for i in rng.choices(range(12), k=40))

    model = train_language_model(
        documents(spark, [generate_sentence() for _ in range(6000)]).repartition(2)
    )
    valid_text = generate_sentence()
    texts = [
        valid_text,
        valid_text.replace("close1 ", "close2 "),
        " ".join(rng.sample(valid_text.split(), 120)),
    ]
    scores = score_texts(documents(spark, texts), model).orderBy("doc_id").collect()
    assert scores[0].score > scores[1].score > scores[2].score
    assert scores[0].score > 0.6 * scores[0].base_score


def test_training_and_scoring_handle_empty_inputs(spark):
    model = train_language_model(documents(spark, []), steps=1)
    (row,) = score_texts(documents(spark, ["two words"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and -np.inf < row.score < 0
    assert score_texts(documents(spark, []), model).collect() == []
