"""Tests for helpers shared by the LLM operators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gleanery.llm.averaging import train_and_average
from gleanery.llm.frames import take_smallest
from gleanery.llm.tasks import rebatch_by_key
from gleanery.llm.words import split_words
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS


def test_split_words_respects_document_boundaries():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words = split_words(pa.array(["skipped", *texts], pa.binary())[1:])
    tokens_per_doc = [
        words.vocabulary.take(codes).cast(pa.string())
        for codes in np.split(words.codes, words.bounds[1:-1])
    ]
    assert [tokens.to_pylist() for tokens in tokens_per_doc] == [
        brute_force.tokenize_words(text) for text in texts
    ]


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2], [3, 3, 4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 3, 3],
        [4],
    ]


def test_take_smallest_is_exact_with_quantile_prefilter(spark):
    df = spark.range(100_000, numPartitions=5).selectExpr("id * 7919 % 100000 AS id")
    assert [
        row.id for row in take_smallest(df, F.expr("id div 3"), 50, "id").collect()
    ] == list(range(50))


def test_model_averaging_weights_replicas_by_example_count(spark):
    def fit_mean(parameters, batches) -> int:
        ids = [value for batch in batches for value in batch["id"].to_pylist()]
        parameters["mean"] += sum(ids) / max(len(ids), 1)
        return len(ids)

    initial_parameters = {
        "kept": np.arange(3000, dtype=np.float32).reshape(-1, 3),
        "mean": np.zeros(1, np.float32),
    }
    averaged = train_and_average(
        spark.range(100, numPartitions=4).filter("id <= 60"),
        initial_parameters,
        fit_mean,
    )
    assert averaged["mean"] == pytest.approx([30]) and averaged[
        "kept"
    ] == pytest.approx(initial_parameters["kept"])
