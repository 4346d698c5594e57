"""A fastText-style quality classifier (Joulin et al., "Bag of Tricks for Efficient Text Classification").

Words, word bigrams and character n-grams are hashed into one embedding table. A document is represented by the mean
of its embeddings, which feeds a two-class softmax layer. Both layers are trained by stochastic gradient descent.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.averaging import Parameters, TrainFn, train_and_average
from gleanery.llm.frames import join_lookup, take_smallest
from gleanery.llm.ragged import bounds_from_lengths, previous, segment_sums
from gleanery.llm.tasks import chunk_slices, map_chunks, share, to_utf8
from gleanery.llm.words import longer_grams, split_words
from gleanery.storage.scratch import stage

_BUCKET_BITS = 16
_MAX_CHAR_NGRAM = 3
_CHUNK_BYTES = 2**18
_EXAMPLES_PER_REPLICA = 2500

# An odd multiplier that mixes every bit of a hash into its high bits.
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    dimension: int = 8,
    epochs: int = 5,
    learning_rate: float = 2.0,
) -> Parameters:
    """Train a binary classifier on full document texts to predict ``label_col`` of ``labels``, joined on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Labels other than 0 and 1,
    including null, are ignored, and null text is treated as empty. With no examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample = stage(
        take_smallest(matched_labels, F.hash("doc_id"), max_examples, "doc_id", "label")
    )
    examples = join_lookup(
        documents.select("doc_id", to_utf8().alias("text")), sample, ["doc_id"], "inner"
    )
    examples = stage(examples.dropDuplicates(["doc_id", "label"]))

    parameters = {
        "vectors": np.random.default_rng(0)
        .normal(0, 0.1, (2**_BUCKET_BITS, dimension))
        .astype(np.float32),
        "output": np.zeros((dimension, 2), np.float32),
    }
    # Each task returns a full model replica, so scale the task count with the sample size, not the cluster size.
    n_replicas = max(1, ceil(sample.count() / _EXAMPLES_PER_REPLICA))
    for epoch in range(epochs):
        shuffle_key = F.xxhash64(F.lit(epoch), "doc_id")
        partitioned = examples.repartitionById(
            n_replicas, F.pmod(shuffle_key, F.lit(n_replicas)).cast("int")
        )
        shuffled = partitioned.sortWithinPartitions(shuffle_key, "label")
        parameters = train_and_average(
            shuffled, parameters, _make_sgd_pass(learning_rate * (1 - epoch / epochs))
        )
    return parameters


def score_quality(documents: DataFrame, model: Parameters) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1, based only on the full ``text``.

    Null text is scored as empty, and identical texts get identical scores. Empty input gives an empty result.
    Other columns are preserved; an existing ``score`` is overwritten.
    """
    # The output layer is linear, so it can be applied to each embedding before averaging.
    shared_weights = share(
        documents.sparkSession,
        model["vectors"] @ (model["output"][:, 1] - model["output"][:, 0]),
    )

    def quality_score(texts: pa.Array) -> pa.Array:
        feature_groups = _extract_features(texts)
        weight_sums = sum(
            segment_sums(shared_weights.value[buckets], bounds)
            for buckets, bounds in feature_groups
        )
        log_odds = weight_sums / sum(np.diff(bounds) for _, bounds in feature_groups)
        return pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))

    return documents.withColumn(
        "score", map_chunks(quality_score, to_utf8(), "double", _CHUNK_BYTES)
    )


def _extract_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hash buckets and per-text bounds of each feature group. A newline is appended to every text."""
    decoded = [text.decode(errors="replace") + "\n" for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    bounds = bounds_from_lengths([len(text) for text in decoded])
    feature_groups = [(code_points, bounds)]
    for _ in range(_MAX_CHAR_NGRAM - 1):
        feature_groups.append(
            (longer_grams(feature_groups[-1][0], code_points, bounds), bounds)
        )

    words = split_words(texts, lower=False)
    hashes = words.hashes()
    # Hash each bigram as a difference, so that all bigrams of two identical words share one embedding.
    feature_groups += [
        (hashes, words.bounds),
        (hashes - previous(hashes, words.bounds), words.bounds),
    ]
    return [
        (
            (ngrams * _HASH_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)).astype(
                np.int32
            ),
            bounds,
        )
        for ngrams, bounds in feature_groups
    ]


def _make_sgd_pass(learning_rate: float) -> TrainFn:
    """Build a training function that runs one SGD pass with Adagrad step sizes, one document per step."""

    def train(parameters: Parameters, batches: Iterator[pa.RecordBatch]) -> int:
        embeddings = parameters["vectors"]
        output_weights = parameters["output"]
        n_examples = 0
        embedding_sq_grads = np.full(len(embeddings), 1e-3, np.float32)
        output_sq_grads = 1e-8
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"], _CHUNK_BYTES)
        ):
            feature_groups = _extract_features(chunk["text"])
            for row, label in enumerate(chunk["label"].to_numpy()):
                doc_features = np.concatenate(
                    [
                        buckets[bounds[row] : bounds[row + 1]]
                        for buckets, bounds in feature_groups
                    ]
                )
                buckets, counts = np.unique(doc_features, return_counts=True)
                frequencies = (counts / len(doc_features)).astype(np.float32)
                active_embeddings = embeddings.take(buckets, axis=0)
                mean = frequencies @ active_embeddings
                logits = mean @ output_weights
                errors = np.exp(logits - np.logaddexp(*logits))
                errors[label] -= 1
                mean_gradient = output_weights @ errors
                output_gradient = np.outer(mean, errors)
                embedding_sq_grads[buckets] += frequencies**2 * (mean_gradient**2).sum()
                output_sq_grads += (output_gradient**2).sum()
                embeddings[buckets] = active_embeddings - np.outer(
                    frequencies / np.sqrt(embedding_sq_grads[buckets]),
                    learning_rate * mean_gradient,
                )
                output_weights -= (
                    learning_rate * output_gradient / np.sqrt(output_sq_grads)
                )
            n_examples += len(chunk)
        return n_examples

    return train
