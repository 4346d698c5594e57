"""Score texts with a log-bilinear language model trained on the full corpus.

The network predicts *units* (word classes). Each of the most frequent words has its own unit. Other words are bucketed
into units by *shape*, a hash of their first and last byte, and split the unit's probability by count. Every word in
the corpus therefore has its own probability, while the network size is independent of the corpus.

Word counts are stored in a Spark table. A bounded number of frequent words is broadcast and the rest are joined,
so hot keys are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm import log_bilinear
from gleanery.llm.averaging import Parameters, train_and_average
from gleanery.llm.frames import take_smallest
from gleanery.llm.ragged import (
    bounds_from_lengths,
    flat_bytes,
    list_array,
    previous,
    struct_array,
    segment_sums,
)
from gleanery.llm.tasks import (
    chunk_slices,
    map_chunks,
    prefer_small_batches,
    share,
    to_utf8,
)
from gleanery.llm.words import split_words
from gleanery.operators.joins import skew_join
from gleanery.storage.scratch import stage

# Pseudocount for additive smoothing.
SMOOTHING = 0.1

_END_UNIT = 0
_SHAPE_UNITS = 509
_PARTIAL_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_units double, rare array<binary>"


@dataclass(frozen=True)
class Lexicon:
    """Frequent ``words`` in descending frequency order, with their ``counts`` and the end-of-text token count.

    Unit ids are assigned to the end-of-text token, then the shape buckets, then the top ``word_units`` words.
    """

    words: pa.Array
    counts: np.ndarray
    end_count: int
    word_units: int

    def read(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Tokenize texts and return unit trigrams, corpus counts (-1 for rare words), text bounds and the rare words."""
        words = split_words(texts)
        ranks = words.places_in(self.words)
        data, bounds = flat_bytes(words.vocabulary)
        shapes = (
            data[bounds[:-1]].astype(np.int32) * 256 + data[bounds[1:] - 1]
        ) % _SHAPE_UNITS
        word_units = 1 + np.where(
            (ranks >= 0) & (ranks < self.word_units), _SHAPE_UNITS + ranks, shapes
        )
        word_counts = np.append(self.counts, -1)[ranks][words.codes]

        units = np.insert(word_units[words.codes], words.bounds[1:], _END_UNIT)
        bounds = words.bounds + np.arange(len(texts) + 1)
        prev_units = previous(units, bounds, _END_UNIT)
        trigrams = np.column_stack(
            [units, prev_units, previous(prev_units, bounds, _END_UNIT)]
        )
        counts = np.insert(word_counts, words.bounds[1:], self.end_count)
        return (
            trigrams,
            counts,
            bounds,
            words.vocabulary.take(words.codes[word_counts < 0]),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds each ``word`` and its ``count``; ``unit_masses`` sums smoothed counts per unit."""

    counts: DataFrame
    lexicon: Lexicon
    n_tokens: int
    n_distinct: int
    unit_masses: np.ndarray
    parameters: Parameters


def train_language_model(
    documents: DataFrame,
    dimension: int = 16,
    word_units: int = 1538,
    frequent_words: int = 2**17,
    steps: int = 4,
) -> LanguageModel:
    """Count all tokens in the corpus and train the network for one epoch.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Documents are split into
    ``steps`` shards, and per-task models are averaged after each. ``frequent_words`` sets how many counts are broadcast and
    does not affect results. Null texts are treated as empty, duplicate rows all count, and empty input gives a uniform model.
    """
    prefer_small_batches(documents.sparkSession)
    texts = documents.select(to_utf8().alias("text"))
    counts = stage(
        texts.mapInArrow(_word_counts, "word binary, count bigint")
        .groupBy("word")
        .agg(_total("count"))
    )
    words = counts.filter(F.length("word") > 0)
    top_words = take_smallest(
        words, -F.col("count"), max(frequent_words, word_units), "word"
    ).toArrow()
    end_count = counts.filter(F.length("word") == 0).agg(_total("count")).first()[0]
    word_units = min(word_units, len(top_words))
    lexicon = Lexicon(
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        end_count,
        word_units,
    )

    unit_counts, words_per_unit = _unit_totals(words, lexicon)
    # Reserve mass for one unseen word per shape bucket, and for the end-of-text token even if the corpus is empty.
    masses = unit_counts + SMOOTHING * (
        words_per_unit + (np.arange(len(words_per_unit)) <= _SHAPE_UNITS)
    )
    unigram_probs = masses / masses.sum()
    broadcast_lexicon = share(documents.sparkSession, lexicon)

    def train_partition(
        parameters: Parameters, batches: Iterator[pa.RecordBatch]
    ) -> int:
        trainer = log_bilinear.Trainer(parameters, unigram_probs)
        n_tokens = 0
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                trigrams, *_ = broadcast_lexicon.value.read(batch["text"][chunk])
                trainer.learn(trigrams)
                n_tokens += len(trigrams)
        return n_tokens

    parameters = log_bilinear.initial_parameters(unigram_probs, dimension)
    for step in range(steps):
        parameters = train_and_average(
            texts.filter(F.crc32("text") % steps == step), parameters, train_partition
        )
    n_distinct = int(words_per_unit.sum()) + (end_count > 0)
    return LanguageModel(
        counts, lexicon, int(unit_counts.sum()), n_distinct, masses, parameters
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``n_known`` counts the tokens seen in training. ``score`` is the model's log10 probability of the full text, including
    the end-of-text token. ``base_score`` is the same quantity under a smoothed unigram baseline.

    A null or empty text has only the end-of-text token. Each row is scored separately, even with a null or duplicate id.
    Empty input gives an empty result, and other columns are ignored.
    """
    network = model.parameters, log_bilinear.log_normalisers(model.parameters)
    broadcast_model = share(
        documents.sparkSession, (model.lexicon, network, np.log(model.unit_masses))
    )

    def compute_partial_scores(texts: pa.Array) -> pa.Array:
        lexicon, network, log_masses = broadcast_model.value
        trigrams, counts, bounds, rare_words = lexicon.read(texts)
        n_known, n_rare = (
            segment_sums(mask, bounds).astype(np.int64)
            for mask in (counts > 0, counts < 0)
        )
        log_units = (
            log_bilinear.log_probabilities(*network, trigrams)
            - log_masses[trigrams[:, 0]]
        )
        return struct_array(
            n_tokens=np.diff(bounds),
            n_known=n_known,
            log_counts=segment_sums(
                np.log10(np.where(counts < 0, 1, counts + SMOOTHING)), bounds
            ),
            log_units=segment_sums(log_units, bounds) / np.log(10),
            rare=list_array(rare_words.cast(pa.binary()), bounds_from_lengths(n_rare)),
        )

    scored_df = documents.select(
        "doc_id",
        map_chunks(compute_partial_scores, to_utf8(), _PARTIAL_SCORE_SCHEMA).alias(
            "partial"
        ),
    )
    partial_df = stage(
        scored_df.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "partial.*"
        )
    )
    rare_df = skew_join(
        partial_df.select("row", F.explode("rare").alias("word")),
        model.counts,
        ["word"],
        "left",
    )
    rare_df = rare_df.withColumn(
        "rare_logs", F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    )
    rare_df = rare_df.groupBy("row").agg(
        F.count("count").alias("rare_known"), _total("rare_logs")
    )

    log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0))
    score = log_counts + F.col("log_units")
    total_mass = model.n_tokens + SMOOTHING * (model.n_distinct + 1)
    return partial_df.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * F.log10(F.lit(total_mass))).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts for each batch, using the empty word as the key for end-of-text tokens."""
    for batch in filter(len, batches):
        partial_counts = [pa.table({"word": [b""], "count": [len(batch)]})]
        for chunk in chunk_slices(batch["text"]):
            words = split_words(batch["text"][chunk])
            partial_counts.append(
                pa.table(
                    {
                        "word": words.vocabulary.cast(pa.binary()),
                        "count": np.bincount(words.codes),
                    }
                )
            )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def _unit_totals(words: DataFrame, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus token count and distinct word count for each unit."""
    top_words_df = words.sparkSession.createDataFrame(
        pa.table({"word": lexicon.words[: lexicon.word_units]})
    )
    first_last_bytes = F.concat(F.substring("word", 1, 1), F.substring("word", -1, 1))
    shape = F.conv(F.hex(first_last_bytes), 16, 10).cast("int") % _SHAPE_UNITS
    token_counts = np.concatenate(
        [[lexicon.end_count], [0] * _SHAPE_UNITS, lexicon.counts[: lexicon.word_units]]
    )
    distinct_counts = (np.arange(len(token_counts)) > _SHAPE_UNITS).astype(np.int64)
    shape_totals = (
        words.join(F.broadcast(top_words_df), "word", "left_anti")
        .groupBy(shape)
        .agg(F.sum("count"), F.count("*"))
    )
    for shape_id, n_tokens, n_words in shape_totals.collect():
        token_counts[1 + shape_id], distinct_counts[1 + shape_id] = n_tokens, n_words
    return token_counts, distinct_counts
