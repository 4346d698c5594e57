"""Predict the subject area of harvested datasets from their text using naive Bayes.

The model is a table of (label, term) weights, so there is no limit on the number of labels or vocabulary size.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.functions.text import or_null, stripped, words
from gleanery.models.features import TEST, TRAIN, assign_split
from gleanery.operators.joins import skew_join
from gleanery.operators.picks import first_per_key
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources import search
from gleanery.storage.scratch import stage

logger = logging.getLogger(__name__)

_FIELDS = (*search.SELECTION_FIELDS, "title", "description", "keywords", "subject_area")

# Interpolation weight of a term's per-subject frequency against its corpus frequency (Jelinek-Mercer smoothing).
_OWN_SHARE = 0.5


def subject_examples(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each DOI's first hit with its first subject area as ``label``, its ``split`` and distinct ``terms``."""
    hits = search.with_doi_and_urls(
        search.explode_hits(search.get_search_responses(pages, _FIELDS)), settings
    )
    label = or_null(stripped(F.substring_index("subject_area", ";", 1))).alias("label")
    text = F.concat_ws(" ", "title", "description", "keywords").alias("text")
    with_doi = hits.filter("doi != ''").select("doi", *search.HIT_ORDER, label, text)
    first_hits = first_per_key(with_doi, ["doi"], search.HIT_ORDER)
    terms = F.array_distinct(words("text")).alias("terms")
    return first_hits.select(
        "doi", assign_split("label", "position").alias("split"), "label", terms
    )


def predict_subject_areas(archive: Archive, examples: DataFrame) -> DataFrame:
    """Add ``predicted`` to every example: the most likely subject area among those in the training set.

    Test accuracy is written to the result table ``subject_areas_quality``.
    """
    examples = stage(examples)
    joined = examples.join(
        _most_likely_subjects(examples, examples.filter(F.col("split") == TRAIN)),
        "doi",
        "left",
    )
    predictions = archive.keep_result(
        "subject_areas", joined.select("doi", "split", "label", "predicted")
    )

    accuracy = F.avg((F.col("predicted") == F.col("label")).cast("int")).alias(
        "accuracy"
    )
    metrics = predictions.filter(F.col("split") == TEST).agg(
        F.count("*").alias("test_rows"), accuracy
    )
    logger.info(
        "subject areas: %s",
        archive.keep_result("subject_areas_quality", metrics).first().asDict(),
    )
    return predictions


def _term_weights(train_df: DataFrame) -> DataFrame:
    """Compute each ``term``'s log-likelihood gain for a ``label``, relative to labels it never occurs with."""
    counts = stage(
        train_df.select("label", F.explode("terms").alias("term"))
        .groupBy("label", "term")
        .count()
    )
    weights = counts
    total = counts.agg(F.sum("count")).first()[0] or 0
    for key in ("label", "term"):
        weights = skew_join(
            weights, counts.groupBy(key).agg(F.sum("count").alias(f"of_{key}")), [key]
        )
    lift = F.col("count") / F.col("of_label") * total / F.col("of_term")
    return weights.select(
        "term", "label", F.log1p(lift * _OWN_SHARE / (1 - _OWN_SHARE)).alias("weight")
    )


def _most_likely_subjects(examples: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return the highest-scoring subject for each example.

    Among subjects that share no term with an example, only the majority class can win, so the rest are skipped.
    """
    priors = stage(train_df.groupBy("label").agg(F.log(F.count("*")).alias("prior")))
    majority_label = priors.agg(
        F.min_by("label", F.struct(-F.col("prior"), "label"))
    ).first()[0]
    # Fixed-point weights make the sum order-independent, which keeps ties and results deterministic.
    weights = stage(
        _term_weights(train_df).withColumn(
            "weight", (F.col("weight") * 1e6).cast("bigint")
        )
    )
    weighted_terms = skew_join(
        examples.select("doi", F.explode("terms").alias("term")), weights, ["term"]
    )
    scores = (
        weighted_terms.select("doi", "label", "weight")
        .union(examples.select("doi", F.lit(majority_label), F.lit(0)))
        .groupBy("doi", "label")
        .agg((F.sum("weight") / 1e6).alias("weight"))
    )
    best = first_per_key(
        skew_join(scores, priors, ["label"]),
        ["doi"],
        [-F.col("weight") - F.col("prior"), "label"],
    )
    return best.select("doi", F.col("label").alias("predicted"))
