"""Shared model helpers: project term extraction, the train/test split and convergence checks."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.integrity import join_projects
from gleanery.functions.text import words
from gleanery.reports.keywords import normalize_keywords

logger = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_HOLDOUT_MODULUS = 5


def is_held_out(id_col: str) -> Column:
    """Return whether the row is in the 20% holdout set, which is used for testing and never for training."""
    return F.col(id_col) % _HOLDOUT_MODULUS == 0


def assign_split(label_col: str, id_col: str) -> Column:
    """Assign each row to the 'unlabelled', 'test' or 'train' split."""
    return (
        F.when(F.col(label_col).isNull(), UNLABELLED)
        .when(is_held_out(id_col), TEST)
        .otherwise(TRAIN)
    )


def has_converged(model_name: str, iterations: int, max_iterations: int) -> bool:
    """Return whether training stopped before the iteration limit, and log a warning if it did not."""
    if iterations >= max_iterations:
        logger.warning(
            "%s stopped at its limit of %d iterations", model_name, max_iterations
        )
    return iterations < max_iterations


def project_terms(projects: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return (``project_id``, ``term``) rows: distinct title and description words, plus untokenized keywords."""
    tokens = F.array_distinct(words(F.concat_ws(" ", "title", "description")))
    text_terms = projects.select(
        F.col("id").alias("project_id"), F.explode(tokens).alias("term")
    )
    keyword_terms = join_projects(
        normalize_keywords(keywords), projects, how="left_semi"
    )
    return text_terms.union(keyword_terms.select("project_id", "keyword"))
