"""Queries that train a model on the input tables and apply it to them."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.catalog.archive import create_scratch_archive
from gleanery.models import topics
from gleanery.models.analysis_projects import train_analysis_model
from gleanery.models.authors import resolve_persons
from gleanery.models.download_failures import train_failure_model
from gleanery.models.keyword_suggestions import suggest_keywords
from gleanery.models.subject_areas import predict_subject_areas, subject_examples
from gleanery.schemas import FETCH_LOG, FILES, KEYWORDS, PERSONS, PROJECTS, SEARCH_PAGES
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.tables import read_table, read_tables


def analysis_project_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each project's probability of containing analysis files, to rank projects with unknown contents."""
    projects, files, keywords = read_tables(spark, data_dir, PROJECTS, FILES, KEYWORDS)
    return train_analysis_model(
        create_scratch_archive(spark), projects, files, keywords, settings
    )


def download_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each download's probability of failing on the first attempt, to improve scheduling."""
    return train_failure_model(
        create_scratch_archive(spark), read_table(spark, data_dir, FETCH_LOG)
    )


def subject_area_fill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the subject area of each harvested DOI from its text."""
    examples = subject_examples(read_table(spark, data_dir, SEARCH_PAGES), settings)
    return predict_subject_areas(create_scratch_archive(spark), examples)


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional keywords for each project based on keyword co-occurrence."""
    return suggest_keywords(
        create_scratch_archive(spark), read_table(spark, data_dir, KEYWORDS)
    )


def project_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's topic and that topic's top terms, for browsing the archive."""
    return topics.project_topics(*read_tables(spark, data_dir, PROJECTS, KEYWORDS))


def author_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name variant to a person using co-authors and keywords."""
    return resolve_persons(*read_tables(spark, data_dir, PERSONS, KEYWORDS))
