"""Predict which projects contain analysis files using only their title, description and keywords."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.models.binary import (
    TOLERANCE,
    load_latest_model,
    train_and_score,
    with_score,
)
from gleanery.models.features import project_terms, assign_split
from gleanery.reports.projects import with_file_class
from gleanery.settings import DEFAULTS, Settings

MODEL_NAME = "analysis_projects"

_NUM_FEATURES = 2**16


def project_features(projects: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return each project with its distinct ``terms``, hashed into a fixed range to bound the array size."""
    terms_by_project = project_terms(projects, keywords).groupBy("project_id")
    hashed_terms = terms_by_project.agg(
        F.collect_set(F.pmod(F.hash("term"), F.lit(16 * _NUM_FEATURES))).alias("terms")
    )
    features = projects.select(F.col("id").alias("project_id")).join(
        hashed_terms, "project_id", "left"
    )
    return features.withColumn("terms", F.coalesce("terms", F.array()))


def _build_pipeline(max_iterations: int) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            LogisticRegression(
                regParam=0.003,
                standardization=False,
                maxIter=max_iterations,
                tol=TOLERANCE,
                family="binomial",
            ),
        ]
    )


def train_analysis_model(
    archive: Archive,
    projects: DataFrame,
    files: DataFrame,
    keywords: DataFrame,
    settings: Settings = DEFAULTS,
    max_iterations: int = 100,
) -> DataFrame:
    """Train and save the model, and score every project. Projects without files have no label."""
    has_analysis_files = F.bool_or(F.col("file_class") == "analysis").alias("label")
    labels = (
        with_file_class(files, settings).groupBy("project_id").agg(has_analysis_files)
    )
    examples = project_features(projects, keywords).join(labels, "project_id", "left")
    examples = examples.withColumn("split", assign_split("label", "project_id"))
    return train_and_score(
        archive, MODEL_NAME, examples, "project_id", _build_pipeline(max_iterations)
    )


def score_projects(
    archive: Archive, projects: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Score projects with the archive's latest saved model."""
    return with_score(
        project_features(projects, keywords), load_latest_model(archive, MODEL_NAME)
    ).select("project_id", "score")
