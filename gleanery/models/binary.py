"""Train, persist and apply binary classifiers."""

import logging
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.concurrency import together
from gleanery.models.features import TEST, TRAIN, has_converged
from gleanery.storage.scratch import stage

logger = logging.getLogger(__name__)

# Training has converged once the relative improvement falls below this value.
TOLERANCE = 1e-3


def train_and_score(
    archive: Archive, name: str, examples: DataFrame, key_col: str, pipeline: Pipeline
) -> DataFrame:
    """Fit the pipeline on the training set and return every example's key, ``split``, ``label`` and ``score``.

    The model is saved under ``models/NAME``. Its test metrics are written to the result table
    ``NAME_quality``, along with whether training ``converged`` before the iteration limit. If the training
    set is empty, no model is fitted and every score is 0.5.
    """
    examples = stage(examples)
    train_df = examples.filter(F.col("split") == TRAIN)
    output_cols = (key_col, "split", "label", "score")
    converged = None
    if not train_df.isEmpty():
        model = pipeline.fit(
            train_df.withColumn("label", F.col("label").cast("double"))
        )
        converged = has_converged(
            name,
            model.stages[-1].summary.totalIterations,
            model.stages[-1].getMaxIter(),
        )
        scored, _ = together(
            archive.spark,
            lambda: archive.keep_result(
                name, with_score(examples, model).select(*output_cols)
            ),
            lambda: _save_model(archive, name, model),
        )
    else:
        scored = archive.keep_result(
            name, examples.withColumn("score", F.lit(0.5)).select(*output_cols)
        )
    metrics = evaluate_scores(scored.filter(F.col("split") == TEST))
    metrics = archive.keep_result(
        f"{name}_quality",
        metrics.withColumn("converged", F.lit(converged).cast("boolean")),
    )
    logger.info("%s on its test rows: %s", name, metrics.first().asDict())
    return scored


def with_score(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the predicted probability of the positive class."""
    probability = F.coalesce(
        F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)
    )
    return model.transform(examples).select(
        *examples.columns, probability.alias("score")
    )


def load_latest_model(archive: Archive, name: str) -> PipelineModel:
    """Load the latest version of the named model, ignoring incomplete saves."""
    model_dir = archive.folder / "models" / name
    versions = [
        version for version in model_dir.names() if model_dir.has(f"{version}/saved")
    ]
    if not versions:
        raise FileNotFoundError(f"no model has been saved in {model_dir.path}")
    return PipelineModel.load((model_dir / versions[-1]).path)


def _save_model(archive: Archive, name: str, model: PipelineModel) -> None:
    version_dir = (
        archive.folder / "models" / name / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
    model.write().session(archive.spark).save(version_dir.path)
    version_dir.publish_text("saved", "")


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row of metrics: row count, ROC AUC, mean score and fraction of positive labels."""
    predictions = scored.select("score", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(predictions)
    return predictions.agg(
        F.count("*").alias("test_rows"),
        F.when(F.min("label") < F.max("label"), auc).alias("auc"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("true_share"),
    )
