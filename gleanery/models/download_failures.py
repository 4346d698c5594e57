"""Predict whether a download's first attempt will fail, using features known before it starts."""

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.functions.files import extension
from gleanery.functions.links import host
from gleanery.functions.statuses import attempt_failed
from gleanery.functions.text import or_empty
from gleanery.functions.times import time_slot
from gleanery.models.binary import (
    TOLERANCE,
    load_latest_model,
    train_and_score,
    with_score,
)
from gleanery.models.features import assign_split

MODEL_NAME = "download_failures"

_NUM_FEATURES = 2**16


def request_features() -> Column:
    """Build a request's features as strings. Hour of day captures peak load; the absolute hour captures outages."""
    hour = time_slot("started_at", timedelta(hours=1))
    features = {
        "method": ("source", "method"),
        "host": (host(or_empty("file_url")),),
        "type": (extension(F.col("file_name")),),
        "daytime": ("source", F.pmod(hour, F.lit(24))),
        "hour": ("source", hour),
    }
    return F.array(
        *(F.concat_ws("|", F.lit(name), *cols) for name, cols in features.items())
    )


def _build_pipeline(max_iterations: int) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="traits",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            LogisticRegression(
                regParam=0.01, maxIter=max_iterations, tol=TOLERANCE, family="binomial"
            ),
        ]
    )


def train_failure_model(
    archive: Archive, attempts: DataFrame, max_iterations: int = 100
) -> DataFrame:
    """Train and save the model, and score every download that has a first attempt."""
    first_attempts = attempts.filter("attempt = 1").select(
        "download_id",
        attempt_failed().alias("label"),
        request_features().alias("traits"),
    )
    examples = first_attempts.distinct().withColumn(
        "split", assign_split("label", "download_id")
    )
    return train_and_score(
        archive, MODEL_NAME, examples, "download_id", _build_pipeline(max_iterations)
    )


def score_requests(archive: Archive, requests: DataFrame) -> DataFrame:
    """Add a ``score`` to planned requests, which must have source, method, file_name, file_url and started_at."""
    return with_score(
        requests.withColumn("traits", request_features()),
        load_latest_model(archive, MODEL_NAME),
    ).drop("traits")


def score_queue(archive: Archive, queue: DataFrame) -> DataFrame:
    """Add a failure ``score`` to each row from ``build_download_queue``, assuming a GET request sent now."""
    source = F.element_at(F.split("path", "/"), -3)
    requests = queue.withColumns(
        {"source": source, "method": F.lit("GET"), "started_at": F.current_timestamp()}
    )
    return score_requests(archive, requests).select(*queue.columns, "score")
