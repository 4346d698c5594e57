"""Shared helpers for raw responses, which have one row per attempt and are deduplicated to one per request.

Bodies are parsed before deduplication so that only the extracted values are shuffled. The few requests that
succeeded twice are parsed twice, which is far cheaper than shuffling every body.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.statuses import request_succeeded
from gleanery.operators.picks import first_per_key

# States of a parsed response. Feed pages have additional states.
OK = "ok"
FAILED = "failed"
MALFORMED = "malformed"


def repartition_for_parsing(responses_df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, unless the input is streaming or already has enough partitions."""
    parallelism = responses_df.sparkSession.sparkContext.defaultParallelism
    if responses_df.isStreaming or responses_df.rdd.getNumPartitions() >= parallelism:
        return responses_df
    return responses_df.repartition(parallelism)


def successful_body() -> Column:
    """Return the body of a successful attempt, or null for a failed one to avoid parsing error pages."""
    return F.when(request_succeeded(), F.col("body"))


def select_page_responses(parsed_df: DataFrame, id_col: str) -> DataFrame:
    """Return each page's earliest successful attempt, or a row in state 'failed' if no attempt succeeded."""
    return first_per_key(
        parsed_df, [id_col, "page"], [F.col("state") == FAILED, "attempt"]
    )


def get_invalid_responses(
    parsed_df: DataFrame, *keys: str, with_failed: bool = False
) -> DataFrame:
    """Return the rows to quarantine with their keys, rejection ``reason`` and raw ``body``."""
    accepted_states = (OK,) if with_failed else (OK, FAILED)
    rejected_df = parsed_df.filter(~F.col("state").isin(*accepted_states))
    return rejected_df.select(
        *keys, F.col("state").alias("reason"), F.col("rejected_body").alias("body")
    )
