"""Aggregate download attempts into final statuses and retry wait times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.downloads.verdicts import RETRY, is_post, with_verdict
from gleanery.settings import DEFAULTS, Settings
from gleanery.vocabulary import FAILED_SERVER, STATUSES

# Downloader backoff after a failed attempt, in seconds. Step values are multiplied by the attempt number.
POST_BACKOFF_STEP = 2
RATE_LIMIT_BACKOFF_STEP = 30
RATE_LIMIT_MAX_BACKOFF = 300
RETRY_AFTER_MARGIN = 5
UNAVAILABLE_BACKOFF_STEP = 15


def is_terminal_attempt(settings: Settings = DEFAULTS) -> Column:
    """Check whether a classified attempt is terminal: within the attempt limit and not a RETRY."""
    return F.col("attempt").between(1, settings.downloads.max_attempts) & (
        F.col("verdict") != RETRY
    )


def outcome_aggregates(settings: Settings = DEFAULTS) -> list[Column]:
    """Return the ``status`` and ``deciding_attempt`` aggregates over a download's classified attempts.

    Duplicates and row order don't affect the result. The status is aggregated as its position in
    ``STATUSES``, because a string in the aggregation buffer would force a sort-based aggregation of the log.
    """
    statuses = F.lit(list(STATUSES))
    terminal_attempt = F.when(is_terminal_attempt(settings), F.col("attempt"))
    status_position = F.min_by(
        F.array_position(statuses, F.col("verdict")).cast("int"), terminal_attempt
    )
    status = F.coalesce(F.get(statuses, status_position - 1), F.lit(FAILED_SERVER))
    return [status.alias("status"), F.min(terminal_attempt).alias("deciding_attempt")]


def deciding_attempt_value(column: str, settings: Settings = DEFAULTS) -> Column:
    """Return an aggregate that selects ``column`` from the first terminal attempt, or null if there is none."""
    return F.min_by(
        column, F.when(is_terminal_attempt(settings), F.col("attempt"))
    ).alias(column)


def resolve_download_outcomes(
    attempts: DataFrame, settings: Settings = DEFAULTS, *extra_aggs: Column
) -> DataFrame:
    """Return one row per download with its first attempt's request fields, final status and attempt count.

    ``extra_aggs`` are additional aggregates over the download's classified attempts.
    """
    attempt_count = F.size(F.collect_set("attempt")).cast("bigint").alias("attempts")
    request_aggs = (
        F.min_by(name, "attempt").alias(name)
        for name in ("file_id", "source", "file_url", "referrer_url")
    )
    return (
        with_verdict(attempts, settings)
        .groupBy("download_id")
        .agg(*request_aggs, *outcome_aggregates(settings), attempt_count, *extra_aggs)
    )


def retry_delay_seconds() -> Column:
    """Return the backoff in seconds after an attempt classified as RETRY."""
    attempt = F.col("attempt").cast("bigint")
    status = F.col("http_status")
    retry_after = F.regexp_extract("retry_after", r"\A *([0-9]{1,9}) *\z", 1).try_cast(
        "bigint"
    )
    return (
        F.when(is_post(), attempt * POST_BACKOFF_STEP)
        .when(F.col("net_error"), 0)
        .when((status == 429) & (retry_after > 0), retry_after + RETRY_AFTER_MARGIN)
        .when(
            status == 429,
            F.least(attempt * RATE_LIMIT_BACKOFF_STEP, F.lit(RATE_LIMIT_MAX_BACKOFF)),
        )
        .when(status == 503, attempt * UNAVAILABLE_BACKOFF_STEP)
        .otherwise(0)
    )


def summarize_wait_times(
    attempts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each download's retries before its first terminal attempt, and sum its backoff and pause seconds."""
    attempt = F.col("attempt")
    max_attempts = settings.downloads.max_attempts
    waits = F.array(
        *(
            F.max(F.when(attempt == number, F.col("wait")))
            for number in range(1, max_attempts + 1)
        )
    )
    attempts_before_terminal = F.coalesce(
        F.min(F.when(is_terminal_attempt(settings), attempt)) - 1, F.lit(max_attempts)
    )
    retry_seconds = F.aggregate(
        "waits", F.lit(0).cast("bigint"), lambda total, wait: total + wait
    )
    return (
        with_verdict(attempts, settings)
        .withColumn("wait", F.when(F.col("verdict") == RETRY, retry_delay_seconds()))
        .groupBy("download_id")
        .agg(
            F.array_compact(F.slice(waits, 1, attempts_before_terminal)).alias("waits")
        )
        .select(
            "download_id",
            F.size("waits").cast("bigint").alias("retries"),
            retry_seconds.alias("retry_seconds"),
        )
        .withColumn(
            "total_seconds", F.col("retry_seconds") + settings.downloads.pause_seconds
        )
    )
