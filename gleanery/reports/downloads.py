"""Download reports built from the fetch log and the download folder."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.downloads.outcomes import (
    is_terminal_attempt,
    deciding_attempt_value,
    resolve_download_outcomes,
)
from gleanery.downloads.verdicts import declared_too_large, is_post, with_verdict
from gleanery.functions.links import SIGN_IN_PATTERN, host
from gleanery.functions.statuses import attempt_failed
from gleanery.functions.text import integer
from gleanery.functions.times import slot_start, time_slot
from gleanery.operators.intervals import sessionize_intervals
from gleanery.operators.joins import skew_join
from gleanery.operators.picks import last_per_key
from gleanery.schemas import FETCH_LOG
from gleanery.settings import DEFAULTS, Settings
from gleanery.vocabulary import FAILED_LARGE, FAILED_LOGIN, SUCCEEDED

_HOUR = timedelta(hours=1)


def summarize_login_redirects(attempts: DataFrame) -> DataFrame:
    """Count GET attempts per source and final host, including those redirected or flagged as login pages.

    A flag is ``doubtful`` if the login pattern only matches inside a longer word, such as 'author' or 'oauth'.
    """
    url = F.lower("final_url")
    is_flagged = url.rlike(SIGN_IN_PATTERN)
    flags = {
        "redirected": ~F.col("final_url").eqNullSafe(F.col("file_url")),
        "flagged": is_flagged,
        "doubtful": is_flagged & ~url.rlike(f"(?<![a-z])({SIGN_IN_PATTERN})(?![a-z])"),
    }
    return (
        attempts.filter(~is_post() & F.col("final_url").isNotNull())
        .withColumns({"host": host("final_url"), **flags})
        .select(*FETCH_LOG.key, "source", "host", *flags)
        .distinct()
        .groupBy("source", "host")
        .agg(
            F.count("*").alias("attempts"),
            *(F.count_if(name).alias(name) for name in flags),
        )
    )


def _get_hourly_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.select(
        *FETCH_LOG.key,
        "source",
        time_slot("started_at", _HOUR).alias("hour"),
        (F.col("http_status") == 401).alias("is_refused"),
    ).distinct()


def _find_outage_hours(
    hourly_attempts: DataFrame, min_auth_failures: int, min_failure_rate: float
) -> DataFrame:
    """Return one row per ``source`` and ``hour`` in an outage, with the metrics for the whole outage."""
    hour = F.col("hour")
    outage_hours = (
        hourly_attempts.groupBy("source", "hour")
        .agg(F.count("*").alias("attempts"), F.count_if("is_refused").alias("refused"))
        .filter(
            (F.col("refused") >= min_auth_failures)
            & (F.col("refused") >= F.col("attempts") * min_failure_rate)
        )
    )
    outage_window = Window.partitionBy("source", "stretch")
    metrics = {
        "outage_start": slot_start(F.min(hour).over(outage_window), _HOUR),
        "outage_end": slot_start(F.max(hour).over(outage_window) + 1, _HOUR),
        "attempts": F.sum("attempts").over(outage_window),
        "refused": F.sum("refused").over(outage_window),
    }
    return sessionize_intervals(
        outage_hours, ["source"], hour, hour, max_gap=1
    ).withColumns(metrics)


def find_auth_outages(
    attempts: DataFrame, min_auth_failures: int = 3, min_failure_rate: float = 0.5
) -> DataFrame:
    """Find runs of consecutive hours in which a source's HTTP 401 count and rate both reach their thresholds."""
    hourly = _get_hourly_attempts(attempts)
    return (
        skew_join(
            hourly.filter("is_refused"),
            _find_outage_hours(hourly, min_auth_failures, min_failure_rate),
            ["source", "hour"],
        )
        .groupBy("source", "outage_start", "outage_end", "attempts", "refused")
        .agg(F.count_distinct("download_id").alias("downloads"))
    )


def find_files_affected_by_outages(
    attempts: DataFrame,
    settings: Settings = DEFAULTS,
    min_auth_failures: int = 3,
    min_failure_rate: float = 0.5,
) -> DataFrame:
    """Find never-downloaded files whose latest download ended in a 401 during an outage (see ``find_auth_outages``)."""
    file_key = ("source", "project_folder", "file_name")
    hourly = attempts.withColumn(
        "hour", F.when(F.col("http_status") == 401, time_slot("started_at", _HOUR))
    )
    file_aggs = (F.min_by(name, "attempt").alias(name) for name in file_key[1:])
    downloads = resolve_download_outcomes(
        hourly, settings, *file_aggs, deciding_attempt_value("hour", settings)
    ).drop("attempts")
    latest = last_per_key(
        downloads,
        file_key,
        ["download_id"],
        obtained=F.bool_or(F.col("status") == SUCCEEDED),
    )
    login_failures = latest.filter(
        ~F.col("obtained") & (F.col("status") == FAILED_LOGIN)
    )
    affected = skew_join(
        login_failures,
        _find_outage_hours(
            _get_hourly_attempts(attempts), min_auth_failures, min_failure_rate
        ),
        ["source", "hour"],
    )
    return affected.select(
        *file_key, "download_id", "file_id", "file_url", "referrer_url", "outage_start"
    )


def find_oversized_files(
    attempts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find files whose downloads failed the size limit, with their declared size and wasted bytes."""
    file_key = ("source", "project_folder", "file_name")
    declared_bytes = F.when(
        declared_too_large(settings), integer("content_length")
    ).alias("declared_bytes")
    oversize = F.when(
        F.col("verdict") == FAILED_LARGE,
        F.struct(*file_key, declared_bytes, "bytes_read"),
    ).alias("oversize")
    terminal_attempt = F.when(is_terminal_attempt(settings), F.col("attempt")).alias(
        "deciding"
    )
    return (
        with_verdict(attempts, settings)
        .select("download_id", terminal_attempt, oversize)
        .groupBy("download_id")
        .agg(F.min_by("oversize", "deciding").alias("oversize"))
        .filter("oversize IS NOT NULL")
        .select("download_id", "oversize.*")
        .groupBy(*file_key)
        .agg(
            F.count("*").alias("downloads"),
            F.max("download_id").alias("last_download_id"),
            F.max("declared_bytes").alias("declared_bytes"),
            F.coalesce(F.sum("bytes_read"), F.lit(0)).alias("wasted_bytes"),
        )
    )


def compute_download_quantiles(
    attempts: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate size and duration percentiles of successful attempts per source, with a rank error of 1 / accuracy."""
    measures = ["bytes_read", "elapsed_ms"]
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        attempts.filter(~attempt_failed())
        .select(*FETCH_LOG.key, "source", *measures)
        .distinct()
        .unpivot("source", measures, "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("source", "measure")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            "source",
            "measure",
            "n",
            F.explode("estimates").alias("percentile", "estimate"),
        )
        .select("source", "measure", "percentile", "n", "estimate")
    )


def compute_folder_sizes(landed_files: DataFrame) -> DataFrame:
    """Compute each download folder's file count, total bytes, largest file and last modified time, recursively."""
    path = F.col("path")
    depths = F.sequence(F.lit(1), F.regexp_count(path, F.lit("/")))
    return (
        landed_files.filter(path.contains("/"))
        .withColumn("depth", F.explode(depths))
        .groupBy(F.expr("substring_index(path, '/', depth)").alias("folder"), "depth")
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("total_bytes"),
            F.min(F.struct(-F.col("length"), path))["path"].alias("largest_path"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )
