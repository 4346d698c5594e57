"""Time a harvest spends on throttling and retry backoff for metadata requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.statuses import request_is_gone, request_succeeded
from gleanery.functions.times import utc_day
from gleanery.operators.joins import union_all
from gleanery.schemas import API_RESPONSES, RESPONSE_TABLES, SEARCH_PAGES
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.tables import TableProvider

# Linear backoff: the delay after a retryable failure is this step times the attempt number.
BACKOFF_STEP_SECONDS = 2


def summarize_request_waits(
    landed: TableProvider, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize attempts, failures, and pause and backoff seconds per response table and UTC day."""
    attempts = union_all(
        landed[table]
        .dropDuplicates(list(table.key))
        .select(
            F.lit(table.name).alias("table_name"),
            "fetched_at",
            "attempt",
            "http_status",
        )
        for table in RESPONSE_TABLES
    )
    is_gone = request_is_gone()
    is_retryable = ~request_succeeded() & ~is_gone
    is_search_site = F.col("table_name").isin(SEARCH_PAGES.name, API_RESPONSES.name)
    pause = F.when(is_search_site, settings.search.request_pause_seconds).otherwise(
        settings.feed.request_pause_seconds
    )
    backoff = F.when(
        is_retryable, F.col("attempt").cast("bigint") * BACKOFF_STEP_SECONDS
    ).otherwise(0)
    return attempts.groupBy("table_name", utc_day("fetched_at").alias("day")).agg(
        F.count("*").alias("tries"),
        F.count_if(is_gone).alias("gone"),
        F.count_if(is_retryable).alias("retryable"),
        (F.count("*") * pause.cast("double")).alias("pause_seconds"),
        F.sum(backoff).alias("backoff_seconds"),
    )
