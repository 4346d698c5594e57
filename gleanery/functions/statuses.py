"""Predicates and aggregates for HTTP and download statuses. Download statuses must match exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.vocabulary import (
    FAILED_LARGE,
    FAILED_LOGIN,
    FAILED_SERVER,
    TERMINAL_STATUSES,
    STATUSES,
    SUCCEEDED,
)

# Maps each report column name to the status it counts.
STATUS_COUNTERS = {
    "succeeded": SUCCEEDED,
    "failed_server": FAILED_SERVER,
    "failed_login": FAILED_LOGIN,
    "failed_large": FAILED_LARGE,
}


def request_succeeded() -> Column:
    """Check whether the request got a response with an ``http_status`` below 400. Never null."""
    status = F.col("http_status")
    return status.isNotNull() & (status < 400)


def request_is_gone() -> Column:
    """Check whether the request returned 404 or 410, which are not retried. Never null."""
    return F.coalesce(F.col("http_status").isin(404, 410), F.lit(False))


def attempt_failed() -> Column:
    """Check whether the download attempt failed with a network or HTTP error. Never null."""
    return F.col("net_error") | ~request_succeeded()


def is_pending(status: Column) -> Column:
    """Check whether a file with this status still needs downloading. True for unknown statuses; null for null."""
    return ~status.isin(*TERMINAL_STATUSES)


def validate_status(status: Column) -> Column:
    """Return the status, or 'INVALID' if it is null or not in ``STATUSES``."""
    return F.when(status.isin(*STATUSES), status).otherwise("INVALID")


def status_counts(status: Column) -> list[Column]:
    """Return one count aggregate per status, named as in ``STATUS_COUNTERS``."""
    return [
        F.count_if(status == value).alias(name)
        for name, value in STATUS_COUNTERS.items()
    ]
