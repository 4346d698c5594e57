"""Resolve catalogue file statuses from the download folder and download outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.downloads.disk import (
    LANDED,
    VALID_VERDICTS,
    file_path,
    validate_saved_files,
    resolve_file_paths,
    with_disk_state,
)
from gleanery.downloads.outcomes import (
    deciding_attempt_value,
    resolve_download_outcomes,
)
from gleanery.functions.statuses import is_pending
from gleanery.functions.text import or_empty
from gleanery.operators.joins import skew_join
from gleanery.operators.picks import first_per_key, last_per_key
from gleanery.schemas import FILE_ADDRESSES, FILES, PROJECTS
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.tables import TableProvider
from gleanery.storage.scratch import stage
from gleanery.vocabulary import FAILED_LARGE, FAILED_LOGIN, FAILED_SERVER, SUCCEEDED

_ADDRESS_COLUMNS = ("file_url", "referrer_url")


def with_download_status(
    files: DataFrame,
    attempts: DataFrame,
    landed_files: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Set the ``status`` of newly harvested files, which the download log identifies only by URL and referrer.

    A file without a URL is marked as requiring login, and one already on disk as succeeded. Otherwise the
    status comes from its latest download. Also adds the supporting columns: ``path``, ``state`` and ``length``
    of the copy on disk, and ``bytes_read`` from that download.
    """
    downloads = resolve_download_outcomes(
        attempts, settings, deciding_attempt_value("bytes_read", settings)
    )
    latest_downloads = _latest_by_address(
        downloads, F.col("status").alias("outcome"), "bytes_read"
    )
    status = (
        F.when(F.col("file_url") == "", FAILED_LOGIN)
        .when(F.col("state") == LANDED, SUCCEEDED)
        .otherwise(F.coalesce("outcome", F.lit(FAILED_SERVER)))
    )
    files_with_state = with_disk_state(
        files.withColumn("path", file_path(settings)), landed_files
    )
    return skew_join(
        files_with_state, latest_downloads, _ADDRESS_COLUMNS, "left"
    ).withColumn("status", status)


def build_download_queue(
    catalog: TableProvider,
    attempts: DataFrame,
    landed_files: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one download per path for unresolved catalogue files that have a URL and no usable copy on disk.

    A file is resolved by its status or its latest download (matched by ID or address), except for server failures.
    Study archives start out as FAILED_LOGIN, so that status is not terminal for files with a referrer.
    The lowest ``file_id`` for each path determines what to fetch; ``files`` counts the files sharing the download.
    """
    status = F.col("status")
    referrer = or_empty("referrer_url")
    addresses = (
        catalog[FILE_ADDRESSES]
        .filter("file_url != ''")
        .withColumn("referrer_url", referrer)
    )
    files_with_url = resolve_file_paths(
        catalog[FILES], catalog[PROJECTS], settings
    ).join(addresses, "file_id")
    unresolved = files_with_url.filter(
        is_pending(status) | ((status == FAILED_LOGIN) & (referrer != ""))
    )

    downloads = stage(resolve_download_outcomes(attempts, settings).drop("attempts"))
    outcome = F.struct("download_id", "status")
    by_id = (
        downloads.filter("file_id IS NOT NULL")
        .groupBy("file_id")
        .agg(F.max(outcome).alias("by_id"))
    )
    by_address = _latest_by_address(downloads, outcome.alias("by_address"))
    with_outcomes = skew_join(
        unresolved.join(by_id, "file_id", "left"), by_address, _ADDRESS_COLUMNS, "left"
    )
    latest_status = F.coalesce(
        F.greatest("by_id", "by_address")["status"], F.lit(FAILED_SERVER)
    )
    to_download = with_disk_state(
        with_outcomes.filter(latest_status == FAILED_SERVER), landed_files
    ).filter(F.col("state") != LANDED)
    candidates = to_download.select(
        "path", "file_id", "project_id", "file_name", *_ADDRESS_COLUMNS, "state"
    )
    return first_per_key(candidates, ["path"], ["file_id"], files=F.count("*"))


def _latest_by_address(downloads: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest download per URL and referrer. Files with a referrer share URLs, so both keys must match."""
    referrers = F.explode(
        F.array_distinct(F.array(F.lit(""), or_empty("referrer_url")))
    ).alias("referrer_url")
    downloads_with_url = downloads.filter("file_url != ''").select(
        "file_url", referrers, "download_id", *columns
    )
    return last_per_key(downloads_with_url, _ADDRESS_COLUMNS, ["download_id"])


def reconcile_refused_files(
    files: DataFrame,
    projects: DataFrame,
    landed_files: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the on-disk copies of files refused for login or size, marking valid ones as succeeded.

    The size limit applies only to the downloader, so a manually downloaded copy may exceed it.
    """
    refused = resolve_file_paths(
        files.filter(F.col("status").isin(FAILED_LOGIN, FAILED_LARGE)),
        projects,
        settings,
    )
    new_status = F.when(F.col("verdict").isin(*VALID_VERDICTS), SUCCEEDED).otherwise(
        F.col("status")
    )
    status_columns = F.col("status").alias("old_status"), new_status.alias("new_status")
    refused_on_disk = skew_join(
        refused, validate_saved_files(landed_files, settings), ["path"]
    )
    return refused_on_disk.select(
        "file_id", "project_id", "path", "length", "verdict", *status_columns
    )


def reconcile_pending_files(
    files: DataFrame,
    projects: DataFrame,
    attempts: DataFrame,
    landed_files: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each pending file's old and new status. ``decided_by`` is 'disk', 'download' (the latest) or 'none'."""
    pending = resolve_file_paths(
        files.filter(is_pending(F.col("status"))), projects, settings
    )
    downloads = resolve_download_outcomes(attempts, settings).select(
        "file_id", "download_id", F.col("status").alias("outcome")
    )
    latest_downloads = last_per_key(
        downloads.filter("file_id IS NOT NULL"), ["file_id"], ["download_id"]
    )
    is_on_disk = F.col("state") == LANDED
    decided_by = (
        F.when(is_on_disk, "disk")
        .when(F.col("download_id").isNotNull(), "download")
        .otherwise("none")
    )
    return (
        with_disk_state(pending, landed_files)
        .join(latest_downloads, "file_id", "left")
        .select(
            "file_id",
            "project_id",
            "path",
            F.col("status").alias("old_status"),
            F.when(is_on_disk, SUCCEEDED)
            .otherwise(F.coalesce("outcome", "status"))
            .alias("new_status"),
            decided_by.alias("decided_by"),
            F.when(~is_on_disk, F.col("download_id")).alias("download_id"),
        )
    )
