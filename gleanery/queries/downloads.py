"""Download queries: attempt verdicts, outcomes, wait times and download folder checks."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.catalog.archive import create_scratch_archive, create_working_copy
from gleanery.downloads.disk import (
    find_path_collisions,
    find_disk_mismatches,
    resolve_file_paths,
    with_disk_state,
)
from gleanery.downloads.outcomes import resolve_download_outcomes, summarize_wait_times
from gleanery.downloads.verdicts import attempt_verdicts, is_post
from gleanery.plans.append import register_manual_files
from gleanery.plans.staging import check_saved_files
from gleanery.plans.statuses import resume_downloads, settle_manual_downloads
from gleanery.reports import downloads as reports
from gleanery.reports.requests import summarize_request_waits
from gleanery.reports.sizes import find_size_mismatches
from gleanery.schemas import FETCH_LOG, FILES, LANDED_FILES, PROJECTS
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.tables import TableFolder, read_table, read_tables


def get_attempt_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the matched rule and verdict for each GET attempt."""
    return attempt_verdicts(
        read_table(spark, data_dir, FETCH_LOG).filter(~is_post()), settings
    )


def post_attempt_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the matched rule and verdict for each form POST attempt."""
    return attempt_verdicts(
        read_table(spark, data_dir, FETCH_LOG).filter(is_post()), settings
    )


def download_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the final status of each download."""
    return resolve_download_outcomes(read_table(spark, data_dir, FETCH_LOG), settings)


def retry_wait_budget(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the seconds each download spends on its request delay and retry backoff."""
    return summarize_wait_times(read_table(spark, data_dir, FETCH_LOG), settings)


def metadata_wait_budget(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate metadata requests, failures and wait times by response type and day."""
    return summarize_request_waits(TableFolder(spark, data_dir), settings)


def _read_files_with_paths(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return resolve_file_paths(*read_tables(spark, data_dir, FILES, PROJECTS), settings)


def landing_paths(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each catalogue file's sanitised name and its path in the download folder."""
    return _read_files_with_paths(spark, data_dir, settings).select(
        "file_id", "project_id", "safe_name", "path"
    )


def path_collisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find paths shared by multiple catalogue files."""
    return find_path_collisions(_read_files_with_paths(spark, data_dir, settings))


def already_landed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each catalogue file has a usable copy on disk."""
    states = with_disk_state(
        _read_files_with_paths(spark, data_dir, settings),
        read_table(spark, data_dir, LANDED_FILES),
    )
    return states.select("file_id", "path", "state", "length")


def landed_file_validate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each saved file, listing login pages and corrupt archives for re-download."""
    return check_saved_files(
        create_scratch_archive(spark),
        read_table(spark, data_dir, LANDED_FILES),
        settings,
    )


def status_disk_reconcile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find files wrongly marked as succeeded, unrecorded downloads and files on disk with no catalogue entry."""
    return find_disk_mismatches(
        _read_files_with_paths(spark, data_dir, settings),
        read_table(spark, data_dir, LANDED_FILES),
    )


def register_files_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add manually downloaded files to the catalogue and return the inserted rows."""
    landed_files = read_table(spark, data_dir, LANDED_FILES)
    return register_manual_files(
        create_working_copy(spark, data_dir), landed_files, settings
    )


def resume_downloads_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile pending files, store their statuses and return what determined each status."""
    attempts, landed_files = read_tables(spark, data_dir, FETCH_LOG, LANDED_FILES)
    return resume_downloads(
        create_working_copy(spark, data_dir), attempts, landed_files, settings
    )


def settle_manual_downloads_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mark refused files with a valid manual download as succeeded, and return all refused files found on disk."""
    return settle_manual_downloads(
        create_working_copy(spark, data_dir),
        read_table(spark, data_dir, LANDED_FILES),
        settings,
    )


def download_size_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find successful downloads that don't match their listed size: truncated, an error message or the wrong file."""
    return find_size_mismatches(TableFolder(spark, data_dir), settings)


def login_redirect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where downloads end at login URLs, and how often the check matches only part of a word."""
    return reports.summarize_login_redirects(read_table(spark, data_dir, FETCH_LOG))


def token_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive hours of widespread authentication failures per source, e.g. after a token expires."""
    return reports.find_auth_outages(read_table(spark, data_dir, FETCH_LOG))


def token_outage_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find files marked as login-required only because the access token had expired, so they can be retried."""
    return reports.find_files_affected_by_outages(
        read_table(spark, data_dir, FETCH_LOG), settings
    )


def oversize_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find files skipped for exceeding the size limit."""
    return reports.find_oversized_files(
        read_table(spark, data_dir, FETCH_LOG), settings
    )


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file count and total bytes for each folder in the download tree."""
    return reports.compute_folder_sizes(read_table(spark, data_dir, LANDED_FILES))


def approx_download_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of download size and duration per source."""
    return reports.compute_download_quantiles(read_table(spark, data_dir, FETCH_LOG))
