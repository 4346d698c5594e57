"""Reconcile downloaded file sizes with the sizes listed by their repository."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.rows import folder_name
from gleanery.concurrency import together
from gleanery.downloads.disk import LANDED
from gleanery.downloads.settlement import with_download_status
from gleanery.operators.numbering import global_running_sums
from gleanery.schemas import API_RESPONSES, FETCH_LOG, LANDED_FILES, SEARCH_PAGES
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources import file_lists, search
from gleanery.sources.tables import TableProvider
from gleanery.storage.scratch import stage
from gleanery.vocabulary import SUCCEEDED


def find_size_mismatches(
    landed: TableProvider, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find successfully downloaded files from the search source whose actual size differs from the listed size.

    ``evidence`` gives the source of the actual size: 'disk' if there is a usable copy on disk, otherwise 'download'
    for the download that determined the status. Files with an unknown listed or actual size are excluded.
    """
    files = _get_harvested_files(landed, settings).filter("listed_bytes IS NOT NULL")
    files_with_status = with_download_status(
        files, landed[FETCH_LOG], landed[LANDED_FILES], settings
    )
    is_on_disk = F.col("state") == LANDED
    file_sizes = files_with_status.filter(F.col("status") == SUCCEEDED).select(
        "project_id",
        "position",
        "file_name",
        "file_url",
        "path",
        F.when(is_on_disk, "disk").otherwise("download").alias("evidence"),
        "listed_bytes",
        F.when(is_on_disk, F.col("length"))
        .otherwise(F.col("bytes_read"))
        .alias("actual_bytes"),
    )
    return file_sizes.filter("listed_bytes != actual_bytes")


def _get_harvested_files(landed: TableProvider, settings: Settings) -> DataFrame:
    """Return the harvested datasets' files, with the project ids they would be assigned in an empty catalogue."""
    pages = landed[SEARCH_PAGES]
    api_responses = landed[API_RESPONSES]
    search_responses = search.get_search_responses(
        pages, search.SELECTION_FIELDS + search.LINK_FIELDS
    )
    datasets = search.deduplicate_hits(
        search.mark_kept_pages(search_responses, settings), settings
    )
    latest_responses = file_lists.get_latest_api_responses(
        api_responses,
        "files",
        *file_lists.POINTER_COLUMNS,
        settings=settings,
        with_sizes=True
    )
    projects, staged_responses = together(
        pages.sparkSession,
        lambda: global_running_sums(datasets, search.HIT_ORDER, project_id=F.lit(1)),
        lambda: stage(latest_responses),
    )
    resolved = file_lists.with_file_list(
        projects.withColumn("study_number", F.lit("")), staged_responses, settings
    )
    return resolved.select(
        "project_id",
        F.lit(settings.search.repository.id).alias("repository_id"),
        folder_name().alias("download_project_folder"),
        F.lit("").alias("referrer_url"),
        F.inline("files"),
    )
