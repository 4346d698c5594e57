"""Queries for each stage of the search source pipeline, and reports on search terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.catalog.archive import create_scratch_archive
from gleanery.functions.licenses import open_token
from gleanery.plans.staging import (
    stage_listed_files,
    stage_search_hits,
    stage_search_records,
)
from gleanery.reports.searches import (
    select_covering_terms,
    match_terms_to_projects,
    compute_term_overlaps,
    compute_term_yields,
)
from gleanery.reports.work_lists import (
    get_pending_file_list_requests,
    get_pending_search_requests,
)
from gleanery.schemas import API_RESPONSES, KEYWORDS, PROJECTS, SEARCH_PAGES
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources import file_lists, search
from gleanery.sources.search import HIT_ORDER, SELECTION_FIELDS
from gleanery.sources.tables import read_table, read_tables


def search_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw search pages into one row per dataset hit, quarantining malformed pages."""
    fields = ("identifier", "title", "license")
    hits = stage_search_hits(
        create_scratch_archive(spark), read_table(spark, data_dir, SEARCH_PAGES), fields
    )
    return hits.select(*HIT_ORDER, "query_string", "fetched_at", *fields)


def search_project_normalize(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize each hit into a project record, handling JSON fields of varying types."""
    records = stage_search_records(
        create_scratch_archive(spark),
        read_table(spark, data_dir, SEARCH_PAGES),
        settings,
    )
    text_columns = (
        "title",
        "description",
        "publication_date",
        "authors",
        "keywords",
        "subject_area",
    )
    return records.select(
        *HIT_ORDER, "doi", "source_url", *text_columns, "license", "license_url"
    )


def open_license_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the openly licensed hits, each with the licence token it matched."""
    responses = search.get_search_responses(
        read_table(spark, data_dir, SEARCH_PAGES), ("identifier", "license")
    )
    token = open_token("license", settings.search.open_license_tokens).alias("token")
    return search.explode_hits(search.filter_open_hits(responses, settings)).select(
        *HIT_ORDER, "identifier", "license", token
    )


def search_page_cutoff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pagination cutoff and stop reason for each search."""
    responses = search.get_search_responses(
        read_table(spark, data_dir, SEARCH_PAGES), ["license"]
    )
    return search.compute_page_cutoffs(
        search.mark_kept_pages(responses, settings), settings
    )


def _read_deduplicated_hits(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...], settings: Settings
) -> DataFrame:
    responses = search.get_search_responses(
        read_table(spark, data_dir, SEARCH_PAGES), SELECTION_FIELDS + fields
    )
    return search.deduplicate_hits(
        search.mark_kept_pages(responses, settings), settings
    )


def first_seen_dedup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate harvested datasets, keeping the first occurrence and its search term."""
    datasets = _read_deduplicated_hits(spark, data_dir, ("title",), settings)
    return datasets.select(
        *HIT_ORDER, "query_string", "doi", "source_url", "title", "sightings"
    )


def file_list_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the raw file lists into one row per file, quarantining malformed lists."""
    return stage_listed_files(
        create_scratch_archive(spark),
        read_table(spark, data_dir, API_RESPONSES),
        settings,
    )


def file_list_resolve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each harvested dataset's file list URL, resolution route and file count."""
    datasets = _read_deduplicated_hits(spark, data_dir, search.LINK_FIELDS, settings)
    responses = read_table(spark, data_dir, API_RESPONSES)
    latest_responses = file_lists.get_latest_api_responses(
        responses,
        F.size("files").alias("files"),
        *file_lists.POINTER_COLUMNS,
        settings=settings
    )
    file_count = F.coalesce("files", F.lit(0)).cast("bigint").alias("files")
    return file_lists.with_file_list(datasets, latest_responses, settings).select(
        *HIT_ORDER, "doi", "route", "list_url", file_count
    )


def file_list_all_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Follow each file list's pagination and count the files missed by reading only the first page."""
    return file_lists.summarize_paginated_file_lists(
        read_table(spark, data_dir, API_RESPONSES), settings
    )


def next_search_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the search pages that the harvester still has to fetch."""
    return get_pending_search_requests(
        read_table(spark, data_dir, SEARCH_PAGES), settings
    )


def next_file_list_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return pending API requests for harvested datasets without a file list, chosen in fallback order."""
    datasets = _read_deduplicated_hits(spark, data_dir, search.LINK_FIELDS, settings)
    return get_pending_file_list_requests(
        datasets, read_table(spark, data_dir, API_RESPONSES), settings
    )


def search_term_yield(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the hits remaining after each harvest stage, per search term."""
    return compute_term_yields(read_table(spark, data_dir, SEARCH_PAGES), settings)


def search_term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in matched datasets between pairs of search terms."""
    return compute_term_overlaps(read_table(spark, data_dir, SEARCH_PAGES))


def search_term_cover(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    max_terms: int = 26,
) -> DataFrame:
    """Select up to ``max_terms`` search terms to maximize coverage of open datasets."""
    return select_covering_terms(
        read_table(spark, data_dir, SEARCH_PAGES), max_terms, settings
    )


def catalog_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all searched terms against the catalogue, so that feed projects also get matching terms."""
    pages, projects, keywords = read_tables(
        spark, data_dir, SEARCH_PAGES, PROJECTS, KEYWORDS
    )
    return match_terms_to_projects(pages.select("query_string"), projects, keywords)
