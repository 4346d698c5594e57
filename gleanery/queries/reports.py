"""Reporting queries over the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.catalog.archive import create_scratch_archive
from gleanery.reports import (
    authors,
    distincts,
    duplicates,
    keywords,
    projects,
    statuses,
)
from gleanery.schemas import (
    FILES,
    KEYWORDS,
    LICENSES,
    PERSONS,
    PROJECTS,
    STATUS_UPDATES,
)
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.tables import TableFolder, read_table, read_tables


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between download statuses, to measure retry effectiveness."""
    return statuses.transitions(*read_tables(spark, data_dir, FILES, STATUS_UPDATES))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's download backlog at the end of each day."""
    return statuses.compute_daily_backlog(
        *read_tables(spark, data_dir, FILES, PROJECTS, STATUS_UPDATES)
    )


def repository_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up download results by repository and file type, with subtotals and a grand total."""
    return statuses.rollup_download_results(
        *read_tables(spark, data_dir, FILES, PROJECTS)
    )


def project_content_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each project contains analysis files and primary data, and whether they were downloaded."""
    return projects.compute_content_flags(
        *read_tables(spark, data_dir, PROJECTS, FILES), settings
    )


def project_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each project's title and URL version history from the duplicate rows of repeated harvests."""
    return projects.build_version_history(read_table(spark, data_dir, PROJECTS))


def metadata_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the projects with each metadata field populated, per repository."""
    return projects.compute_completeness(TableFolder(spark, data_dir))


def license_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the licence distribution per repository and publication year."""
    return projects.compute_license_distribution(
        *read_tables(spark, data_dir, PROJECTS, LICENSES)
    )


def project_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate project rows that are transitively linked by shared DOIs or URLs."""
    return duplicates.cluster_duplicate_projects(read_table(spark, data_dir, PROJECTS))


def cross_repository_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find studies likely deposited in both repositories, based on title similarity."""
    return duplicates.match_projects_by_title(
        read_table(spark, data_dir, PROJECTS), settings=settings
    )


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent keywords per repository."""
    return keywords.get_top_keywords(*read_tables(spark, data_dir, PROJECTS, KEYWORDS))


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring keywords as candidates for new search terms."""
    return keywords.compute_keyword_cooccurrence(read_table(spark, data_dir, KEYWORDS))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent keywords across the catalogue, with approximate counts."""
    return keywords.estimate_frequent_keywords(read_table(spark, data_dir, KEYWORDS))


def approx_catalog_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct DOI, keyword and person counts from persisted sketches that support incremental appends."""
    sketches = distincts.value_sketches(
        *read_tables(spark, data_dir, PROJECTS, KEYWORDS, PERSONS)
    )
    return distincts.estimate_distinct_counts(
        create_scratch_archive(spark).keep_result("value_sketches", sketches)
    )


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's projects, repositories, co-authors and downloaded files."""
    return authors.build_author_profiles(
        *read_tables(spark, data_dir, PERSONS, PROJECTS, FILES)
    )


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find research communities as connected components of the co-authorship graph."""
    return authors.find_coauthor_communities(read_table(spark, data_dir, PERSONS))


def author_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's centrality in the co-authorship graph, to identify contacts for data requests."""
    return authors.compute_author_centrality(read_table(spark, data_dir, PERSONS))
