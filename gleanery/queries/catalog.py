"""Catalogue maintenance queries: load, validate, update, compact and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.catalog.archive import create_scratch_archive, create_working_copy
from gleanery.catalog.integrity import find_violations
from gleanery.catalog.overview import (
    catalog_statistics,
    files_to_download,
    project_inventory,
)
from gleanery.concurrency import run_concurrently
from gleanery.functions.licenses import normalize_license
from gleanery.plans.compact import compact_catalog
from gleanery.plans.export import export_catalog, export_table, compute_export_metrics
from gleanery.plans.load import load_catalog
from gleanery.plans.statuses import apply_status_updates
from gleanery.reports.projects import with_file_class
from gleanery.schemas import (
    CATALOG_TABLES,
    FILES,
    LICENSES,
    PROJECTS,
    STATUS_UPDATES,
    Table,
)
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.tables import TableFolder, read_table, read_tables
from gleanery.storage.exports import CsvExport
from gleanery.storage.folders import Folder


def catalog_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per table, files per download status and projects per repository."""
    return catalog_statistics(TableFolder(spark, data_dir))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that still need downloading, with their project's repository and folders."""
    return files_to_download(*read_tables(spark, data_dir, FILES, PROJECTS))


def constraint_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orphan rows, blank required values, invalid statuses, unknown repositories and extra licences."""
    return find_violations(TableFolder(spark, data_dir), settings)


def license_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each licence row with its standard name, falling back to the original text if unrecognised."""
    licenses = read_table(spark, data_dir, LICENSES).withColumn(
        "standard", normalize_license("license")
    )
    normalized = F.coalesce("standard", "license").alias("normalized")
    return licenses.select(
        *LICENSES.columns, normalized, F.col("standard").isNotNull().alias("recognized")
    )


def classify_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each file by extension as an analysis project, primary data or additional material."""
    files = with_file_class(read_table(spark, data_dir, FILES), settings)
    return files.select("id", "project_id", "extension", "file_class")


def status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the status update log and return the updated files table with changed rows flagged."""
    return apply_status_updates(
        create_working_copy(spark, data_dir),
        read_table(spark, data_dir, STATUS_UPDATES),
    )


def catalog_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue into new tables, enforcing constraints, and return loaded and rejected counts per table."""
    incoming = run_concurrently(
        spark, CATALOG_TABLES, TableFolder(spark, data_dir).as_found
    )
    return load_catalog(create_scratch_archive(spark), incoming)


def catalog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate projects and return each surviving project's copy count and remaining child row counts."""
    archive = create_working_copy(spark, data_dir)
    survivors = compact_catalog(archive)
    count_columns = ("files", "succeeded", "keywords", "persons", "licenses")
    return (
        project_inventory(archive)
        .join(survivors, "id")
        .select("id", "copies", *count_columns)
    )


def export_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all five tables as CSV, read each back and return its row count, id range and character count."""
    archive = create_scratch_archive(spark)
    export_catalog(TableFolder(spark, data_dir), archive)
    return compute_export_metrics(archive)


def _export_and_read_back(
    spark: SparkSession, data_dir: str, table: Table, path: str | None
) -> DataFrame:
    df = read_table(spark, data_dir, table)
    target = (
        CsvExport(Folder(spark, path))
        if path
        else create_scratch_archive(spark).export(table)
    )
    export_table(df, target)
    return target.read(df.schema)


def export_projects_csv(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the projects table as CSV to ``path`` or a scratch folder, and read it back."""
    return _export_and_read_back(spark, data_dir, PROJECTS, path)


def export_files_csv(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the files table as CSV to ``path`` or a scratch folder, and read it back."""
    return _export_and_read_back(spark, data_dir, FILES, path)
