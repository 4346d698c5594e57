"""Catalogue summary queries: row counts, project inventory and pending downloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.integrity import join_projects
from gleanery.functions.statuses import STATUS_COUNTERS, is_pending, status_counts
from gleanery.operators.joins import union_all
from gleanery.schemas import CATALOG_TABLES, CHILD_TABLES, FILES, PROJECTS, Table
from gleanery.sources.tables import TableProvider

MAX_ID_METRIC = "max_id"


def short_name(table: Table) -> str:
    """Return the table name without its prefix, e.g. 'files' for 'catalog_files'."""
    return table.name.removeprefix("catalog_")


def _size_metric(table: Table) -> str:
    return f"total_{short_name(table)}"


def _metric_struct(metric: str, detail: Column, value: Column) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"), detail.alias("detail"), value.alias("value")
    )


def catalog_statistics(
    catalog: TableProvider, with_highest_ids: bool = False
) -> DataFrame:
    """Count rows per table, files per status and projects per repository, as (metric, detail, value) rows."""
    no_detail = F.lit("")
    table_stats = []
    for table in CATALOG_TABLES:
        metrics = [_metric_struct(_size_metric(table), no_detail, F.count("*"))]
        if table == FILES:
            for metric, status in STATUS_COUNTERS.items():
                metrics.append(
                    _metric_struct(
                        metric, no_detail, F.count_if(F.col("status") == status)
                    )
                )
        if with_highest_ids:
            metrics.append(
                _metric_struct(MAX_ID_METRIC, F.lit(table.name), F.max("id"))
            )
        table_stats.append(
            catalog[table]
            .agg(F.array(*metrics).alias("figures"))
            .select(F.inline("figures"))
        )
    by_source = (
        catalog[PROJECTS]
        .groupBy(F.col("repository_url").alias("detail"))
        .agg(F.count("*").alias("value"))
    )
    return union_all([*table_stats, by_source.withColumn("metric", F.lit("by_source"))])


def table_sizes(statistics: DataFrame) -> dict[Table, int]:
    """Extract each table's row count from the output of ``catalog_statistics``."""
    tables = {_size_metric(table): table for table in CATALOG_TABLES}
    return {
        tables[row.metric]: row.value
        for row in statistics.filter(F.col("metric").isin(*tables)).collect()
    }


def files_to_download(files: DataFrame, projects: DataFrame) -> DataFrame:
    """Return pending files with their project's URLs and download folders."""
    location_columns = (
        "repository_url",
        "download_repository_folder",
        "download_project_folder",
        "project_url",
    )
    pending = join_projects(
        files.filter(is_pending(F.col("status"))), projects, *location_columns
    )
    return pending.select(
        "id", "file_name", "file_type", "status", "project_id", *location_columns
    )


def project_inventory(catalog: TableProvider) -> DataFrame:
    """Return each project with its file, keyword, person and licence counts, plus file counts by status."""
    children = union_all(
        catalog[table].select(
            "project_id",
            F.lit(table.name).alias("table"),
            *(["status"] if table == FILES else []),
        )
        for table in CHILD_TABLES
    )
    child_counts = (
        F.count_if(F.col("table") == table.name).alias(short_name(table))
        for table in CHILD_TABLES
    )
    counts = children.groupBy(F.col("project_id").alias("id")).agg(
        *child_counts, *status_counts(F.col("status"))
    )
    return catalog[PROJECTS].join(counts, "id", "left").fillna(0, counts.columns[1:])
