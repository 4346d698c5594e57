"""Load an existing catalogue into a new archive, enforcing the catalogue's constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.catalog.integrity import with_rejection_reason
from gleanery.concurrency import run_concurrently, together
from gleanery.operators.joins import union_all
from gleanery.schemas import (
    CATALOG_TABLES,
    CHILD_TABLES,
    FILE_ADDRESSES,
    FILES,
    PROJECTS,
    Table,
)
from gleanery.sources.tables import TableProvider
from gleanery.storage.tables import require_schema

_LABEL = "load"


def load_catalog(archive: Archive, incoming: TableProvider) -> DataFrame:
    """Load the five tables, preserving ids. Return each table's read, loaded and rejected row counts and next id.

    A schema mismatch fails the load before any row is written. Rows missing a required value and child rows
    without a loaded project are quarantined. Rerunning the load only completes unfinished writes.
    """
    archive.create_tables()
    for table in CATALOG_TABLES:
        target = archive.stored(table)
        require_schema(incoming[table].schema, target.schema, table.name)
        if target.paths() and not target.has_finished(_LABEL):
            raise ValueError(
                f"{table.name} already has rows, whose ids could clash with the loaded ones"
            )

    def load_table(table: Table) -> None:
        validated = with_rejection_reason(
            incoming[table], table, None if table == PROJECTS else archive[PROJECTS]
        )
        together(
            archive.spark,
            lambda: archive.stored(table).append(
                validated.filter("reason IS NULL").drop("reason"), _LABEL
            ),
            lambda: archive.quarantine(table.name).append(
                validated.filter("reason IS NOT NULL"), _LABEL
            ),
        )

    load_table(PROJECTS)
    run_concurrently(archive.spark, CHILD_TABLES, load_table)
    return union_all(
        _summarize_load(archive, incoming[table], table) for table in CATALOG_TABLES
    )


def _summarize_load(archive: Archive, incoming: DataFrame, table: Table) -> DataFrame:
    dfs_by_metric = {
        "rows_read": incoming,
        "rows_loaded": archive.stored(table).rows_written(_LABEL),
        "rows_rejected": archive.quarantine(table.name).rows_written(_LABEL),
    }
    metric = F.col("part")
    return union_all(
        df.select("id", F.lit(name).alias("part")) for name, df in dfs_by_metric.items()
    ).agg(
        F.lit(table.name).alias("table_name"),
        *(F.count_if(metric == name).alias(name) for name in dfs_by_metric),
        F.coalesce(
            F.max(F.when(metric == "rows_loaded", F.col("id"))) + 1, F.lit(1)
        ).alias("next_id"),
    )


def load_file_urls(archive: Archive, file_urls: DataFrame) -> None:
    """Load the archive's file URLs once, dropping unknown file ids, which could later be assigned to new files."""
    existing_ids = archive[FILES].select(F.col("id").alias("file_id"))
    archive.stored(FILE_ADDRESSES).append(
        file_urls.join(existing_ids, "file_id", "left_semi"), _LABEL
    )
