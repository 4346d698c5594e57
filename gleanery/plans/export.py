"""Exporting catalogue tables as CSV."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.catalog.archive import Archive
from gleanery.catalog.overview import MAX_ID_METRIC, catalog_statistics, table_sizes
from gleanery.concurrency import run_concurrently, together
from gleanery.operators.joins import union_all
from gleanery.schemas import CATALOG_TABLES, Table
from gleanery.sources.tables import TableProvider
from gleanery.storage.exports import CsvExport

logger = logging.getLogger(__name__)

_STATISTICS_WITH_IDS_TABLE = "statistics_with_ids"


def export_table(df: DataFrame, target: CsvExport, row_count: int | None = None) -> int:
    """Export the rows sorted by id, across part files in name order, and return the row count.

    The previous export is replaced only once the new one is complete, and is kept if the input is empty.
    Pass ``row_count``, if known, to avoid an extra pass over the data.
    """
    if row_count is None:
        row_count = df.count()
    if row_count:
        target.replace(df.orderBy("id"))
    logger.info("exported %d rows to %s", row_count, target.folder.path)
    return row_count


def export_catalog(
    catalog: TableProvider, archive: Archive, label: str = ""
) -> dict[Table, int]:
    """Export all five tables to the archive's ``exports`` folder and return their row counts.

    Statistics for the exported catalogue are written to the result table ``statistics``. They are computed once
    and reused for the row counts and by ``read_export_statistics``.
    """

    def export(table: Table) -> int:
        return export_table(tables[table], archive.export(table), row_counts[table])

    tables = {table: catalog[table] for table in CATALOG_TABLES}
    statistics = archive.keep_result(
        _STATISTICS_WITH_IDS_TABLE, catalog_statistics(tables, with_highest_ids=True)
    )
    row_counts = table_sizes(statistics)
    exported_counts, _ = together(
        archive.spark,
        lambda: run_concurrently(archive.spark, tables, export),
        lambda: archive.result("statistics").replace(
            statistics.filter(F.col("metric") != MAX_ID_METRIC), label
        ),
    )
    return exported_counts


def read_export_statistics(archive: Archive) -> DataFrame:
    """Read the table statistics and maximum ids recorded by the archive's last ``export_catalog`` run."""
    return archive.result(_STATISTICS_WITH_IDS_TABLE).read()


def compute_export_metrics(archive: Archive) -> DataFrame:
    """Compute each export's row count, id range and total text length, for reconciliation with the tables."""

    def compute_table_metrics(table: Table) -> DataFrame:
        text_chars = F.sum(F.length(F.concat_ws("", *table.text_columns)))
        return (
            archive.export(table)
            .read(StructType.fromDDL(table.ddl))
            .agg(
                F.lit(table.name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
                F.coalesce(text_chars, F.lit(0)).alias("text_chars"),
            )
        )

    return union_all(map(compute_table_metrics, CATALOG_TABLES))
