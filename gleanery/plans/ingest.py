"""Loading the harvester's landing folder into typed tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.catalog.archive import Archive
from gleanery.concurrency import run_concurrently, together
from gleanery.functions.statuses import request_succeeded
from gleanery.operators.joins import union_all
from gleanery.schemas import RESPONSE_TABLES, Table
from gleanery.sources.landing import parse_lines
from gleanery.sources.tables import build_file_stream_reader
from gleanery.storage.scratch import stage
from gleanery.storage.tables import StoredTable
from gleanery.streaming.runner import Batch, start_stream


def ingest_landing_folder(archive: Archive, landing_dir: str) -> DataFrame:
    """Load the JSON Lines files under ``landing_dir/TABLE`` and return a cumulative summary per table.

    Each file is read only once across runs. Rows are deduplicated, including duplicates that arrive
    in a later file. Malformed lines are quarantined with their source file name.
    """
    archive.create_tables(*RESPONSE_TABLES)
    run_concurrently(
        archive.spark,
        RESPONSE_TABLES,
        lambda table: _ingest_table(archive, f"{landing_dir}/{table.name}", table),
    )
    return union_all(_summarize_ingest(archive, table) for table in RESPONSE_TABLES)


def _ingest_log_table(archive: Archive, table: Table) -> StoredTable:
    """Get or create the table that logs ingested files and their line counts."""
    log_table = archive.result(f"{table.name}_files")
    log_table.create(
        StructType.fromDDL("file_name string, readable bigint, unreadable bigint")
    )
    return log_table


def _ingest_table(archive: Archive, source_dir: str, table: Table) -> None:
    def write_batch(batch: Batch) -> None:
        keys = list(table.key)
        new_rows = batch.rows.filter("reason IS NULL").dropDuplicates(keys)
        malformed_lines = batch.rows.filter("reason IS NOT NULL").select(
            "file_name", "reason", "line"
        )
        file_stats = batch.rows.groupBy("file_name").agg(
            F.count_if(F.isnull("reason")).alias("readable"),
            F.count("reason").alias("unreadable"),
            F.min(F.unix_micros("fetched_at")).alias("earliest"),
        )
        if archive.stored(table).paths():
            file_stats = stage(file_stats)
            # Duplicates share the same fetched_at, so stored rows older than the batch can be skipped.
            min_fetched_at = F.timestamp_micros(
                F.lit(file_stats.agg(F.min("earliest")).first()[0])
            )
            new_rows = new_rows.join(
                archive[table].filter(F.col("fetched_at") >= min_fetched_at),
                keys,
                "left_anti",
            )
        together(
            archive.spark,
            lambda: archive.stored(table).append(
                new_rows.select(*table.columns), batch.label
            ),
            lambda: archive.quarantine(f"{table.name}_lines").append(
                malformed_lines, batch.label
            ),
            lambda: _ingest_log_table(archive, table).append(
                file_stats.drop("earliest"), batch.label
            ),
        )

    lines = (
        build_file_stream_reader(archive.spark)
        .text(f"{source_dir}/*")
        .withColumn("file_name", F.col("_metadata.file_path"))
    )
    start_stream(
        archive, f"ingest_{table.name}", parse_lines(lines, table), write_batch
    ).awaitTermination()


def _summarize_ingest(archive: Archive, table: Table) -> DataFrame:
    def sum_or_zero(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    rows_loaded = F.count("attempt")
    return union_all([archive[table], _ingest_log_table(archive, table).read()]).agg(
        F.lit(table.name).alias("table_name"),
        rows_loaded.alias("rows_loaded"),
        (sum_or_zero("readable") - rows_loaded).alias("repeats_dropped"),
        sum_or_zero("unreadable").alias("lines_quarantined"),
        F.count_if(request_succeeded()).alias("successes"),
        (rows_loaded - F.count("body")).alias("null_bodies"),
        sum_or_zero(F.length("body")).alias("body_chars"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
