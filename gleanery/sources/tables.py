"""Read tables by name using their declared schemas."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from gleanery.schemas import Table
from gleanery.storage.folders import Folder
from gleanery.storage.tables import StoredTable

_MAX_BYTES_PER_BATCH = 256 * 2**30


class TableProvider(Protocol):
    """A lookup from table to DataFrame, such as a ``TableFolder``, an ``Archive`` or a plain dict."""

    def __getitem__(self, table: Table) -> DataFrame: ...


class TableFolder:
    """A folder that holds each table either as Parquet under ``NAME.parquet`` or as a stored table ``NAME``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def __getitem__(self, table: Table) -> DataFrame:
        stored_table = self.stored(table)
        return (
            stored_table.read()
            if stored_table.exists()
            else self.spark.read.schema(table.ddl).parquet(self._plain(table))
        )

    def __contains__(self, table: Table) -> bool:
        return self.stored(table).exists() or self.folder.has(f"{table.name}.parquet")

    def stored(self, table: Table) -> StoredTable:
        """Return the ``StoredTable`` with this table's name, which may not exist yet."""
        return StoredTable(self.folder / table.name)

    def paths(self, table: Table) -> list[str]:
        """Return the paths of the table's Parquet files or folders."""
        stored_table = self.stored(table)
        return (
            stored_table.paths()
            if stored_table.exists()
            else [self.folder.url(f"{table.name}.parquet")]
        )

    def as_found(self, table: Table) -> DataFrame:
        """Read the table with its on-disk schema, for validation against the declared schema."""
        stored_table = self.stored(table)
        return (
            stored_table.read()
            if stored_table.exists()
            else self.spark.read.parquet(self._plain(table))
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read ``NAME.parquet`` as a stream that picks up newly added files."""
        reader = build_file_stream_reader(self.spark, files_per_batch).schema(table.ddl)
        # A glob pattern lets the path refer to either a single file or a folder.
        return reader.parquet(f"{self.folder.path}/{{{table.name}.parquet}}")

    def _plain(self, table: Table) -> str:
        return f"{self.folder.path}/{table.name}.parquet"


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that ingests every new file and processes backlogs in bounded micro-batches.

    ``maxFileAge`` is raised because Spark by default ignores files over a week older than the newest.
    """
    trigger_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _MAX_BYTES_PER_BATCH}
    )
    return spark.readStream.options(maxFileAge="36500d", **trigger_limit)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from the ``TableFolder`` at ``data_dir``."""
    return TableFolder(spark, data_dir)[table]


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the ``TableFolder`` at ``data_dir``, in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]
