"""The storage root for the catalogue and all other job outputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.schemas import CATALOG_TABLES, Table
from gleanery.sources.tables import TableFolder
from gleanery.storage.exports import CsvExport
from gleanery.storage.scratch import create_scratch_folder
from gleanery.storage.tables import StoredTable


class Archive(TableFolder):
    """A folder of catalogue tables, plus ``exports/``, ``quarantine/``, ``results/``, ``models/`` and ``runs/``.

    Use ``archive[table]`` to read a table's current contents and ``archive.stored(table)`` to write to it.
    """

    def create_tables(
        self, *tables: Table, copy_of: TableFolder | None = None
    ) -> "Archive":
        """Create the tables if they don't exist. Defaults to the five catalogue tables.

        Each is initialized as a working copy of the same table in ``copy_of``, or of plain Parquet in the
        archive's own folder. If neither is available, it starts empty.
        """
        for table in tables or CATALOG_TABLES:
            has_base = copy_of or self.folder.has(f"{table.name}.parquet")
            self.stored(table).create(
                StructType.fromDDL(table.ddl),
                (copy_of or self).paths(table) if has_base else (),
            )
        return self

    def highest_id(self, table: Table) -> int:
        """Return the table's maximum id, used as the offset for new ids, or 0 if the table is empty."""
        if not self.stored(table).paths():
            return 0
        return self[table].agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def export(self, table: Table) -> CsvExport:
        """Return the table's CSV export."""
        return CsvExport(self.folder / "exports" / table.name)

    def quarantine(self, name: str) -> StoredTable:
        """Return the named quarantine table, which holds rejected rows with their ``reason``."""
        return StoredTable(self.folder / "quarantine" / name)

    def set_aside(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append rows to the named quarantine table, skipping those quarantined by an earlier run."""
        self.quarantine(name).append_new(df, key_columns)

    def result(self, name: str, partition_expr: Column | None = None) -> StoredTable:
        """Return the named result table, stored alongside the catalogue."""
        return StoredTable(self.folder / "results" / name, partition_expr)

    def keep_result(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named result table with ``df`` and read it back."""
        table = self.result(name)
        table.replace(df)
        return table.read()


def create_scratch_archive(spark: SparkSession) -> Archive:
    """Create an empty archive in the shared checkpoint folder, for dry runs."""
    return Archive(spark, create_scratch_folder(spark).path)


def create_working_copy(spark: SparkSession, data_dir: str) -> Archive:
    """Create a scratch archive initialized from the catalogue in ``data_dir``."""
    return create_scratch_archive(spark).create_tables(
        copy_of=TableFolder(spark, data_dir)
    )
