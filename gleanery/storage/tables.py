"""Parquet tables with atomic writes, so an interrupted job never exposes partial data.

Every write goes to a new subfolder ``NUMBER.KIND.LABEL`` and is committed once Spark has written its
``_SUCCESS`` marker. A table consists of its last committed ``replace`` and all subsequent
``append`` writes. Nothing is overwritten or deleted, so a job may read a table while it
writes the next version. Concurrent writers to one table are not supported.
"""

import json
import re
from collections.abc import Mapping, Sequence
from functools import cache, cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.concurrency import run_concurrently
from gleanery.storage.folders import Folder

_DEFINITION_FILE = "_table.json"
_SUCCESS_MARKER = "_SUCCESS"
_TRANSACTION_PREFIX = "joint-"
_WRITE_NAME_PATTERN = re.compile(
    r"(?P<number>[0-9]{10})\.(?P<kind>append|replace)(?:\.(?P<label>.+))?"
)


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types don't match the table's schema."""


def require_schema(actual: StructType, expected: StructType, location: str) -> None:
    """Raise ``SchemaMismatchError`` unless both schemas have the same column names and types, in the same order."""
    if actual.simpleString() != expected.simpleString():
        raise SchemaMismatchError(
            f"{location}: expected {expected.simpleString()}, found {actual.simpleString()}"
        )


def validate_label(label: str) -> None:
    """Raise ``ValueError`` unless the label can be part of a folder name."""
    if not re.fullmatch(r"[A-Za-z0-9_-]*", label):
        raise ValueError(f"{label!r} may hold only letters, digits, '_' and '-'")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can eliminate from joins and unions."""
    row = F.lit(None).cast(schema).alias("row")
    return spark.range(0).select(row).select("row.*").limit(0)


class TableWrite(NamedTuple):
    """Metadata that identifies a single write to a table."""

    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        """The name of the write's subfolder."""
        return f"{self.number:010d}.{self.kind}.{self.label}".rstrip(".")


class StoredTable:
    """A Parquet table with atomic ``append`` and ``replace``.

    Labelled writes are idempotent, so a restarted job or a replayed micro-batch can safely repeat
    them. If ``part`` is given, each write is partitioned by it. It must be an integer expression
    with bounded cardinality, such as a day.
    """

    def __init__(self, folder: Folder, part: Column | None = None):
        self.folder = folder
        self.part = part
        # Committed writes are immutable, so a long-running job can cache their status and listings.
        self._finished: set[TableWrite] = set()
        self._names_in = cache(lambda path: Folder(folder.spark, path).names())

    @cached_property
    def _definition(self) -> dict:
        return json.loads(self.folder.read_text(_DEFINITION_FILE))

    @property
    def schema(self) -> StructType:
        """The schema with which the table was created."""
        return StructType.fromJson(self._definition["schema"])

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.folder.has(_DEFINITION_FILE)

    def create(self, schema: StructType, base_paths: Sequence[str] = ()) -> None:
        """Create the table if it doesn't exist.

        With ``base_paths``, the table starts as a shallow clone of the data at those paths. The base
        data is read in place until the first ``replace`` and is never modified.
        """
        if not self.exists():
            self.folder.publish_text(
                _DEFINITION_FILE,
                json.dumps({"schema": schema.jsonValue(), "base": list(base_paths)}),
            )
        require_schema(schema, self.schema, self.folder.path)

    def has_finished(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._paths_labelled(label))

    def paths(self) -> list[str]:
        """Return the paths that make up the current snapshot, oldest first."""
        newest_first = []
        for write in filter(self._is_finished, reversed(self._writes())):
            newest_first.append((self.folder / write.name).path)
            if write.kind == "replace":
                return newest_first[::-1]
        return self._definition["base"] + newest_first[::-1]

    def paths_touched_by(self, rows: DataFrame) -> list[str]:
        """Return the current ``paths``, pruned to the partitions that these rows belong to."""
        paths = self.paths()
        if self.part is None or not paths:
            return paths
        partition_names = {
            f"part={value}" for (value,) in rows.select(self.part).distinct().collect()
        }
        return [
            f"{path}/{name}"
            for path in paths
            for name in self._names_in(path)
            if name in partition_names
        ]

    def superseded_paths(self) -> list[str]:
        """Return the folders older than the last committed ``replace``, whose data files a retention policy may expire."""
        writes = self._writes()
        committed_replaces = (
            write
            for write in reversed(writes)
            if write.kind == "replace" and self._is_finished(write)
        )
        last_replace = next(committed_replaces, None)
        return [
            (self.folder / write.name).path
            for write in writes
            if last_replace and write.number < last_replace.number
        ]

    def read(self, paths: list[str] | None = None) -> DataFrame:
        """Read the current snapshot, or the one given by ``paths``. Later writes don't affect the result."""
        spark = self.folder.spark
        paths = self.paths() if paths is None else paths
        if not paths:
            return empty_table(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=self.part is not None
        )

    def rows_written(self, label: str) -> DataFrame:
        """Read the rows of the committed write with this label."""
        return self.read(self._paths_labelled(label))

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append the rows, creating the table if needed."""
        self._write(rows, "append", label)

    def append_new(self, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Append the rows whose key is not in the table yet, using null-safe equality."""
        self.create(rows.schema)
        join_key = F.struct(*key_columns).alias("_key")
        new_rows = rows.select("*", join_key).join(
            self.read().select(join_key), "_key", "left_anti"
        )
        self.append(new_rows.drop("_key"))

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Replace the table's contents with the rows, creating the table if needed."""
        self._write(rows, "replace", label)

    def _writes(self) -> list[TableWrite]:
        """List all writes, including uncommitted ones, oldest first."""
        matches = filter(None, map(_WRITE_NAME_PATTERN.fullmatch, self.folder.names()))
        return [
            TableWrite(int(match["number"]), match["kind"], match["label"] or "")
            for match in matches
        ]

    def _is_finished(self, write: TableWrite) -> bool:
        if write not in self._finished and self.folder.has(
            f"{write.name}/{_SUCCESS_MARKER}"
        ):
            if not write.label.startswith(_TRANSACTION_PREFIX) or _get_commits_folder(
                self
            ).has(write.label):
                self._finished.add(write)
        return write in self._finished

    def _paths_labelled(self, label: str) -> list[str]:
        labelled_writes = (write for write in self._writes() if write.label == label)
        return [
            (self.folder / write.name).path
            for write in labelled_writes
            if self._is_finished(write)
        ]

    def _write(self, rows: DataFrame, kind: str, label: str) -> None:
        validate_label(label)
        self.create(rows.schema)
        previous_writes = self._writes()
        if label and any(
            write.label == label and self._is_finished(write)
            for write in previous_writes
        ):
            return
        write = TableWrite(
            previous_writes[-1].number + 1 if previous_writes else 1, kind, label
        )
        writer = rows.write
        if self.part is not None:
            writer = (
                rows.withColumn("part", self.part)
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save((self.folder / write.name).path, "parquet")


def replace_tables_atomically(rows_by_table: Mapping[StoredTable, DataFrame]) -> None:
    """Replace several tables in the same folder in a single all-or-nothing transaction.

    The writes share a label and become visible only once a commit marker with that name is published beside the tables.
    """
    label = f"{_TRANSACTION_PREFIX}{uuid4().hex}"
    commits_folder = _get_commits_folder(next(iter(rows_by_table)))
    run_concurrently(
        commits_folder.spark,
        rows_by_table,
        lambda table: table.replace(rows_by_table[table], label),
    )
    commits_folder.publish_text(label, "")


def _get_commits_folder(table: StoredTable) -> Folder:
    return Folder(table.folder.spark, table.folder.url().rpartition("/")[0]) / "commits"
