"""Scan the download folder into a DataFrame.

Spark's ``binaryFile`` source is unsuitable: it loads every file in full, and it skips empty files and names
that start with '_' or '.', which sanitized names often do. Instead, tasks use Arrow's file systems to list
the folders and read only the first bytes of each file.
"""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.joins import repartition_by, union_all
from gleanery.settings import DEFAULTS, Settings
from gleanery.storage.scratch import stage

CONTENT_PREFIX_BYTES = 640

_ENTRY_SCHEMA = "path string, modified_at timestamp, length bigint"
_ENTRIES_PER_BATCH = 10_000


def scan_download_folder(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List files under ``path`` recursively with the ``landed_files`` schema. Paths start at the root folder.

    ``path`` is a URL such as ``s3://...`` or ``hdfs://...``, or a folder mounted on every executor.
    """
    file_system, root = FileSystem.from_uri(
        path.rstrip("/") if "://" in path else os.path.abspath(path)
    )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["path"].to_pylist()
        ):
            entries = file_system.get_file_info(FileSelector(folder))
            for offset in range(0, len(entries), _ENTRIES_PER_BATCH):
                chunk = entries[offset : offset + _ENTRIES_PER_BATCH]
                yield pa.record_batch(
                    {
                        "path": pa.array([entry.path for entry in chunk], pa.string()),
                        "modified_at": pa.array(
                            [entry.mtime for entry in chunk], pa.timestamp("us", "UTC")
                        ),
                        "length": pa.array([entry.size for entry in chunk], pa.int64()),
                        "is_folder": pa.array(
                            [entry.type == FileType.Directory for entry in chunk],
                            pa.bool_(),
                        ),
                    }
                )

    def read_content_prefix(file_path: str) -> bytes:
        with file_system.open_input_file(file_path) as file:
            return file.read(CONTENT_PREFIX_BYTES)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "content",
                pa.array(
                    map(read_content_prefix, batch["path"].to_pylist()), pa.binary()
                ),
            )

    level_dfs = []
    folders_df = spark.range(1).select(F.lit(root).alias("path"))
    while not folders_df.isEmpty():
        level_dfs.append(
            stage(
                repartition_by(folders_df, "path").mapInArrow(
                    list_folders, f"{_ENTRY_SCHEMA}, is_folder boolean"
                )
            )
        )
        folders_df = level_dfs[-1].filter("is_folder").select("path")
    files_df = repartition_by(
        union_all(level_dfs).filter("length IS NOT NULL").drop("is_folder"), "path"
    )
    relative_path = F.concat(
        F.lit(settings.downloads.root_folder), F.substr("path", F.lit(len(root) + 1))
    )
    return files_df.mapInArrow(
        read_files, f"{_ENTRY_SCHEMA}, content binary"
    ).withColumn("path", relative_path)
