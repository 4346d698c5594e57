"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gleanery.storage.folders import Folder

_scoped_scratch_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session gets a temporary one in its absence."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gleanery-"))
    return Folder(spark, context.getCheckpointDir())


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Return a new, uniquely named folder under the shared checkpoint folder."""
    folder = get_checkpoint_folder(spark) / f"gleanery-{uuid4().hex}"
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and delete only those on exit."""
    scoped_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            _delete_scratch_folder(folder)


def stage(rows: DataFrame) -> DataFrame:
    """Materialise the rows to a scratch table and return that table.

    This truncates the lineage like ``checkpoint()``, but allows column pruning downstream and gives
    Spark accurate size statistics for choosing between a broadcast and a shuffle.
    """
    return _written(rows, create_scratch_folder(rows.sparkSession))


class RollingStage:
    """Stages the state of a loop, deleting the previous iteration's table once the new one is written."""

    def __init__(self):
        self._last: Folder | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession)
        staged = _written(rows, folder)
        if self._last:
            _delete_scratch_folder(self._last)
        self._last = folder
        return staged


def _written(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _delete_scratch_folder(folder: Folder) -> None:
    """Delete a folder returned by ``create_scratch_folder`` in this run. The library deletes nothing else."""
    file_system, path = folder.locate()
    file_system.delete(path, True)
