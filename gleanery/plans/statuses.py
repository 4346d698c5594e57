"""Jobs that update statuses in the files table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.catalog.overview import files_to_download
from gleanery.concurrency import together
from gleanery.downloads.settlement import (
    reconcile_pending_files,
    reconcile_refused_files,
)
from gleanery.operators.joins import skew_join
from gleanery.operators.picks import last_per_key
from gleanery.schemas import FILES, PROJECTS
from gleanery.settings import DEFAULTS, Settings
from gleanery.storage.scratch import stage


def _store_statuses(archive: Archive, files: DataFrame, changes: DataFrame) -> None:
    """Overwrite the files table, applying the ``new_status`` of each ``file_id`` in ``changes``."""
    updates = changes.select(
        F.col("file_id").alias("id"), "new_status", F.lit(True).alias("is_changed")
    )
    status = F.when(F.col("is_changed"), F.col("new_status")).otherwise(F.col("status"))
    archive.stored(FILES).replace(
        files.join(updates, "id", "left")
        .withColumn("status", status)
        .select(*FILES.columns)
    )


def apply_status_updates(archive: Archive, updates: DataFrame) -> DataFrame:
    """Apply each file's latest status update as is, ordering by ``seq`` rather than by timestamp.

    Updates for unknown files are quarantined. Returns the updated table with each file's ``last_seq``
    and whether its status ``changed``.
    """
    files = archive[FILES]
    existing = files.select(
        F.col("id").alias("file_id"), F.col("status").alias("old_status")
    )
    latest = last_per_key(
        updates.select("file_id", "seq", "status"), ["file_id"], ["seq"]
    ).join(existing, "file_id")
    applied = latest.select(
        "file_id",
        F.col("status").alias("new_status"),
        F.col("seq").alias("last_seq"),
        (~F.col("status").eqNullSafe(F.col("old_status"))).alias("changed"),
    )
    unmatched = skew_join(updates, existing, ["file_id"], "left_anti").withColumn(
        "reason", F.lit("unknown file")
    )
    applied, _ = together(
        archive.spark,
        lambda: stage(applied),
        lambda: archive.set_aside("status_updates", unmatched.distinct(), ["seq"]),
    )
    _store_statuses(archive, files, applied.filter("changed"))
    update_metadata = applied.select(
        F.col("file_id").alias("id"), "last_seq", "changed"
    )
    return archive[FILES].join(update_metadata, "id", "left").fillna({"changed": False})


def resume_downloads(
    archive: Archive,
    attempts: DataFrame,
    landed_files: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile pending file statuses with the download folder and the attempt log, and return the decisions.

    Files that are still pending afterwards are written to the result table ``pending_files`` for the downloader.
    """
    files = archive[FILES]
    projects = archive[PROJECTS]
    reconciled = reconcile_pending_files(
        files, projects, attempts, landed_files, settings
    )
    decisions = archive.keep_result("resumed_downloads", reconciled)
    _store_statuses(archive, files, decisions.filter("new_status != old_status"))
    archive.keep_result("pending_files", files_to_download(archive[FILES], projects))
    return decisions


def settle_manual_downloads(
    archive: Archive, landed_files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mark refused files as succeeded if a valid copy was downloaded manually, and return the decisions.

    Files with an invalid copy keep their status and are listed in the result table ``unsound_copies``.
    """
    files = archive[FILES]
    decisions = stage(
        reconcile_refused_files(files, archive[PROJECTS], landed_files, settings)
    )
    invalid = decisions.filter("new_status = old_status").select(
        "file_id", "project_id", "path", "length", "verdict"
    )
    together(
        archive.spark,
        lambda: archive.keep_result("unsound_copies", invalid),
        lambda: _store_statuses(
            archive, files, decisions.filter("new_status != old_status")
        ),
    )
    return decisions
