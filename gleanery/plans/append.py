"""Appending rows to a single catalogue table outside a harvest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.catalog.integrity import with_rejection_reason
from gleanery.downloads.disk import find_manually_added_files
from gleanery.operators.numbering import global_running_sums
from gleanery.schemas import FILES, PROJECTS, Table
from gleanery.settings import DEFAULTS, Settings
from gleanery.storage.scratch import stage


def append_rows(
    archive: Archive, table: Table, df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Insert the rows with new gapless ids, assigned in ``order``, and return the inserted rows.

    Missing columns are filled with the table's default, or null. Rows missing a required value and
    orphaned child rows are quarantined and do not consume an id.
    """
    missing_cols = {
        name: dtype for name, dtype in table.columns.items() if name not in df.columns
    }
    filled = df.withColumns(
        {
            name: F.lit(table.defaults.get(name)).cast(dtype)
            for name, dtype in missing_cols.items()
        }
    )
    projects = None if table == PROJECTS else archive[PROJECTS]
    validated = with_rejection_reason(
        filled.withColumn("id", F.lit(archive.highest_id(table))), table, projects
    )

    is_accepted = F.col("reason").isNull()
    numbered = global_running_sums(
        validated, order, accepted_so_far=is_accepted.cast("int")
    )
    numbered = numbered.withColumn(
        "id", F.when(is_accepted, F.col("id") + F.col("accepted_so_far"))
    )
    archive.set_aside(
        table.name,
        numbered.filter(~is_accepted).select(*table.columns, "reason"),
        list(table.columns),
    )
    inserted = numbered.filter(is_accepted).select(*table.columns)
    archive.stored(table).append(inserted)
    return inserted


def register_manual_files(
    archive: Archive, landed_files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Register valid files that were manually added to project folders as downloaded. Idempotent.

    Partial downloads, whose extension is in ``unfinished_endings``, are quarantined instead.
    """
    manual_files = stage(
        find_manually_added_files(
            archive[FILES], archive[PROJECTS], landed_files, settings
        )
    )
    is_partial = F.col("file_type").isin(*settings.downloads.unfinished_endings)
    partial_files = manual_files.filter(is_partial).select(
        "project_id", "file_name", F.lit("unfinished").alias("reason")
    )
    archive.set_aside(
        "unfinished_downloads", partial_files, ["project_id", "file_name"]
    )
    return append_rows(
        archive, FILES, manual_files.filter(~is_partial), ["project_id", "file_name"]
    )
