"""CSV exports published at a fixed path for external tools to read."""

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gleanery.storage.folders import Folder
from gleanery.storage.tables import empty_table

# RFC 4180 style, preserving every character. Spark's defaults would trim fields, escape quotes with a backslash, write
# '' as two quotes and drop NULs. Records end in a line feed because, with any other separator, Spark also rewrites
# line breaks inside fields.
CSV_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_EXPORT_FILE_PATTERN = re.compile(r"_SUCCESS|part-[0-9]+-.*\.csv")


class CsvExport:
    """A folder dedicated to the part files of a single CSV export.

    A new export is written to a staging folder and moved into place once complete, so readers never see mixed versions.
    The previous export is retained in the hidden sibling folder ``.NAME.versions``.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def replace(self, rows: DataFrame) -> None:
        """Replace the export with ``rows``. Raise ``FileExistsError`` if the folder contains unrelated files."""
        if unexpected_files := [
            name
            for name in self.folder.names()
            if not _EXPORT_FILE_PATTERN.fullmatch(name)
        ]:
            raise FileExistsError(
                f"{self.folder.path} holds {unexpected_files[0]}, which is no part of an export"
            )
        if self.folder.is_file():
            raise FileExistsError(
                f"{self.folder.path} is a file, and an export is a folder"
            )
        parent, _, name = self.folder.url().rpartition("/")
        versions_folder = Folder(self.folder.spark, f"{parent}/.{name}.versions")
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        staging_folder = versions_folder / f"draft-{timestamp}"
        rows.write.options(**CSV_OPTIONS).csv(staging_folder.path)
        if self.folder.has(""):
            self.folder.move_to(versions_folder / f"until-{timestamp}")
        staging_folder.move_to(self.folder)

    def read(self, schema: StructType) -> DataFrame:
        """Read the export, or return an empty DataFrame if it is missing. CSV can't tell null from '', so both read as ''."""
        if not self.folder.has(""):
            return empty_table(self.folder.spark, schema)
        return (
            self.folder.spark.read.options(**CSV_OPTIONS)
            .csv(self.folder.path, schema)
            .fillna("")
        )
