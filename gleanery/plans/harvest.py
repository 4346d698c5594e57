"""The harvest job, which transforms landed responses into new rows in all five catalogue tables."""

import json
import logging
from collections.abc import Sequence
from functools import cached_property, partial
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.catalog.rows import (
    DISCOVERY_ORDER,
    build_address_rows,
    build_child_rows,
    counter_column_name,
    catalog_entry_columns,
    build_project_rows,
    row_counts,
)
from gleanery.concurrency import run_concurrently, together
from gleanery.downloads.settlement import with_download_status
from gleanery.operators.numbering import (
    add_partition_offsets,
    running_sums_within_partitions,
)
from gleanery.plans.export import export_catalog
from gleanery.schemas import (
    CATALOG_TABLES,
    CHILD_TABLES,
    FETCH_LOG,
    FILE_ADDRESSES,
    FILES,
    LANDED_FILES,
    PROJECTS,
    Table,
)
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.feed import OPEN_ACCESS
from gleanery.sources.records import ALL_SOURCES, Source, harvest_sources
from gleanery.sources.tables import TableProvider
from gleanery.storage.scratch import scratch_scope
from gleanery.storage.tables import StoredTable, validate_label

logger = logging.getLogger(__name__)

# Project columns needed to build file paths.
_FOLDER_COLUMNS = ("repository_id", "download_project_folder")


class Harvest:
    """A single run that appends projects from the given sources, in source order, to the archive's catalogue.

    Rows are not deduplicated against existing projects; ``merge_projects`` and ``compact_catalog`` do that.
    With ``download`` disabled, every file keeps its initial status and neither the fetch log nor the
    download folder is read. File URLs are written to the table ``file_addresses`` for later downloads.

    Progress is checkpointed in the archive under ``run_id``. The numbered entries are persisted first and every
    later write is labelled with the run, so a restarted run performs only the remaining steps and assigns the
    same ids, even if more responses have landed in the meantime.
    """

    def __init__(
        self,
        archive: Archive,
        landed: TableProvider,
        run_id: str,
        sources: Sequence[Source] = ALL_SOURCES,
        download: bool = True,
        settings: Settings = DEFAULTS,
    ):
        validate_label(run_id)
        if not run_id or not sources:
            raise ValueError("a harvest needs a run id and at least one source")
        self.archive = archive
        self.landed = landed
        self.run_id = run_id
        self.sources = sources
        self.download = download
        self.settings = settings
        self._label = f"harvest-{run_id}"
        self._progress = archive.folder / "runs" / run_id
        self._entries = StoredTable(self._progress / "entries")
        self._register()

    def run(self, export: bool = True) -> DataFrame:
        """Run or resume the harvest and return its ``report``."""
        if not self._progress.has("finished"):
            self.write_tables(CHILD_TABLES)
            if export:
                export_catalog(self.archive, self.archive, self._label)
            insert_counts = [row.asDict() for row in self.report().collect()]
            self._progress.publish_text("finished", json.dumps(insert_counts))
            logger.info("harvest %s inserted %s", self.run_id, insert_counts)
        return self.report()

    def write_tables(self, child_tables: Sequence[Table]) -> None:
        """Write the projects before the given child tables, so that child rows are never orphaned."""
        entries = self._numbered
        project_offset = self._id_offset(PROJECTS)
        self.archive.stored(PROJECTS).append(
            build_project_rows(entries, project_offset), self._label
        )

        def write_child_table(table: Table) -> None:
            child_df = build_child_rows(
                entries, table, self._id_offset(table), project_offset, _FOLDER_COLUMNS
            )
            if not self.archive.stored(table).has_finished(self._label):
                needs_status = table == FILES and self.download
                output_df = (
                    with_download_status(child_df, *self._downloads(), self.settings)
                    if needs_status
                    else child_df
                )
                self.archive.stored(table).append(
                    output_df.select(*table.columns), self._label
                )
            if table == FILES:
                self.archive.stored(FILE_ADDRESSES).append(
                    build_address_rows(child_df), self._label
                )

        run_concurrently(self.archive.spark, child_tables, write_child_table)

    def report(self) -> DataFrame:
        """Return per-source counts of the projects, files and open-access (class A) projects that the run inserts."""
        self._stage()
        return (
            self._entries.read()
            .groupBy("source")
            .agg(
                F.count("*").alias("projects"),
                F.sum(F.size(FILES.name)).alias("files"),
                F.count_if(F.col("access_class") == OPEN_ACCESS).alias(
                    "class_a_projects"
                ),
            )
        )

    def _register(self) -> None:
        """Note the run's options, and refuse to continue a run that was started with others."""
        self.archive.create_tables(*CATALOG_TABLES, FILE_ADDRESSES)
        options = json.dumps(
            {
                "sources": [source.name for source in self.sources],
                "download": self.download,
            }
        )
        if not self._progress.has("options"):
            self._progress.publish_text("options", options)
        elif (saved_options := self._progress.read_text("options")) != options:
            raise ValueError(f"harvest {self.run_id} was started with {saved_options}")

    def _stage(self) -> None:
        """Read the sources, quarantine their rejected responses and persist the run's entries."""
        if self._progress.has("staged"):
            return
        spark = self.archive.spark
        with scratch_scope():
            harvested = harvest_sources(spark, self.landed, self.sources, self.settings)
            columns = catalog_entry_columns(CATALOG_TABLES, self.settings)
            entries = running_sums_within_partitions(
                harvested.records, DISCOVERY_ORDER, row_counts(CATALOG_TABLES), columns
            )
            writes = [(self._entries, entries)]
            writes += [
                (self.archive.quarantine(name), df)
                for name, df in harvested.rejects.items()
            ]
            together(
                spark, *(partial(table.append, df, self._label) for table, df in writes)
            )
        self._progress.publish_text("staged", "")

    @cached_property
    def _numbered(self) -> DataFrame:
        self._stage()
        return add_partition_offsets(
            self._entries.read(),
            [counter_column_name(table) for table in CATALOG_TABLES],
        )

    def _downloads(self) -> tuple[DataFrame, DataFrame]:
        """Return the download attempts and landed files that may belong to this run's sources."""
        attempts = self.landed[FETCH_LOG]
        landed_files = self.landed[LANDED_FILES]
        path_prefix, url_prefix = map(
            commonprefix,
            zip(*(source.download_prefixes(self.settings) for source in self.sources)),
        )
        if url_prefix:
            download_ids = (
                attempts.filter(F.col("file_url").startswith(url_prefix))
                .select("download_id")
                .distinct()
            )
            attempts = attempts.join(download_ids, "download_id", "left_semi")
        return attempts, landed_files.filter(F.col("path").startswith(path_prefix))

    def _id_offset(self, table: Table) -> int:
        """Return the id preceding this run's first row in the table, whether or not it has been written yet."""
        stored_table = self.archive.stored(table)
        if stored_table.has_finished(self._label):
            return (
                stored_table.rows_written(self._label).agg(F.min("id") - 1).first()[0]
                or 0
            )
        return self.archive.highest_id(table)
