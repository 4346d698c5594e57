"""The command line: one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.catalog.overview import catalog_statistics, short_name
from gleanery.catalog.rows import build_numbered_entries, build_project_rows
from gleanery.downloads.settlement import build_download_queue
from gleanery.models.analysis_projects import score_projects, train_analysis_model
from gleanery.models.download_failures import score_queue, train_failure_model
from gleanery.operators.joins import union_all
from gleanery.plans.append import register_manual_files
from gleanery.plans.compact import compact_catalog
from gleanery.plans.export import export_catalog, export_table
from gleanery.plans.harvest import Harvest
from gleanery.plans.ingest import ingest_landing_folder
from gleanery.plans.load import load_file_urls, load_catalog
from gleanery.plans.merge import merge_catalog, merge_projects
from gleanery.plans.staging import check_saved_files
from gleanery.plans.statuses import (
    apply_status_updates,
    resume_downloads,
    settle_manual_downloads,
)
from gleanery.queries import QUERIES
from gleanery.schemas import (
    CATALOG_TABLES,
    FETCH_LOG,
    FILE_ADDRESSES,
    FILES,
    KEYWORDS,
    LANDED_FILES,
    PROJECTS,
    STATUS_UPDATES,
)
from gleanery.session import build_session
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.disk import scan_download_folder
from gleanery.sources.records import (
    ALL_SOURCES,
    build_canonical_records,
    harvest_sources,
)
from gleanery.sources.tables import TableFolder
from gleanery.storage.exports import CsvExport
from gleanery.storage.folders import Folder
from gleanery.storage.scratch import scratch_scope
from gleanery.streaming.attempts import OutcomeStream, RateLimitStream, SessionStream
from gleanery.streaming.metadata import DatasetStream, StudyStream
from gleanery.streaming.statuses import StatusCountStream, UnrecordedDownloadStream

SOURCES = {**{source.name: (source,) for source in ALL_SOURCES}, "both": ALL_SOURCES}
TABLES = {short_name(table): table for table in CATALOG_TABLES}
STREAMS = {
    job.name: job
    for job in (
        DatasetStream,
        StudyStream,
        OutcomeStream,
        RateLimitStream,
        SessionStream,
        StatusCountStream,
        UnrecordedDownloadStream,
    )
}


class Commands:
    """The subcommands. Each returns a small summary to print, or nothing."""

    def __init__(self, spark: SparkSession, arguments: argparse.Namespace):
        self.spark = spark
        self.arguments = arguments
        self.settings = (
            Settings.from_json(arguments.settings.read_text())
            if arguments.settings
            else DEFAULTS
        )

    @cached_property
    def archive(self) -> Archive:
        return Archive(self.spark, self.arguments.archive).create_tables()

    @property
    def data(self) -> TableFolder:
        return TableFolder(self.spark, self.arguments.data)

    def ingest(self) -> DataFrame:
        """Load a landing folder of JSON-lines responses into the archive's response tables."""
        return ingest_landing_folder(self.archive, self.arguments.landing)

    def harvest(self) -> DataFrame:
        """Append the landed projects to the catalogue, export it and print its statistics."""
        run_id = self.arguments.run_id or f"{datetime.now(UTC):%Y%m%d-%H%M%S}"
        print(f"If this harvest stops, continue it with --run-id {run_id}")
        sources = SOURCES[self.arguments.source]
        download = not self.arguments.no_download
        Harvest(
            self.archive, self.data, run_id, sources, download, self.settings
        ).run().show()
        return self.stats()

    def stats(self) -> DataFrame:
        """Print the catalogue's statistics."""
        return catalog_statistics(self.archive)

    def export(self) -> DataFrame:
        """Export the catalogue, or one of its tables, as CSV and print the statistics."""
        if self.arguments.table:
            table, path = TABLES[self.arguments.table], self.arguments.to
            targets = {
                table: (
                    CsvExport(Folder(self.spark, path))
                    if path
                    else self.archive.export(table)
                )
            }
            counts = {table: export_table(self.archive[table], targets[table])}
        else:
            targets = {table: self.archive.export(table) for table in CATALOG_TABLES}
            counts = export_catalog(self.archive, self.archive)
        for table, count in counts.items():
            print(
                f"{table.name}: {count} rows in {targets[table].folder.path}"
                if count
                else f"{table.name}: empty"
            )
        return self.stats()

    def resume(self) -> DataFrame:
        """Settle the pending files from the download folder and the attempt log."""
        decisions = resume_downloads(
            self.archive, self.data[FETCH_LOG], self.data[LANDED_FILES], self.settings
        )
        return decisions.groupBy("decided_by").count()

    def apply_statuses(self) -> DataFrame:
        """Apply the log of status writes to the files table."""
        return (
            apply_status_updates(self.archive, self.data[STATUS_UPDATES])
            .groupBy("changed")
            .count()
        )

    def load(self) -> DataFrame:
        """Load an existing catalogue into a new archive, under the catalogue's constraints."""
        tally = load_catalog(
            self.archive, {table: self.data.as_found(table) for table in CATALOG_TABLES}
        )
        if FILE_ADDRESSES in self.data:
            load_file_urls(self.archive, self.data[FILE_ADDRESSES])
        return tally

    def merge(self) -> DataFrame:
        """Merge the landed projects into the catalogue, updating known ones."""
        landed = self.spark, self.data, SOURCES[self.arguments.source], self.settings
        if not self.arguments.children:
            incoming = build_project_rows(
                build_numbered_entries(
                    build_canonical_records(*landed), [PROJECTS], self.settings
                )
            )
            return merge_projects(self.archive, incoming).groupBy("action").count()
        entries = build_numbered_entries(
            harvest_sources(*landed).records, CATALOG_TABLES, self.settings
        )
        merged = merge_catalog(self.archive, entries).items()
        return union_all(
            rows.groupBy(F.lit(table.name).alias("table"), "action").count()
            for table, rows in merged
        )

    def compact(self) -> DataFrame:
        """Merge the duplicate projects that repeated harvests appended."""
        return compact_catalog(self.archive).agg(
            F.sum("copies").alias("before"), F.count("*").alias("after")
        )

    def check_files(self) -> DataFrame:
        """Store a download folder as the table landed_files, and list its spoilt files for a new download."""
        files = scan_download_folder(self.spark, self.arguments.folder, self.settings)
        self.archive.stored(LANDED_FILES).replace(files)
        return (
            check_saved_files(self.archive, self.archive[LANDED_FILES], self.settings)
            .groupBy("verdict")
            .count()
        )

    def register_files(self) -> DataFrame:
        """Add the files that were put into project folders by hand to the catalogue."""
        return (
            register_manual_files(self.archive, self.data[LANDED_FILES], self.settings)
            .groupBy()
            .count()
        )

    def settle_manual(self) -> DataFrame:
        """Record refused files as downloaded where a sound copy was fetched by hand."""
        return (
            settle_manual_downloads(
                self.archive, self.data[LANDED_FILES], self.settings
            )
            .groupBy("verdict")
            .count()
        )

    def queue(self) -> None:
        """Print or save the downloads that the archive's catalogue still calls for."""
        catalog = self.archive.create_tables(FILE_ADDRESSES)
        due = build_download_queue(
            catalog, self.data[FETCH_LOG], self.data[LANDED_FILES], self.settings
        )
        self._deliver(score_queue(catalog, due) if self.arguments.scored else due)

    def score(self) -> None:
        """Print or save each project's probability of holding analysis files, by the saved model."""
        self._deliver(
            score_projects(self.archive, self.archive[PROJECTS], self.archive[KEYWORDS])
        )

    def train(self) -> None:
        """Train and save the analysis-project model and the download-failure model."""
        archive = self.archive
        train_analysis_model(
            archive, archive[PROJECTS], archive[FILES], archive[KEYWORDS], self.settings
        )
        train_failure_model(archive, self.data[FETCH_LOG])

    def stream(self) -> None:
        """Start or resume a streaming job, and print or save its table once it has caught up."""
        job = STREAMS[self.arguments.name](self.archive, self.settings)
        job.start(
            self.data, self.arguments.every, self.arguments.files_per_batch
        ).awaitTermination()
        self._deliver(job.result())

    def query(self) -> None:
        """Run a report, or try a job in a scratch archive, and print or save the result."""
        function = QUERIES[self.arguments.name]
        options = (
            {"settings": self.settings}
            if "settings" in signature(function).parameters
            else {}
        )
        self._deliver(function(self.spark, self.arguments.data, **options))

    def _deliver(self, result: DataFrame) -> None:
        if self.arguments.to:
            result.write.parquet(self.arguments.to)
        else:
            result.show(self.arguments.rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="gleanery", description="Catalogue jobs over harvested repository data."
    )
    parser.add_argument(
        "--master", help="Spark master url; leave it out under spark-submit"
    )
    parser.add_argument(
        "--settings",
        type=Path,
        help="JSON file that overrides hosts, limits and word lists",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run, archive: bool = True, data: bool = True
    ) -> argparse.ArgumentParser:
        added = subcommands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if archive:
            added.add_argument(
                "--archive",
                required=True,
                help="folder of the catalogue and all other outputs",
            )
        if data:
            added.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        return added

    command(Commands.ingest, data=False).add_argument(
        "--landing", required=True, help="folder with a folder per table"
    )

    harvest = command(Commands.harvest)
    harvest.add_argument("--source", choices=SOURCES, default="both")
    harvest.add_argument(
        "--no-download",
        action="store_true",
        help="leave every file in its starting status",
    )
    harvest.add_argument(
        "--run-id", help="name of the run; give that of a stopped run to finish it"
    )

    command(Commands.stats, data=False)

    export = command(Commands.export, data=False)
    export.add_argument("--table", choices=TABLES, help="export only this table")
    export.add_argument(
        "--to", help="folder for the export of --table, instead of the archive"
    )

    command(Commands.resume)
    command(Commands.apply_statuses)
    command(Commands.load)
    merge = command(Commands.merge)
    merge.add_argument("--source", choices=SOURCES, default="both")
    merge.add_argument(
        "--children",
        action="store_true",
        help="merge files, keywords, persons and licences too",
    )
    command(Commands.compact, data=False)
    command(Commands.check_files, data=False).add_argument(
        "--folder", required=True, help="the download folder"
    )
    command(Commands.register_files)
    command(Commands.settle_manual)
    command(Commands.train)
    score = command(Commands.score, data=False)

    queue = command(Commands.queue)
    queue.add_argument(
        "--scored",
        action="store_true",
        help="add the saved model's risk of failing if started now",
    )

    stream = command(Commands.stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up once",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="most input files to take in one micro-batch",
    )

    query = command(Commands.query, archive=False)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )

    for with_result in (score, queue, stream, query):
        with_result.add_argument(
            "--to", help="new folder for the whole result, as Parquet"
        )
        with_result.add_argument(
            "--rows", type=int, default=50, help="rows to print without --to"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and remove the scratch tables that it made."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if arguments.run is Commands.export and arguments.to and not arguments.table:
        parser.error("--to needs --table")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("gleanery").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    with scratch_scope():
        summary = arguments.run(Commands(spark, arguments))
        if summary is not None:
            summary.show(1000, truncate=False)
