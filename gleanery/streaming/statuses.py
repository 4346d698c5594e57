"""Streaming jobs over the status update log."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.integrity import join_projects
from gleanery.functions.statuses import validate_status
from gleanery.functions.times import to_microseconds, time_slot
from gleanery.operators.joins import skew_join, union_all
from gleanery.operators.picks import last_per_key
from gleanery.schemas import FETCH_LOG, FILES, PROJECTS, STATUS_UPDATES
from gleanery.storage.scratch import stage
from gleanery.storage.tables import StoredTable
from gleanery.streaming.runner import Batch, StreamJob
from gleanery.streaming.upserts import UpsertTable, highest_wins


class StatusCountStream(StreamJob):
    """Maintains a live copy of the archive's files table and its counts per repository and status.

    Both are initialised when the stream first starts. Each batch then updates the counts incrementally,
    without recounting the table. The copy is bucketed by id range, since files are downloaded roughly in
    id order, and a batch reads only the buckets that contain its files.
    """

    name = "status_counts"
    inputs = (STATUS_UPDATES,)
    _ID_BITS_PER_RUN = 18
    _BUCKETS = 2**14

    @cached_property
    def files(self) -> UpsertTable:
        """The live files table, with each file's ``repository_id`` and the ``last_seq`` applied to it."""
        bucket = F.pmod(F.shiftright("id", self._ID_BITS_PER_RUN), F.lit(self._BUCKETS))
        return UpsertTable(
            self.archive.result("live_files", bucket),
            highest_wins(["id"], ["last_seq"]),
        )

    @cached_property
    def _counts(self) -> StoredTable:
        return self.archive.result(self.name)

    def transform(self, updates: DataFrame) -> DataFrame:
        return updates.select(
            F.col("file_id").alias("id"), "seq", F.col("status").alias("new_status")
        )

    def create_tables(self, empty_batch: DataFrame) -> None:
        files = join_projects(
            self.archive[FILES], self.archive[PROJECTS], "repository_id", how="left"
        )
        initial_files = files.select(
            *FILES.columns,
            "repository_id",
            F.lit(None).cast("bigint").alias("last_seq")
        )
        self.files.stored.replace(initial_files, "start")
        self._counts.replace(
            self._summed(self._counted(self.files.read(), +1)), "start"
        )

    def store(self, batch: Batch) -> None:
        """Write the counts before the files, so a replay finds either the counts committed or the files unchanged."""
        latest_updates = last_per_key(batch.rows, ["id"], ["seq"])
        matched_files = self.files.read(matching=latest_updates.select("id")).join(
            latest_updates, "id"
        )
        before = stage(matched_files.filter("last_seq IS NULL OR seq > last_seq"))
        after = before.withColumns(
            {"status": F.col("new_status"), "last_seq": F.col("seq")}
        ).drop("new_status", "seq")
        updated_counts = self._summed(
            self._counts.read(), self._counted(before, -1), self._counted(after, +1)
        )
        self._counts.replace(updated_counts, batch.label)
        self.files.upsert(after, batch.label)

    def result(self) -> DataFrame:
        return self._counts.read()

    @staticmethod
    def _counted(files: DataFrame, sign: int) -> DataFrame:
        return files.filter("repository_id IS NOT NULL").select(
            "repository_id",
            validate_status(F.col("status")).alias("status"),
            F.lit(sign).alias("files"),
            F.when(F.col("last_seq").isNull(), 0)
            .otherwise(sign)
            .alias("updated_files"),
        )

    @staticmethod
    def _summed(*counts: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("files", "updated_files"))
        return (
            union_all(counts)
            .groupBy("repository_id", "status")
            .agg(*totals)
            .filter("files > 0")
        )


class UnrecordedDownloadStream(StreamJob):
    """Tracks downloads of catalogue files that have no status update within 15 minutes of their start.

    An outer stream-stream join would need watermarks, drop late rows and delay the newest starts.
    Instead, a start is reported immediately and marked as recorded when its update arrives. Only a file's
    first and last update in each 15-minute slot are stored. These suffice to resolve every start, so matching is an
    equi-join on two slots however many updates a file has. Starts and slots are partitioned by day, and a batch
    reads only the matching partitions and merges only its own files' slots.
    """

    name = "unrecorded_downloads"
    inputs = (FETCH_LOG, STATUS_UPDATES)
    _START = ("download_id", "file_id", "source", "started_at")
    _GRACE = timedelta(minutes=15)

    @cached_property
    def _starts(self) -> UpsertTable:
        return UpsertTable(
            self._by_day(self.name), highest_wins(["download_id"], ["is_recorded"])
        )

    @cached_property
    def _slots(self) -> UpsertTable:
        def merge_slot_bounds(slots: DataFrame) -> DataFrame:
            return slots.groupBy("file_id", "slot").agg(
                F.min("first").alias("first"), F.max("last").alias("last")
            )

        return UpsertTable(self._by_day("status_write_slots"), merge_slot_bounds)

    def transform(self, attempts: DataFrame, updates: DataFrame) -> DataFrame:
        starts = attempts.filter("attempt = 1 AND file_id IS NOT NULL").select(
            *self._START
        )
        return union_all([starts, updates.select("file_id", "updated_at")])

    def create_tables(self, empty_batch: DataFrame) -> None:
        self._starts.stored.create(self._marked(empty_batch, False).schema)

    def store(self, batch: Batch) -> None:
        update_bounds = (
            F.unix_micros("updated_at").alias(bound) for bound in ("first", "last")
        )
        updates = batch.rows.select(
            "file_id", self._slot("updated_at").alias("slot"), *update_bounds
        )
        new_slots = stage(self._slots.merge(updates.filter("slot IS NOT NULL")))
        self._slots.upsert(new_slots, batch.label)

        new_starts = (
            batch.rows.filter("download_id IS NOT NULL").select(*self._START).distinct()
        )
        candidate_slots = self._slots.read(
            self._two_slots(new_starts, self._slot("started_at")).select(
                "file_id", "slot"
            )
        )
        unrecorded = new_starts.join(
            self._recorded(new_starts, candidate_slots), "download_id", "left_anti"
        )
        candidate_starts = self._starts.read(
            self._two_slots(new_slots, F.col("slot") - 1).select("file_id", "slot")
        )
        newly_recorded = self._recorded(
            candidate_starts.filter("NOT is_recorded"), new_slots
        ).distinct()
        self._starts.upsert(
            self._marked(unrecorded, False).union(self._marked(newly_recorded, True)),
            batch.label,
        )

    def result(self) -> DataFrame:
        return self._starts.read().filter("NOT is_recorded").select(*self._START)

    def _by_day(self, table_name: str) -> StoredTable:
        return self.archive.result(
            table_name, F.floor(F.col("slot") / (timedelta(days=1) // self._GRACE))
        )

    @staticmethod
    def _two_slots(rows: DataFrame, first_slot: Column) -> DataFrame:
        return rows.withColumn("slot", F.explode(F.array(first_slot, first_slot + 1)))

    def _slot(self, timestamp_column: str) -> Column:
        return time_slot(timestamp_column, self._GRACE)

    def _marked(self, starts: DataFrame, is_recorded: bool) -> DataFrame:
        slot = self._slot("started_at").alias("slot")
        return starts.select(
            *self._START, slot, F.lit(is_recorded).alias("is_recorded")
        )

    def _recorded(self, starts: DataFrame, slots: DataFrame) -> DataFrame:
        """Return the starts with an update in ``slots`` within their grace period. The result may contain duplicates."""
        start_micros = F.unix_micros("started_at")
        probes = self._two_slots(starts, self._slot("started_at"))
        within_grace_period = (F.col("last") >= start_micros) & (
            F.col("first") <= start_micros + to_microseconds(self._GRACE)
        )
        return (
            skew_join(probes, slots, ["file_id", "slot"])
            .filter(within_grace_period)
            .select(*self._START)
        )
