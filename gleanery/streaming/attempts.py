"""Streaming aggregations of the download attempt log: outcomes, error rates and sessions."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.downloads.outcomes import outcome_aggregates
from gleanery.downloads.verdicts import with_verdict
from gleanery.functions.statuses import attempt_failed
from gleanery.functions.times import to_microseconds, time_slot
from gleanery.operators.intervals import sessionize_intervals
from gleanery.schemas import FETCH_LOG
from gleanery.settings import DEFAULTS, Settings
from gleanery.storage.scratch import stage
from gleanery.streaming.runner import Batch, StreamJob
from gleanery.streaming.upserts import UpsertTable
from gleanery.vocabulary import FAILED_SERVER

_DAY = timedelta(days=1)

# Duplicates of an attempt share its start time, so they always fall in the same day partition.
_DEDUP_KEY = [*FETCH_LOG.key, "started_at"]


class AttemptStream(StreamJob):
    """Base class for aggregations that count each attempt once, however late its duplicates arrive.

    Seen attempts are partitioned by day, and each batch is deduplicated against only the matching partitions. A
    partial aggregate of its new attempts is appended, so Spark holds no state and no watermark drops rows.
    """

    inputs = (FETCH_LOG,)

    def __init__(self, archive: Archive, settings: Settings = DEFAULTS):
        super().__init__(archive, settings)
        self.table = UpsertTable(archive.result(self.name), self.merge)
        self.seen = UpsertTable(
            archive.result(f"{self.name}_seen", time_slot("started_at", _DAY)),
            lambda rows: rows,
        )

    @abstractmethod
    def summarise(self, attempts: DataFrame) -> DataFrame:
        """Compute a partial aggregate of deduplicated attempts."""

    @abstractmethod
    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge partial aggregates computed from disjoint sets of attempts."""

    def create_tables(self, empty_batch: DataFrame) -> None:
        self.table.stored.create(self.summarise(empty_batch).schema)
        self.seen.stored.create(empty_batch.select(_DEDUP_KEY).schema)

    def store(self, batch: Batch) -> None:
        """Write the aggregate before the seen keys, so a replay finds either it committed or the same attempts unseen."""
        seen_keys = self.seen.read(matching=batch.rows.select(_DEDUP_KEY))
        new_attempts = stage(
            batch.rows.distinct().join(seen_keys, _DEDUP_KEY, "left_anti")
        )
        self.table.upsert(self.summarise(new_attempts), batch.label)
        self.seen.upsert(new_attempts.select(_DEDUP_KEY), batch.label)

    def result(self) -> DataFrame:
        return self.table.read()


class OutcomeStream(AttemptStream):
    """Tracks the status of each download, correcting it whenever an earlier attempt arrives late."""

    name = "download_outcomes"

    def transform(self, attempts: DataFrame) -> DataFrame:
        return with_verdict(attempts, self.settings).select(*_DEDUP_KEY, "verdict")

    def summarise(self, attempts: DataFrame) -> DataFrame:
        return attempts.groupBy("download_id").agg(
            *outcome_aggregates(self.settings), F.count("*").alias("attempts")
        )

    def merge(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("download_id").agg(
            F.coalesce(
                F.min_by("status", "deciding_attempt"), F.lit(FAILED_SERVER)
            ).alias("status"),
            F.min("deciding_attempt").alias("deciding_attempt"),
            *_build_sum_columns("attempts"),
        )


class RateLimitStream(AttemptStream):
    """Counts attempts, rate-limited requests and errors per source in one-hour windows that slide every 15 minutes."""

    name = "rate_limits"

    def transform(self, attempts: DataFrame) -> DataFrame:
        return attempts.select(
            *_DEDUP_KEY, "source", "http_status", "net_error", "bytes_read"
        )

    def summarise(self, attempts: DataFrame) -> DataFrame:
        windowed_attempts = attempts.withColumn(
            "window_start", F.window("started_at", "1 hour", "15 minutes")["start"]
        )
        return windowed_attempts.groupBy("source", "window_start").agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("http_status") == 429).alias("rate_limited"),
            F.count_if(F.col("http_status") == 503).alias("unavailable"),
            F.count_if("net_error").alias("net_errors"),
            *_build_sum_columns("bytes_read"),
        )

    def merge(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("source", "window_start").agg(
            *_build_sum_columns(*summaries.columns[2:])
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .withColumn("limited_share", F.col("rate_limited") / F.col("attempts"))
        )


class SessionStream(AttemptStream):
    """Groups attempts into sessions per project folder, with a ten-minute inactivity gap.

    Without a watermark, Spark's session windows emit all sessions with every batch. Instead, each batch stores its
    own partial sessions, and merging combines those within the gap. Partial sessions that start in the same ten-minute
    slot always merge, so they are pre-aggregated and a hot key needs only one row per slot to be sorted.
    """

    name = "download_sessions"
    _FOLDER = ("source", "project_folder")
    _MAX_GAP = timedelta(minutes=10)

    def transform(self, attempts: DataFrame) -> DataFrame:
        return attempts.select(
            *_DEDUP_KEY,
            *self._FOLDER,
            "bytes_read",
            attempt_failed().cast("int").alias("failures"),
        )

    def summarise(self, attempts: DataFrame) -> DataFrame:
        started_at = F.col("started_at")
        return self.merge(
            attempts.withColumns(
                {
                    "session_start": started_at,
                    "session_end": started_at,
                    "attempts": F.lit(1),
                }
            )
        )

    def merge(self, summaries: DataFrame) -> DataFrame:
        slots = self._summed(summaries, time_slot("session_start", self._MAX_GAP))
        bounds = F.unix_micros("session_start"), F.unix_micros("session_end")
        return self._summed(
            sessionize_intervals(
                slots, self._FOLDER, *bounds, to_microseconds(self._MAX_GAP)
            ),
            F.col("stretch"),
        )

    def _summed(self, partial_sessions: DataFrame, group_key: Column) -> DataFrame:
        bounds = F.min("session_start").alias("session_start"), F.max(
            "session_end"
        ).alias("session_end")
        grouped = partial_sessions.groupBy(*self._FOLDER, group_key.alias("part"))
        return grouped.agg(
            *bounds, *_build_sum_columns("attempts", "failures", "bytes_read")
        ).drop("part")


def _build_sum_columns(*column_names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in column_names]
