"""Gap-based sessionization of intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Add ``stretch``, a per-key session id that increments after each gap larger than ``max_gap``.

    Each key's intervals are sorted in a single task, so pass time buckets, whose count is bounded by
    the time range, rather than individual events.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("_after_gap", start - max_previous_end > max_gap)
    return flagged.withColumn("stretch", F.count_if("_after_gap").over(window)).drop(
        "_after_gap"
    )
