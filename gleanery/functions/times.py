"""UTC time bucketing, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to an integer number of microseconds."""
    return duration // timedelta(microseconds=1)


def time_slot(moment: Column | str, interval: timedelta) -> Column:
    """Return the timestamp's bucket index, counting buckets of length ``interval`` from the Unix epoch."""
    epoch_micros = F.unix_micros(moment)
    interval_micros = F.lit(to_microseconds(interval))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, interval_micros), interval_micros
    )


def slot_start(slot: Column, interval: timedelta) -> Column:
    """Return the start timestamp of a ``time_slot`` bucket."""
    return F.timestamp_micros(slot * to_microseconds(interval))


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(time_slot(moment, timedelta(days=1)).cast("int"))
