"""DataFrame helpers shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.tasks import to_utf8
from gleanery.operators.joins import skew_join, unique_column_name

# Broadcast threshold in cells (rows times columns) for tables of numbers and digests.
BROADCAST_CELLS = 2_000_000


def fingerprint(value: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle in place of a string or binary value. Null is treated as empty."""
    return F.unhex(F.sha2(to_utf8(value), 256))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand the struct's fields into top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name("_fields", rows)
    struct_df = rows.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join wide rows to a staged lookup table of fixed-width columns.

    The lookup table is counted and, if small enough, broadcast to avoid shuffling the wide rows.
    Otherwise both sides are shuffled in a skew join that splits hot keys.
    """
    if lookup_df.count() * len(lookup_df.columns) <= BROADCAST_CELLS:
        return rows.join(F.broadcast(lookup_df), list(join_keys), how)
    return skew_join(rows, lookup_df, join_keys, how)


def top_n_per_key(
    rows: DataFrame, key: Column | str, order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key with their ``rank``. For counts up to 1000, Spark limits before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= count)


def take_smallest(
    rows: DataFrame, number: Column, count: int, *tiebreakers: str
) -> DataFrame:
    """Return the ``count`` rows with the lowest ``number``, ordered by it and then by ``tiebreakers``.

    A plain limit would send ``count`` rows from every task to a single task. Large tables are therefore prefiltered
    at an approximate quantile, padded so that enough rows remain despite the approximation error.
    """
    n_rows, accuracy = rows.count(), 10_000
    if n_rows > 100 * count:
        (cutoff,) = rows.agg(
            F.percentile_approx(number, count / n_rows + 2 / accuracy, accuracy)
        ).first()
        rows = rows.filter(number <= cutoff)
    return rows.orderBy(number, *tiebreakers).limit(count)
