"""Gapless ids in a given order, without moving all rows to a single partition.

Rows are range-partitioned by the sort order and counted within each partition. Once that is materialized,
the partition totals, one row per shuffle partition, convert the local counts to global ones. Materializing
is required: range boundaries come from a sample and would differ between two evaluations.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.storage.scratch import stage


def running_sums_within_partitions(
    rows: DataFrame,
    order: Sequence[Column | str],
    sizes: Mapping[str, Column],
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return ``columns`` with a running sum of each of ``sizes`` per range partition. Materialize it before use.

    Range sampling evaluates the input a second time, so derive expensive ``columns`` here, after the shuffle.

    A window function would add another shuffle. Instead, a row of size ``n`` is exploded into ``n + 1`` rows,
    which are counted with a monotonically increasing id, so sizes must be counts of elements in the row.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    row_id = F.monotonically_increasing_id()
    result = sorted_df.select(
        *columns, F.spark_partition_id().alias("_range"), row_id.alias("_row")
    )
    for name, size in sizes.items():
        exploded = result.withColumn("_left", F.explode(F.sequence(size, F.lit(0))))
        result = exploded.withColumn(name, row_id - F.col("_row")).filter("_left = 0")
    return result.drop("_row", "_left")


def add_partition_offsets(
    materialized_df: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Convert the materialized output of ``running_sums_within_partitions`` to global running sums."""
    totals = materialized_df.groupBy("_range").agg(
        *(F.max(name).alias(name) for name in sum_cols)
    )
    by_partition = {row["_range"]: row for row in totals.collect()}

    def partition_offset(name: str) -> Column:
        sizes = (
            by_partition[index][name] if index in by_partition else 0
            for index in range(max(by_partition, default=0))
        )
        offsets = F.from_json(
            F.lit(json.dumps(list(accumulate(sizes, initial=0)))), "array<bigint>"
        )
        return F.get(offsets, "_range")

    return materialized_df.withColumns(
        {name: F.col(name) + partition_offset(name) for name in sum_cols}
    ).drop("_range")


def global_running_sums(
    rows: DataFrame,
    order: Sequence[Column | str],
    columns: Sequence[Column | str] = ("*",),
    **sizes: Column
) -> DataFrame:
    """Return ``columns`` with a global running sum of each of ``sizes``, including the current row.

    ``order`` must uniquely identify a row. A size of 1 numbers the rows from 1; the size of an array gives
    the global position of the array's last element.
    """
    return add_partition_offsets(
        stage(running_sums_within_partitions(rows, order, sizes, columns)), list(sizes)
    )
