"""Order-dependent calculations per key that never sort all of a key's rows in one task.

Each takes a *sequence column*: an integer column such as a row id, sequence number or page number. A key's
rows are split into blocks of ``block_size`` sequence values and processed block by block. Only one row
per block takes part in the cross-block step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.joins import skew_join

BLOCK_SIZE = 2**14


def _with_block(df: DataFrame, sequence_col: str, block_size: int) -> DataFrame:
    return df.withColumn(
        "_block", F.call_function("div", F.col(sequence_col), F.lit(block_size))
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    value: Column | str,
    output_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``output_col``, the lag of ``value`` per key ordered by ``sequence_col``; null in each key's first row."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(sequence_col)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = _with_block(df, sequence_col, block_size).withColumns(
        {
            output_col: F.lag(value).over(block_window),
            "_opens_block": F.row_number().over(block_window) == 1,
            "_block_end": F.last(value).over(full_block_window),
        }
    )
    is_block_start = F.col("_opens_block")
    cross_block_window = Window.partitionBy(
        *keys, F.when(~is_block_start, F.col("_block"))
    ).orderBy(sequence_col)
    previous = F.when(
        is_block_start, F.lag("_block_end").over(cross_block_window)
    ).otherwise(F.col(output_col))
    return lagged.withColumn(output_col, previous).drop(
        "_block", "_opens_block", "_block_end"
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``output_col``, the running sum of ``value`` per key, including the current row.

    The first column of ``order`` is the sequence column. Keys and values must not be null.
    """
    with_blocks = _with_block(df, order[0], block_size)
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_blocks.groupBy(*keys, "_block")
        .agg(F.sum(value).alias("_total"))
        .select(
            *keys, "_block", F.sum("_total").over(prior_blocks_window).alias("_carried")
        )
        .filter(F.col("_carried") != 0)
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = with_blocks.withColumn(output_col, F.sum(value).over(running_window))
    total = F.col(output_col) + F.coalesce("_carried", F.lit(0))
    return (
        local_sums.join(offsets, [*keys, "_block"], "left")
        .withColumn(output_col, total)
        .drop("_block", "_carried")
    )


def take_contiguous_pages(
    pages: DataFrame,
    key: str,
    page_col: str,
    first_page: int,
    is_valid: Column,
    has_next: Column,
) -> DataFrame:
    """Return each key's consecutive valid pages, starting at ``first_page``.

    Pagination stops before a page that is missing or fails ``is_valid``, and after one where ``has_next``
    is false. Expects one row per page. The added column ``is_last`` marks each key's last returned page.
    """
    page = F.col(page_col).cast("bigint")
    page_flags = F.array(
        F.struct(
            page.alias("page"), is_valid.alias("present"), F.lit(False).alias("barred")
        ),
        F.struct(
            (page + 1).alias("page"),
            F.lit(False).alias("present"),
            (~has_next).alias("barred"),
        ),
    )
    in_range = pages.filter(F.col(page_col) >= first_page)
    stop_pages = (
        in_range.select(key, F.inline(page_flags))
        .groupBy(key, "page")
        .agg((F.bool_or("barred") | ~F.bool_or("present")).alias("stops"))
        .groupBy(key)
        .agg(
            F.min("page").alias("lowest"),
            F.min(F.when(F.col("stops"), F.col("page"))).alias("_stop"),
        )
        .filter(F.col("lowest") == first_page)
        .drop("lowest")
    )
    contiguous_pages = skew_join(in_range, stop_pages, [key]).filter(
        page < F.col("_stop")
    )
    return contiguous_pages.withColumn("is_last", page + 1 == F.col("_stop")).drop(
        "_stop"
    )
