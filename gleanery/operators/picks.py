"""Deduplication to one row per key. Uses aggregations, so hot keys are reduced before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any named aggregates over all of the key's rows."""
    return _select_row_per_key(F.min_by, df, keys, order, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus any named aggregates over all of the key's rows."""
    return _select_row_per_key(F.max_by, df, keys, order, aggregates)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, Column],
) -> DataFrame:
    """Select each key's row as a single struct, so all consumers of the result in a query reuse the same shuffle.

    Spark uses sort-based aggregation for structs. Strings such as URLs and DOIs share prefixes, so sort by hash first.
    """
    row_struct = F.struct(*(name for name in df.columns if name not in keys))
    hash_prefix = [F.xxhash64(*keys)] if dict(df.dtypes)[keys[0]] == "string" else []
    aggregated = df.groupBy(*hash_prefix, *keys).agg(
        agg_func(row_struct, F.struct(*order)).alias("_row"),
        *(column.alias(name) for name, column in aggregates.items())
    )
    return aggregated.select(*keys, "_row.*", *aggregates)
