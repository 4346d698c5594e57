"""Join, union and repartitioning helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. Joining a DataFrame to its own aggregate meets neither
    condition, so the hot key silently ends up in one task. Adding the key's hash as an extra join column
    leaves the result unchanged but prevents partitioning reuse. It also sorts faster than URLs and
    paths, which share long prefixes. A side below the broadcast threshold is still broadcast.
    """
    dtypes = dict(left.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in keys))
    hash_col = unique_column_name("_key_hash", left, right)
    return (
        left.withColumn(hash_col, key_hash)
        .join(right.withColumn(hash_col, key_hash), [hash_col, *keys], how)
        .drop(hash_col)
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames. The base ``name`` must be lowercase."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def repartition_by(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame that Spark would otherwise coalesce into one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
