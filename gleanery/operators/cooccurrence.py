"""Exact item co-occurrence counts for heavily skewed group sizes.

The input is *memberships*: distinct rows of ``group`` and ``item``. Nothing is dropped or sampled. An item's
largest groups are never exploded into pairs; they are only probed for candidate pairs found in other groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.joins import skew_join, repartition_by, union_all
from gleanery.storage.scratch import stage

LARGE_GROUP_THRESHOLD = 256


def shared_group_counts(
    memberships: DataFrame,
    min_shared: int = 1,
    size_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that share at least ``min_shared`` groups, with the count as ``shared``.

    A qualifying pair must share a group outside the ``min_shared - 1`` largest of either item, so those groups
    are excluded from pair generation and counted by lookup (prefix filtering). Any other group larger than
    ``size_threshold`` is split into tiles of about that size, and its tile pairs are distributed across the cluster.
    """
    sized, max_size = with_group_sizes(
        memberships, memberships.groupBy("group").agg(F.count("*").alias("size"))
    )
    if max_size <= size_threshold or min_shared == 1:
        return _count_by_tiles(sized, size_threshold, max_size).filter(
            F.col("shared") >= min_shared
        )

    largest_groups = stage(_largest_groups(sized, size_threshold, min_shared - 1))
    partial_counts = stage(
        _count_by_tiles(
            _exclude_largest_groups(sized, largest_groups), size_threshold, max_size
        )
    )
    probes = partial_counts
    for side in "ab":
        probes = skew_join(
            probes,
            largest_groups.toDF(f"item_{side}", f"widest_{side}"),
            [f"item_{side}"],
            "left",
        )
    excluded_groups = F.array_union(
        F.coalesce("widest_a", F.array()), F.coalesce("widest_b", F.array())
    )
    probes = probes.withColumn("group", F.explode(excluded_groups)).withColumn(
        "item",
        F.when(F.array_contains("widest_a", F.col("group")), F.col("item_b")).otherwise(
            F.col("item_a")
        ),
    )
    matched = skew_join(
        probes,
        sized.filter(F.col("size") > size_threshold),
        ["group", "item"],
        "left_semi",
    )
    return (
        union_all(
            [
                partial_counts,
                matched.select("item_a", "item_b", F.lit(1).alias("shared")),
            ]
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )


def with_group_counts(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``groups_a`` and ``groups_b``, the number of groups that each item of the pair is in."""
    counts = memberships.groupBy("item").count()
    for side in "ab":
        pairs = skew_join(
            pairs, counts.toDF(f"item_{side}", f"groups_{side}"), [f"item_{side}"]
        )
    return pairs


def with_group_sizes(memberships: DataFrame, sizes: DataFrame) -> tuple[DataFrame, int]:
    """Inner join memberships to ``sizes`` to add each group's ``size``. Also return the maximum size."""
    sized = stage(skew_join(memberships, sizes, ["group"]))
    return sized, sized.agg(F.max("size")).first()[0] or 0


def _largest_groups(sized: DataFrame, size_threshold: int, top_n: int) -> DataFrame:
    """Collect each item's ``top_n`` largest groups above ``size_threshold`` into ``widest``, largest first."""
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "group")
    )
    top = (
        sized.filter(F.col("size") > size_threshold)
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
    )
    return top.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("place", "group")))["group"].alias(
            "widest"
        )
    )


def _exclude_largest_groups(sized: DataFrame, largest_groups: DataFrame) -> DataFrame:
    """Filter out memberships whose group is in the item's ``widest`` array."""
    is_excluded = F.coalesce(F.array_contains("widest", F.col("group")), F.lit(False))
    return skew_join(sized, largest_groups, ["item"], "left").filter(~is_excluded)


def _count_by_tiles(sized: DataFrame, tile_size: int, max_group_size: int) -> DataFrame:
    """Count the groups ``shared`` by each pair of items, splitting large groups into tiles."""
    tile_count = F.ceil(F.col("size") / tile_size)
    tiles = sized.groupBy(
        "group",
        tile_count.alias("tiles"),
        F.pmod(F.xxhash64("item"), tile_count).alias("tile"),
    ).agg(F.sort_array(F.collect_list("item")).alias("items"))
    if max_group_size <= tile_size:
        tile_pairs = (
            tiles.groupBy("items")
            .agg(F.count("*").alias("copies"))
            .withColumn("others", F.col("items"))
        )
    else:
        replicated = tiles.select(
            "group",
            "items",
            F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        )
        tile_pairs = (
            repartition_by(replicated, "group", "tile")
            .join(
                tiles.select("group", "tile", F.col("items").alias("others")),
                ["group", "tile"],
            )
            .withColumn("copies", F.lit(1))
        )
    return (
        tile_pairs.select("copies", "others", F.explode("items").alias("item_a"))
        .select("copies", "item_a", F.explode("others").alias("item_b"))
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("copies").alias("shared"))
    )
