"""Exact distinct neighbor counts per item, for groups that may be very large and overlap heavily.

Only small groups are expanded into their members. In large groups, items that belong to exactly the
same large groups form an equivalence class (``circle``), which is treated as one weighted item. A class's
largest group (``home``) is not expanded even into classes: it contributes its size, and neighbors found in
other groups are anti-joined against it to avoid double counting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.cooccurrence import LARGE_GROUP_THRESHOLD, with_group_sizes
from gleanery.operators.joins import skew_join, repartition_by, union_all
from gleanery.operators.picks import last_per_key
from gleanery.storage.scratch import stage


def count_distinct_neighbors(
    memberships: DataFrame, size_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Count the distinct other items that share a group with each ``item``, as ``partners``.

    ``memberships`` holds distinct rows of ``group`` and ``item``. Groups above ``size_threshold`` count as large.
    """
    with_sizes, max_group_size = with_group_sizes(
        memberships, _deduplicate_groups(memberships)
    )
    small_groups = with_sizes.filter(F.col("size") <= size_threshold).select(
        "group", "item"
    )
    if max_group_size <= size_threshold:
        member_counts = _count_group_members(
            small_groups, small_groups.toDF("group", "member"), "item"
        )
    else:
        member_counts = _count_members_with_large_groups(
            small_groups, with_sizes.filter(F.col("size") > size_threshold)
        )
    return member_counts.groupBy("item").agg((F.sum("members") - 1).alias("partners"))


def set_fingerprint(column: str) -> Column:
    """Aggregate a set of distinct values into an order-independent 128-bit fingerprint."""
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), column)).alias(half)
            for half in ("low", "high")
        )
    )


def _deduplicate_groups(memberships: DataFrame) -> DataFrame:
    """Return one ``group`` and its ``size`` for each distinct set of members."""
    groups = memberships.groupBy("group").agg(
        F.count("*").alias("size"), set_fingerprint("item").alias("members")
    )
    return (
        groups.groupBy("size", "members")
        .agg(F.min("group").alias("group"))
        .drop("members")
    )


def _count_group_members(items: DataFrame, members: DataFrame, *keys: str) -> DataFrame:
    """Count, per key, the distinct ``members`` that share a group with the item, including the item itself."""
    pairs = skew_join(items, members, ["group"]).select(*keys, "member").distinct()
    return pairs.groupBy(*keys).agg(F.count("*").alias("members"))


def _count_members_with_large_groups(
    small_groups: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Return partial ``members`` counts per ``item`` that together count each member of its groups exactly once."""
    largest_group_per_item = last_per_key(
        large_groups, ["item"], ["size", "group"], circle=set_fingerprint("group")
    )
    items = stage(largest_group_per_item.withColumnRenamed("group", "home"))
    classes = stage(
        skew_join(large_groups.drop("size"), items, ["item"])
        .groupBy("group", "circle", "home")
        .count()
    )
    neighbor_classes = classes.select(
        "group", F.col("circle").alias("other"), F.col("count").alias("members")
    )

    def exclude_largest_group(df: DataFrame) -> DataFrame:
        return skew_join(
            df,
            neighbor_classes.withColumnRenamed("group", "home"),
            ["home", "other"],
            "left_anti",
        )

    other_groups = repartition_by(
        classes.filter(F.col("group") != F.col("home")).drop("count"), "circle"
    )
    class_pairs = stage(
        exclude_largest_group(
            skew_join(other_groups, neighbor_classes, ["group"])
            .drop("group")
            .distinct()
        )
    )

    small_groups = skew_join(small_groups, items.drop("size"), ["item"], "left")
    members = small_groups.select(
        "group", F.col("item").alias("member"), F.col("circle").alias("other")
    )
    small_group_counts = exclude_largest_group(
        _count_group_members(small_groups, members, "item", "circle", "home", "other")
    )
    return union_all(
        [
            items.withColumnRenamed("size", "members"),
            skew_join(
                items,
                class_pairs.groupBy("circle").agg(F.sum("members").alias("members")),
                ["circle"],
            ),
            skew_join(
                small_group_counts, class_pairs, ["circle", "other"], "left_anti"
            ),
        ]
    )
