"""PageRank over items linked by shared group membership.

Scores propagate from items to their groups and back, so an iteration is linear in the number of memberships,
whereas an item-to-item graph would be quadratic in group size. Contributions are stored on the membership
edges and summed with a window over each side in turn: two shuffles of numeric data per iteration. Only keys
too large for a window, identified by counting up front, need a join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.joins import skew_join
from gleanery.storage.scratch import RollingStage, stage

SKEWED_KEY_THRESHOLD = 100_000

_ITERATIONS_PER_STAGE = 5


def compute_pagerank(
    memberships: DataFrame,
    iterations: int,
    damping: float,
    skew_threshold: int = SKEWED_KEY_THRESHOLD,
) -> DataFrame:
    """Return each ``item`` with its number of ``groups`` and its PageRank ``score``. The scores sum to 1.

    ``memberships`` holds distinct rows of ``group`` and ``item``. In each iteration, an item splits its score
    evenly among its groups, and a group splits its total evenly among all its items.
    """
    memberships = stage(memberships)
    items = memberships.groupBy("item").agg(F.count("*").alias("node_size"))
    items = stage(items.withColumn("node", F.monotonically_increasing_id()))
    groups = memberships.groupBy("group").agg(F.count("*").alias("group_size"))
    edges = stage(
        skew_join(skew_join(memberships, items, ["item"]), groups, ["group"]).drop(
            "item"
        )
    )
    max_node_size, max_group_size = (
        size or 0 for size in edges.agg(F.max("node_size"), F.max("group_size")).first()
    )

    uniform_score = 1 / max(items.count(), 1)
    score = (1 - damping) * uniform_score + damping * F.col("total")
    node_contrib = score / F.col("node_size")
    group_contrib = F.col("total") / F.col("group_size")
    edges, restage = edges.withColumn("total", F.lit(uniform_score)), RollingStage()
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_STAGE == 0:
            edges = restage(edges)
        for key, contrib, max_size in (
            ("group", node_contrib, max_group_size),
            ("node", group_contrib, max_node_size),
        ):
            edges = (
                _summed(edges, key, contrib)
                if max_size <= skew_threshold
                else _sum_with_skew_handling(
                    restage(edges), key, contrib, skew_threshold
                )
            )
    scores = edges.groupBy("node").agg(F.max(score).alias("score"))
    return items.join(scores, "node").select(
        "item", F.col("node_size").alias("groups"), "score"
    )


def _summed(edges: DataFrame, key: str, contrib: Column) -> DataFrame:
    """Set ``total`` on each edge to the sum of contributions for its key."""
    return edges.withColumn("total", F.sum(contrib).over(Window.partitionBy(key)))


def _sum_with_skew_handling(
    edges: DataFrame, key: str, contrib: Column, skew_threshold: int
) -> DataFrame:
    """Like ``_summed``, but keys with over ``skew_threshold`` edges use an aggregate and join instead of a window."""
    is_skewed = F.col(f"{key}_size") > skew_threshold
    sums = edges.filter(is_skewed).groupBy(key).agg(F.sum(contrib).alias("total"))
    skewed_edges = skew_join(edges.filter(is_skewed).drop("total"), sums, [key])
    return _summed(edges.filter(~is_skewed), key, contrib).unionByName(skewed_edges)
