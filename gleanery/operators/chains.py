"""Follow "next page" links to the end of each chain using pointer jumping.

Each node stores aggregates for the segment of its walk traversed so far and a pointer to the node after
that segment. A self-join appends the segments that start at those pointers, so a chain of n pages
takes O(log n) passes and no walk is ever materialized in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import skew_join, union_all
from gleanery.storage.scratch import RollingStage, stage

LOOP = "loop"

_JUMPS_PER_PASS = 4


def follow_chains(steps: DataFrame) -> DataFrame:
    """Traverse the chain from every node until it terminates or revisits a node.

    ``steps`` has one row per ``node``, with a bigint ``weight`` and either ``next``, which references another
    row's node, or an ``ending`` that gives the termination reason. Returns ``node``, ``ending`` (that
    of the walk's last node, or 'loop'), ``visited`` (the number of distinct nodes), their total ``weight``,
    and ``last``, the last newly visited node.
    """
    initial_walks = stage(
        steps.select(
            "node",
            "next",
            "ending",
            F.lit(1).cast("bigint").alias("visited"),
            "weight",
            F.col("node").alias("last"),
            F.col("node").alias("lowest"),
        )
    )
    walks, num_cyclic, stride = _extend_until_converged(initial_walks)
    results = [walks.filter("next IS NULL")]
    if num_cyclic:
        results.append(
            _resolve_cyclic_walks(
                walks.filter("next IS NOT NULL"), initial_walks, num_cyclic, stride
            )
        )
    return union_all(results).select("node", "ending", "visited", "weight", "last")


def _extend_until_converged(walks: DataFrame) -> tuple[DataFrame, int, int]:
    """Extend one-step walks until only cyclic ones are unfinished. Also return the count and length of those.

    A walk that terminates beyond the current length passes through a node whose own walk terminates at exactly
    that length. If there is no such node, none of the remaining walks can terminate.
    """
    walks = walks.withColumn("steps", F.lit(1).cast("bigint"))
    stride = 1
    restage = RollingStage()
    while True:
        walks = restage(_extend_walks(walks))
        stride = stride * _JUMPS_PER_PASS
        ends_at_stride = F.col("next").isNull() & (F.col("steps") == stride)
        num_unfinished, num_ended_at_stride = walks.agg(
            F.count("next"), F.count_if(ends_at_stride)
        ).first()
        if not num_unfinished or not num_ended_at_stride:
            return walks, num_unfinished, stride


def _extend_walks(walks: DataFrame) -> DataFrame:
    """Extend each unfinished walk with the segments that follow it.

    A walk that terminates mid-pass uses its own node as the join key from then on, to avoid skew on null keys.
    """
    segments = walks.select(F.col("node").alias("key"), F.struct("*").alias("found"))
    extended = walks.filter("next IS NOT NULL")
    merge_exprs = [
        "node",
        "ahead.next",
        "coalesce(ahead.ending, ending) AS ending",
        "visited + coalesce(ahead.visited, 0) AS visited",
        "weight + coalesce(ahead.weight, 0) AS weight",
        "coalesce(ahead.last, last) AS last",
        "least(ahead.lowest, lowest) AS lowest",
        "steps + coalesce(ahead.steps, 0) AS steps",
    ]
    for _ in range(_JUMPS_PER_PASS - 1):
        joined = skew_join(
            extended.selectExpr("*", "coalesce(next, node) AS key"),
            segments,
            ["key"],
            "left",
        )
        extended = joined.selectExpr(
            "*", "if(next IS NULL, NULL, found) AS ahead"
        ).selectExpr(*merge_exprs)
    return extended.unionByName(walks.filter("next IS NULL"))


def _resolve_cyclic_walks(
    cyclic: DataFrame, initial_walks: DataFrame, num_cyclic: int, stride: int
) -> DataFrame:
    """Compute results for the ``num_cyclic`` nodes that are on a cycle or lead into one.

    After ``num_cyclic`` steps, every pointer is on a cycle and every cycle node has traversed its whole
    cycle, so the lowest node serves as the cycle id. Each cycle node is then made a terminal node holding
    the totals for one full traversal, and the walks from the remaining nodes are recomputed.
    """
    restage = RollingStage()
    while stride < num_cyclic:
        cyclic = restage(_extend_walks(cyclic))
        stride = stride * _JUMPS_PER_PASS
    cycle_nodes = cyclic.select(
        F.col("next").alias("node"), F.lit(True).alias("on_ring")
    ).distinct()
    steps = stage(
        initial_walks.drop("lowest")
        .join(cyclic.select("node", "lowest"), "node")
        .join(cycle_nodes, "node", "left")
    )
    cycle_steps = steps.filter("on_ring")
    cycle_totals = cycle_steps.groupBy("lowest").agg(
        F.count("*").alias("visited"), F.sum("weight").alias("weight")
    )
    terminals = skew_join(
        cycle_steps.select(F.col("next").alias("node"), "last", "lowest"),
        cycle_totals,
        ["lowest"],
    )
    restarted = union_all(
        [
            steps.filter("on_ring IS NULL").drop("on_ring"),
            terminals.withColumn("ending", F.lit(LOOP)),
        ]
    )
    return _extend_until_converged(stage(restarted))[0]
