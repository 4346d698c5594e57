"""Greedy maximum coverage with a few passes over the data instead of one per selected group."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import skew_join


def greedy_cover(
    memberships: DataFrame, max_groups: int, num_candidates: int = 16
) -> list[tuple[str, int]]:
    """Repeatedly select the group with the most uncovered items, breaking ties by the lowest group.

    ``memberships`` holds distinct rows of a string ``group`` and an ``item``, and is read several times.
    Returns each selected group with its marginal gain, the number of newly covered items.

    Each pass takes the top ``num_candidates`` groups and counts the uncovered items by which candidates
    contain them: at most ``2 ** num_candidates`` counts, regardless of data size. It then selects candidates
    as long as they outrank the best non-candidate, whose gain can only have decreased. The result is
    identical to selecting one group per pass.
    """
    selected: list[tuple[str, int]] = []
    while len(selected) < max_groups:
        covered = memberships.filter(
            F.col("group").isin([group for group, _ in selected])
        ).select("item")
        uncovered = skew_join(memberships, covered, ["item"], "left_anti")
        top_groups = (
            uncovered.groupBy("group")
            .count()
            .orderBy(F.desc("count"), "group")
            .take(num_candidates + 1)
        )
        if not top_groups:
            break
        candidates = [row["group"] for row in top_groups[:num_candidates]]
        best_excluded = [
            (-row["count"], row["group"]) for row in top_groups[num_candidates:]
        ]
        for group, gain in _greedy_picks(
            candidates, _count_items_by_group_mask(uncovered, candidates)
        ):
            if len(selected) == max_groups or (
                best_excluded and (-gain, group) > best_excluded[0]
            ):
                break
            selected.append((group, gain))
        if not best_excluded:
            break
    return selected


def _count_items_by_group_mask(
    memberships: DataFrame, groups: list[str]
) -> dict[int, int]:
    """Count items by the set of groups that contain them, encoded as a bitmask over ``groups``."""
    index = (F.array_position(F.lit(groups), F.col("group")) - 1).cast("int")
    bit = F.call_function("shiftleft", F.lit(1), index)
    item_masks = (
        memberships.filter(F.col("group").isin(groups))
        .groupBy("item")
        .agg(F.bit_or(bit).alias("holders"))
    )
    return dict(item_masks.groupBy("holders").count().collect())


def _greedy_picks(
    groups: list[str], counts_by_mask: dict[int, int]
) -> Iterator[tuple[str, int]]:
    """Yield ``(group, gain)`` in greedy selection order, considering only the given groups."""
    while counts_by_mask:
        gains = Counter()
        for mask, count in counts_by_mask.items():
            gains.update(
                {
                    index: count
                    for index in range(mask.bit_length())
                    if mask >> index & 1
                }
            )
        best = min(gains, key=lambda index: (-gains[index], groups[index]))
        yield groups[best], gains[best]
        counts_by_mask = {
            mask: count
            for mask, count in counts_by_mask.items()
            if not mask >> best & 1
        }
