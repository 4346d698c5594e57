"""Balanced shard assignment using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups are assigned to the least-loaded shard, largest first. Groups of equal size are interchangeable, so the
scheduler needs only the group count per size and returns a quota per size and shard. Spark then ranks the groups
and assigns them by quota. This gives the exact LPT schedule without collecting individual groups to the driver:
a total size of ``n`` allows fewer than ``sqrt(2 n)`` distinct sizes.
"""

import heapq
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import fingerprint
from gleanery.llm.ragged import bounds_from_lengths, list_array
from gleanery.operators.joins import skew_join
from gleanery.operators.numbering import global_running_sums
from gleanery.storage.scratch import stage


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group: Column,
    size: Column,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based ``shard`` id and a ``slot``, the contiguous zero-based row number within the shard.

    Rows with the same ``group`` key (string or binary) go to the same shard. Shards differ in total ``size`` by at
    most the largest group. Slots are ordered by group hash, which randomizes group order, then by the ``order`` columns.

    Ties are broken by hash for groups of equal size, and by lowest id for equally loaded shards. A null group is
    treated as '', and a null or negative size as 0. Duplicate rows each get a slot, and empty input gives empty
    output. Other columns are preserved, so pass only those needed; ``shard`` and ``slot`` are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_size = F.greatest(size, F.lit(0)).cast("bigint").alias("size")
    keyed = stage(
        df.select(
            F.struct("*").alias("row"), fingerprint(group).alias("digest"), row_size
        )
    )

    groups = keyed.groupBy("digest").agg(F.sum("size").alias("size"))
    ranked = global_running_sums(
        groups, [F.col("size").desc(), "digest"], turn=F.lit(1)
    )
    quota_index = F.size(
        F.filter("last_turns", lambda last_rank: last_rank < F.col("turn"))
    )
    assigned = skew_join(
        ranked, _shard_quotas(ranked, num_shards), ["size"]
    ).withColumn("shard", F.get("shards", quota_index))

    sharded = skew_join(
        keyed.drop("size"), assigned.select("digest", "shard"), ["digest"]
    )
    numbered = global_running_sums(
        sharded,
        ["shard", "digest", *(F.col("row")[name] for name in order)],
        number=F.lit(1),
    )
    shard_starts = dict(numbered.groupBy("shard").agg(F.min("number")).collect())
    shard_start = F.get(
        F.lit(
            np.array(
                [shard_starts.get(shard, 0) for shard in range(num_shards)], np.int64
            )
        ),
        "shard",
    )
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("number") - shard_start)
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as a new Parquet dataset, partitioned by shard and sorted by slot."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def allocate_groups(
    size_counts: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, Counter]]:
    """Yield ``(size, group count per shard)`` for each ``(size, group count)`` pair, given largest size first."""
    heap = [(0, shard) for shard in range(num_shards)]
    for size, count in size_counts:
        quotas = Counter()
        if size == 0:
            quotas[heap[0][1]] = count
        elif count > num_shards:
            # Water-filling: bulk-assign the groups that fit below the fill level. This matches greedy assignment.
            cumulative_loads = accumulate(load for load, _ in sorted(heap))
            fill_level = min(
                (count * size + load) // num_used
                for num_used, load in enumerate(cumulative_loads, 1)
            )
            quotas.update(
                {
                    shard: (fill_level - load) // size
                    for load, shard in heap
                    if fill_level - load >= size
                }
            )
            heap = sorted((load + quotas[shard] * size, shard) for load, shard in heap)
        for _ in range(count - quotas.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            quotas[shard] += 1
        yield size, quotas


def _shard_quotas(groups: DataFrame, num_shards: int) -> DataFrame:
    """Return, per ``size``, the ``shards`` that receive groups of that size and the last group rank assigned to each."""
    size_counts = groups.groupBy("size").count().orderBy(F.col("size").desc())
    sizes = array("q")
    shard_counts = array("q")
    shard_ids = array("i")
    group_counts = array("q")
    for size, quotas in allocate_groups(
        size_counts.toLocalIterator(prefetchPartitions=True), num_shards
    ):
        sizes.append(size)
        shard_counts.append(len(quotas))
        shard_ids.extend(quotas)
        group_counts.extend(quotas.values())
    bounds = bounds_from_lengths(shard_counts)
    columns = {
        "shards": list_array(np.asarray(shard_ids), bounds),
        "last_turns": list_array(np.cumsum(group_counts), bounds),
    }
    return groups.sparkSession.createDataFrame(
        pa.table({"size": np.asarray(sizes), **columns})
    )
