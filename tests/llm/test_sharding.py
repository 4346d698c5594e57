"""Tests for shard assignment against a heap-based reference that assigns each group individually."""

from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanery.llm.sharding import assign_shards, allocate_groups, write_shards
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    counts=st.dictionaries(st.integers(0, 50) | st.just(3000), st.integers(1, 60)),
    shards=st.integers(1, 9),
)
def test_quotas_match_sequential_greedy_assignment(counts, shards):
    loads = [0] * shards
    for size, quotas in allocate_groups(sorted(counts.items(), reverse=True), shards):
        assert quotas.total() == counts[size] and all(quotas.values())
        loads = [load + size * quotas[shard] for shard, load in enumerate(loads)]
    assert loads == brute_force.compute_shard_loads(
        list(Counter(counts).elements()), shards
    )


def test_groups_are_colocated_and_slots_are_contiguous(spread_out, tmp_path):
    rng = Random(14)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(rng, rng.randint(1, 30)) for _ in range(2000)),
        *["hot"] * 1000,
        "x" * 30_000,
    ]
    input_df = with_extra_columns(
        documents(spread_out, texts, [None, 1, 1, *range(3, len(texts))]),
        "size",
        "digest",
        "slot",
    )
    sharded_df = assign_shards(input_df, 7, F.col("text"), F.length("text"), ["doc_id"])
    assert sharded_df.columns == [*input_df.columns, "shard"]

    group_sizes = Counter()
    shards_by_text = defaultdict(set)
    loads = [0] * 7
    slots_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        text = row.text or ""
        group_sizes[text] += len(text)
        loads[row.shard] += len(text)
        shards_by_text[text].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert loads == brute_force.compute_shard_loads(list(group_sizes.values()), 7)
    assert set(map(len, shards_by_text.values())) == {1} and sum(
        map(len, slots_by_shard.values())
    ) == len(texts)

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, slots in slots_by_shard.items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(len(slots)))


def test_handles_empty_input_and_fewer_groups_than_shards(spark):
    assert (
        assign_shards(documents(spark, []), 3, F.col("text"), F.lit(1)).collect() == []
    )
    sharded_df = assign_shards(
        documents(spark, ["a", "bb", "a", "a"]),
        5,
        F.col("text"),
        F.length("text"),
        ["doc_id"],
    )
    assert [row[2:] for row in sharded_df.orderBy("doc_id").collect()] == [
        (0, 0),
        (1, 0),
        (0, 1),
        (0, 2),
    ]
