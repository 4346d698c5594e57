"""Compare the generic operators with brute-force results, using tiny block and tile sizes to cross every boundary."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.operators.chains import follow_chains
from gleanery.operators.components import connected_components
from gleanery.operators.cooccurrence import shared_group_counts
from gleanery.operators.cover import greedy_cover
from gleanery.operators.joins import skew_join
from gleanery.operators.numbering import global_running_sums
from gleanery.operators.partners import count_distinct_neighbors
from gleanery.operators.ranking import compute_pagerank
from gleanery.operators.sequences import with_previous_value, with_running_total
from gleanery.operators.similarity import jaccard_similarity_join
from tests.brute_force import find_connected_components, greedy_max_coverage
from tests.support import frame


def test_global_running_sums_are_continuous_across_partitions(spread_out):
    df = spread_out.range(5000, numPartitions=7).selectExpr(
        "id * 7919 % 5000 AS place", "id % 3 AS size"
    )
    actual = (
        global_running_sums(df, ["place"], number=F.lit(1), total=F.col("size"))
        .orderBy("place")
        .collect()
    )
    assert [row.number for row in actual] == list(range(1, 5001))
    assert [row.total for row in actual] == list(accumulate(row.size for row in actual))


def test_skew_join_matches_keys_of_different_integer_types(spark):
    left = frame(spark, "key int", [(1,), (None,), (2,)])
    right = frame(spark, "key bigint", [(1,), (None,), (2**40,)])
    assert skew_join(left, right, ["key"]).collect() == [(1,)]


def test_previous_values_and_running_totals_cross_block_boundaries(spark):
    rng = Random(1)
    rows = [
        (key, counter, rng.randrange(3))
        for key in "ab"
        for counter in sorted(rng.sample(range(-20, 90), 40))
    ]
    df = frame(spark, "key string, counter int, value int", rng.sample(rows, len(rows)))
    df = with_previous_value(
        df, ["key"], "counter", F.nullifzero("value"), "previous", block_size=4
    )
    df = with_running_total(
        df, ["key"], ["counter"], F.col("value"), "total", block_size=4
    )
    for key in "ab":
        actual = df.filter(F.col("key") == key).orderBy("counter").collect()
        values = [value for row_key, _, value in rows if row_key == key]
        assert [row.previous for row in actual] == [None] + [
            value or None for value in values[:-1]
        ]
        assert [row.total for row in actual] == list(accumulate(values))


def test_connected_components_handles_long_chain_hub_and_isolated_nodes(spread_out):
    rng = Random(2)
    nodes = rng.sample(range(10**12), 1500)
    link_keys = {
        node: [f"chain {index}", f"chain {index + 1}"]
        for index, node in enumerate(nodes[:600])
    }
    link_keys |= {node: ["hub"] for node in nodes[600:1100]}
    link_keys |= {
        node: [f"any {rng.randrange(300)}" for _ in range(rng.randrange(3))]
        for node in nodes[1100:]
    }
    actual = connected_components(
        frame(spread_out, "node bigint", [(node,) for node in nodes]),
        frame(
            spread_out,
            "node bigint, tie string",
            [(node, key) for node in link_keys for key in link_keys[node]],
        ),
    )
    expected = [
        (node, min(group), len(group))
        for group in find_connected_components(link_keys)
        for node in group
    ]
    assert sorted(actual.collect()) == sorted(expected)


def test_follow_chains_handles_long_merging_and_cyclic_chains(spark):
    rng = Random(3)
    successors = {node: node + 1 for node in range(300)} | {
        150: None,
        299: 220,
        300: 300,
    }
    successors |= {
        node: rng.choice([None, *range(140, 420)]) for node in range(301, 420)
    }
    edges = [
        (node, target, None if target else f"end {node}", node % 7)
        for node, target in successors.items()
    ]

    def traverse(start):
        path = [start]
        while successors[path[-1]] and successors[path[-1]] not in path:
            path.append(successors[path[-1]])
        ending = "loop" if successors[path[-1]] else f"end {path[-1]}"
        return start, ending, len(path), sum(node % 7 for node in path), path[-1]

    actual = follow_chains(
        frame(spark, "node int, next int, ending string, weight bigint", edges)
    )
    assert sorted(actual.collect()) == [traverse(node) for node in sorted(successors)]


@pytest.fixture(scope="module")
def groups():
    rng = Random(4)
    sizes = [1, 2, 3, 4, 5] * 12 + [6, 7, 12, 12, 20, 25, 30, 35]
    sampled_groups = [sorted(rng.sample(range(40), size)) for size in sizes]
    return [*sampled_groups, sampled_groups[-1], sampled_groups[3], [99]]


def create_memberships_df(spark, groups):
    return frame(
        spark,
        "group int, item int",
        [(group, item) for group, items in enumerate(groups) for item in items],
    )


@pytest.mark.parametrize("min_shared, wide", [(1, 5), (2, 5), (3, 5), (3, 100)])
def test_shared_group_counts(spark, groups, min_shared, wide):
    pairs = Counter(pair for items in groups for pair in combinations(items, 2))
    actual = shared_group_counts(create_memberships_df(spark, groups), min_shared, wide)
    assert sorted(actual.collect()) == sorted(
        (*pair, count) for pair, count in pairs.items() if count >= min_shared
    )


@pytest.mark.parametrize("wide", [0, 5, 15, 100])
def test_count_distinct_neighbors(spark, groups, wide):
    sparse_groups = [
        [item + 40 * (index % 3) * (item % 2) for item in items]
        for index, items in enumerate(groups)
    ]
    neighbors = defaultdict(set)
    for items in sparse_groups:
        for item in items:
            neighbors[item] |= set(items) - {item}
    actual = count_distinct_neighbors(
        create_memberships_df(spark, sparse_groups + sparse_groups[-5:]), wide
    )
    assert dict(actual.collect()) == {
        item: len(item_neighbors) for item, item_neighbors in neighbors.items()
    }


def test_pagerank_is_unchanged_when_hot_keys_are_aggregated_separately(spark, groups):
    df = create_memberships_df(spark, groups)
    baseline, split = (
        dict(compute_pagerank(df, 2, 0.85, threshold).drop("groups").collect())
        for threshold in (999, 9)
    )
    assert split == pytest.approx(baseline) and sum(split.values()) == pytest.approx(1)


def test_shared_group_counts_avoids_pair_explosion_in_large_groups(spark):
    large_groups = spark.range(200_000).selectExpr(
        "id % 2 AS group", "id div 2 + id % 2 AS item"
    )
    memberships = large_groups.union(
        frame(spark, "group bigint, item bigint", [(2, 5), (2, 6), (2, -1)])
    )
    assert shared_group_counts(memberships, min_shared=3).collect() == [(5, 6, 3)]


def test_count_distinct_neighbors_handles_large_near_duplicate_groups(spark):
    large_groups = spark.range(6 * 50_000).selectExpr(
        "id % 6 AS group", "id div 6 + id % 6 AS item"
    )
    memberships = large_groups.union(
        frame(spark, "group bigint, item bigint", [(9, 70), (9, 80), (9, -1)])
    )
    boundary_counts = {49_999 + offset: 2 for offset in range(5)}
    actual = count_distinct_neighbors(memberships).groupBy("partners").count()
    assert dict(actual.collect()) == {
        2: 1,
        **boundary_counts,
        50_004: 49_993,
        50_005: 2,
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_jaccard_similarity_join_finds_all_matching_pairs(spark, threshold):
    rng = Random(5)
    vocabulary = [f"w{index}" for index in range(90)]
    bases = [
        rng.sample(vocabulary, size)
        for size in (1, 2, 4, 4, 5, 9, 10, 13, 15, 22, 24, 25, 27, 33, 35, 60, 75)
    ]

    def generate_variants():
        prefixes = (
            base[: rng.randint(len(base) * 3 // 4 + 1, len(base) + 1)]
            for base in bases * 6
        )
        return [
            tuple(sorted({*words, *rng.sample(vocabulary, rng.randrange(3))}))
            for words in prefixes
        ]

    left = generate_variants()
    right = generate_variants()
    similarities = {
        (a, b): len({*a} & {*b}) / len({*a, *b}) for a, b in product(left, right)
    }
    dfs = (
        frame(spark, "words array<string>", [(words,) for words in side])
        for side in (left, right)
    )
    actual = [
        ((tuple(a), tuple(b)), similarity)
        for a, b, similarity in jaccard_similarity_join(*dfs, threshold).collect()
    ]
    assert sorted(actual) == sorted(
        item for item in similarities.items() if item[1] >= threshold
    )


def test_jaccard_similarity_join_avoids_pair_explosion_on_common_tokens(spark):
    words_expr = "sort_array(array('annual', 'census', 'of', 'rural', 'life', 'wave', string(id))) AS words"
    left = spark.range(50_000).selectExpr(words_expr)
    right = spark.range(49_998, 100_000).selectExpr(words_expr)
    assert [
        row.similarity for row in jaccard_similarity_join(left, right, 0.8).collect()
    ] == [1, 1]


@pytest.mark.parametrize("shortlist, max_picks", [(2, 6), (5, 99), (16, 99)])
def test_greedy_cover_matches_sequential_algorithm(spark, shortlist, max_picks):
    rng = Random(6)
    sets = {
        f"term {name}": set(rng.sample(range(40), rng.randint(3, 7)))
        for name in "abcdefghijkZä😀"
    }
    memberships = frame(
        spark,
        "group string, item int",
        [(group, item) for group in sets for item in sets[group]],
    )
    assert greedy_cover(memberships, max_picks, shortlist) == greedy_max_coverage(
        sets, max_picks
    )
