"""Tests for cross-polytope LSH nearest-neighbour search against a brute-force search."""

import numpy as np
import pytest

from gleanery.llm.cross_polytope import CrossPolytopes, hadamard
from gleanery.llm.neighbours import IndexSettings, nearest_neighbours
from tests.llm import brute_force
from tests.llm.samples import with_extra_columns
from tests.support import frame

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def search(spark, rows, every: int, k: int, **settings) -> dict[int, list]:
    vectors_df = with_extra_columns(
        frame(spark, VECTORS_SCHEMA, rows), "rank", "score", "buckets"
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter(f"vec_id % {every} = 0"),
        k,
        IndexSettings(**settings),
    )
    neighbours_by_query = {}
    for row in neighbours_df.orderBy("query_id", "rank").collect():
        neighbours_by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def test_fast_transform_matches_hadamard_matrix():
    hadamard_2x2 = np.array([[1, 1], [1, -1]]) / 2**0.5
    assert hadamard(np.eye(8)) == pytest.approx(
        np.kron(hadamard_2x2, np.kron(hadamard_2x2, hadamard_2x2))
    )


def test_multiprobe_starts_at_query_bucket_and_can_cover_all_buckets():
    index = CrossPolytopes(dimension=8, bits=6, tables=3)
    vectors = np.random.default_rng(0).normal(size=(50, 8))
    all_buckets = index.buckets(vectors, probes=100)
    assert (all_buckets[:, :, :1] == index.buckets(vectors)).all()
    assert (all_buckets[:, :, :5] == index.buckets(vectors, probes=5)).all()
    assert (np.sort(all_buckets.reshape(50, -1)) == np.arange(3 * 64)).all()


@pytest.mark.parametrize(
    "spread, settings",
    [(100, {}), (100, {"max_probes": 2}), (0.3, {"bucket_rows": 1, "tile_rows": 8})],
)
def test_recall_holds_for_out_of_sample_queries(spark, spread, settings):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 50))[
        rng.integers(40, size=3000)
    ] + spread * rng.normal(size=(3000, 50))
    vectors = dict(enumerate(matrix.tolist()))
    actual = search(
        spark, vectors.items(), every=10, k=5, sample_queries=60, **settings
    )
    expected = brute_force.find_nearest_neighbours(vectors, list(range(0, 3000, 10)), 5)
    hits = [
        (vec_id, pytest.approx(score)) in actual[query]
        for query in expected
        for vec_id, score in expected[query]
    ]
    assert np.mean(hits) >= 0.9 and set(map(len, actual.values())) == {5}


def test_ties_in_large_duplicate_group_are_broken_by_smallest_id(spark):
    rows = [(vec_id, [2.0 ** (vec_id % 9), 0.0, 0.0]) for vec_id in range(600)] + [
        (700, [1.0, 1.0, 0.0])
    ]
    actual = search(spark, rows, every=100, k=3, tile_rows=4)
    assert actual.pop(0) == [(1, 1), (2, 1), (3, 1)]
    assert actual.pop(700) == [(vec_id, pytest.approx(0.5**0.5)) for vec_id in range(3)]
    assert actual == {query: [(0, 1), (1, 1), (2, 1)] for query in range(100, 600, 100)}


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1e200, 0.0]),
        (1, [-1e-200]),
        (3, [0.0, 2.0, 0.0]),
        (3, [0.0, 2.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(2 * i + 4, vector) for i, vector in enumerate(invalid_vectors)]
    assert search(spark, rows, every=2, k=5, recall=0.1) == {0: [(3, 0), (1, -1)]}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_no_neighbours_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, every=2, k=5) == {}
