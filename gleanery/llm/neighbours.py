"""Approximate nearest neighbours by cosine similarity, using multiprobe cross-polytope LSH and exact reranking.

Each vector is hashed to one bucket per table, and each query probes several. Both are shuffled by bucket, a matrix
product ranks the candidates, and each task emits only the top matches per query. Hash keys get longer as the
dataset grows, and the probe count is tuned by measuring recall against brute force on a sample of the queries.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.cross_polytope import CrossPolytopes
from gleanery.llm.frames import top_n_per_key, take_smallest
from gleanery.llm.ragged import list_array, segment_ids, run_bounds
from gleanery.llm.tasks import map_chunks, share, rebatch_by_key
from gleanery.operators.joins import skew_join
from gleanery.storage.scratch import stage

logger = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"

# The rounding error between a matrix product and the exact cosine is well below this tolerance.
_ROUNDING_TOLERANCE = 1e-11
_PAIR_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and tuning the LSH index.

    Hash keys are sized so that each of the ``tables`` has about ``bucket_rows`` vectors per bucket, but use at least
    one full polytope. Probes are added until a sample of ``sample_queries`` queries reaches the target ``recall``.
    If ``max_probes`` per table is not enough, keys are shortened until the target is met. A bucket with more than
    ``tile_rows`` vectors or queries is split across tasks.
    """

    tables: int = 10
    bucket_rows: int = 256
    recall: float = 0.98
    sample_queries: int = 200
    max_probes: int = 256
    tile_rows: int = 1024


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id. ``score`` is the exact cosine
    similarity in double precision, with ties broken by the smaller id. A query with fewer than ``k`` candidates in
    its buckets falls back to brute-force search.

    Rows are skipped if the id is null, or the vector is null, zero, empty or has a null or non-finite component.
    Shorter vectors are zero-padded. A duplicate id appears once, with its best score. If either input is empty,
    the result is empty. Other columns are ignored.
    """
    # Among identical vectors, only the lowest ids can make the top k. Keep k + 1, as one may be the query itself.
    vectors = stage(
        top_n_per_key(
            _filter_valid_vectors(vectors).distinct(), "embedding", ["vec_id"], k + 1
        ).drop("rank")
    )
    queries = stage(_filter_valid_vectors(queries))
    (n_vectors, max_vector_dim), (n_queries, max_query_dim) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (vectors, queries)
    )
    if not n_vectors or not n_queries:
        return _rank_matches(vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)

    dimension = 1 << (max(max_vector_dim, max_query_dim) - 1).bit_length()
    bits = max(dimension.bit_length(), ceil(log2(n_vectors / settings.bucket_rows)))
    index, n_probes = _tune_index(
        CrossPolytopes(dimension, bits, settings.tables), vectors, queries, k, settings
    )
    bucketed_vectors = stage(vectors.withColumn("buckets", _buckets(index, 1)))
    bucketed_queries = stage(queries.withColumn("buckets", _buckets(index, n_probes)))
    matches = stage(
        _rank_matches(
            _search(
                bucketed_vectors, bucketed_queries, k, dimension, settings.tile_rows
            ),
            k,
        )
    )

    complete_query_ids = matches.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = queries.join(
        complete_query_ids.toDF("vec_id"), "vec_id", "left_anti"
    )
    if incomplete_queries.isEmpty():
        return matches
    single_bucket_inputs = (
        df.withColumn("buckets", F.array(F.lit(0)))
        for df in (vectors, incomplete_queries)
    )
    fallback_matches = _rank_matches(
        _search(*single_bucket_inputs, k, dimension, settings.tile_rows), k
    )
    return matches.join(complete_query_ids, "query_id", "left_semi").unionByName(
        fallback_matches
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


def _buckets(index: CrossPolytopes, n_probes: int) -> Column:
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        keys = index.buckets(
            _l2_normalize(_to_scaled_matrix(embeddings, index.dimension)), n_probes
        )
        return list_array(keys.ravel(), np.arange(len(keys) + 1) * keys[0].size)

    return map_chunks(
        compute_buckets,
        F.col("embedding"),
        "array<bigint>",
        size=max(1, 2**19 // n_probes),
    )


def _tune_index(
    index: CrossPolytopes,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings,
) -> tuple[CrossPolytopes, int]:
    """Return an index and a per-table probe count that reach the target recall on a sample of the queries."""
    sample = take_smallest(
        queries, F.hash("vec_id"), settings.sample_queries, "vec_id", "embedding"
    ).toArrow()
    shared_sample = share(vectors.sparkSession, sample.combine_chunks().to_batches()[0])

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            combined = pa.concat_batches(
                [batch, shared_sample.value.cast(batch.schema)]
            )
            yield _best_matches(
                combined, [(0, len(batch), len(combined))], k, index.dimension
            )

    ground_truth = _rank_matches(vectors.mapInArrow(brute_force, _MATCH_SCHEMA), k)
    neighbours = (
        vectors.join(F.broadcast(ground_truth), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    if not len(neighbours):
        return index, 1
    neighbour_matrix, query_matrix = (
        _to_scaled_matrix(table["embedding"].combine_chunks(), index.dimension)
        for table in (neighbours, sample)
    )
    query_indices = pc.index_in(neighbours["query_id"], sample["vec_id"]).to_numpy()
    while True:
        is_hit = index.buckets(_l2_normalize(query_matrix), settings.max_probes)[
            query_indices
        ] == index.buckets(_l2_normalize(neighbour_matrix))
        recalls = np.logical_or.accumulate(is_hit.any(axis=1), axis=1).mean(axis=0)
        if len(passing_indices := np.flatnonzero(recalls >= min(settings.recall, 1))):
            logger.info(
                "%s with %d probes: recall %.3f on the sample",
                index,
                passing_indices[0] + 1,
                recalls[passing_indices[0]],
            )
            return index, int(passing_indices[0]) + 1
        index = replace(index, bits=index.bits - 1)


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, dimension: int, tile_rows: int
) -> DataFrame:
    """Find each query's top candidates in its ``buckets``, splitting oversized buckets into a vector-by-query grid."""
    combined = vectors.withColumn("asks", F.lit(False)).unionByName(
        queries.withColumn("asks", F.lit(True))
    )
    entries = combined.withColumn("bucket", F.explode("buckets"))
    axis_filters = {"rows": ~F.col("asks"), "columns": F.col("asks")}
    grid_shape = (
        F.ceil(F.count_if(condition) / tile_rows).alias(name)
        for name, condition in axis_filters.items()
    )
    oversized_buckets = stage(
        entries.groupBy("bucket").agg(*grid_shape).filter("rows > 1 OR columns > 1")
    )
    if oversized_buckets.isEmpty():
        tiled = entries.withColumn("tile", F.col("bucket"))
    else:
        with_grid = (
            skew_join(entries, oversized_buckets, ["bucket"], "left")
            .fillna(1, list(axis_filters))
            .filter("rows * columns > 0")
        )
        block_id = F.pmod(F.xxhash64("vec_id"), F.expr("if(asks, columns, rows)"))
        replicated = with_grid.withColumn(
            "facing",
            F.explode(F.sequence(F.lit(0), F.expr("if(asks, rows, columns)") - 1)),
        )
        cell = F.when(F.col("asks"), F.array("facing", block_id)).otherwise(
            F.array(block_id, "facing")
        )
        tiled = replicated.withColumn("tile", F.xxhash64("bucket", cell))

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            is_query = batch["asks"].to_numpy(zero_copy_only=False)
            tiles = pairwise(run_bounds(batch["tile"].to_numpy()))
            yield _best_matches(
                batch,
                [(start, end - is_query[start:end].sum(), end) for start, end in tiles],
                k,
                dimension,
            )

    partitioned = tiled.select("tile", "asks", "vec_id", "embedding").repartition(
        "tile"
    )
    return partitioned.sortWithinPartitions("tile", "asks").mapInArrow(
        rerank, _MATCH_SCHEMA
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_matches = top_n_per_key(
        deduplicated, "query_id", [F.col("score").desc(), "vec_id"], k
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _best_matches(
    batch: pa.RecordBatch, tiles: list[tuple[int, int, int]], k: int, dimension: int
) -> pa.RecordBatch:
    """Return the top ``k`` matches per query. Each tile is a range of vector rows followed by query rows."""
    ids = batch["vec_id"].to_numpy()
    matrix = _to_scaled_matrix(batch["embedding"], dimension)
    unit_vectors = _l2_normalize(matrix)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    matches = [(ids[:0], ids[:0], norms[:0])]
    for start, query_start, end in tiles:
        if start < query_start < end:
            approx_scores = (
                unit_vectors[query_start:end] @ unit_vectors[start:query_start].T
            )
            is_not_self = ids[query_start:end, None] != ids[start:query_start]
            cutoff_index = max(0, query_start - start - k)
            cutoff = np.partition(
                np.where(is_not_self, approx_scores, -np.inf), cutoff_index, axis=1
            )[:, cutoff_index, None]
            candidates = np.argwhere(
                is_not_self & (approx_scores >= cutoff - _ROUNDING_TOLERANCE)
            ) + (query_start, start)
            for offset in range(0, len(candidates), _PAIR_BATCH_SIZE):
                query_rows, vector_rows = candidates[
                    offset : offset + _PAIR_BATCH_SIZE
                ].T
                exact_scores = (matrix[query_rows] * matrix[vector_rows]).sum(
                    axis=1
                ) / (norms[query_rows] * norms[vector_rows])
                matches.append(
                    _top_k_per_query(ids[query_rows], ids[vector_rows], exact_scores, k)
                )
    top_matches = _top_k_per_query(*map(np.concatenate, zip(*matches)), k)
    return pa.record_batch(list(top_matches), ["query_id", "vec_id", "score"])


def _top_k_per_query(
    query_ids: np.ndarray, vector_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((vector_ids, -scores, query_ids))
    order = order[run_bounds(query_ids[order], vector_ids[order])[:-1]]
    bounds = run_bounds(query_ids[order])
    order = order[np.arange(len(order)) - bounds[segment_ids(bounds)] < k]
    return query_ids[order], vector_ids[order], scores[order]


def _to_scaled_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Convert embeddings to float64 rows, each scaled by a power of two, which is exact and prevents overflow."""
    matrix = np.zeros((len(embeddings), dimension))
    matrix[
        np.arange(dimension) < pc.list_value_length(embeddings).to_numpy()[:, None]
    ] = embeddings.flatten()
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
