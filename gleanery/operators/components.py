"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each pass
relabels every node with the lowest-hash node in its neighborhood and drops the resulting self-loops.
Using only direct neighbors would already shrink any graph by a constant factor per pass. Here the
neighborhood includes all nodes reachable through edges in the same task, which eliminates most passes.
A high-degree node's edges stay distributed across tasks and only its candidate labels are aggregated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import skew_join
from gleanery.storage.scratch import RollingStage, stage

# Number of edges a task buffers in memory.
_EDGE_BATCH_SIZE = 2_000_000


def connected_components(nodes: DataFrame, node_keys: DataFrame) -> DataFrame:
    """Group nodes that are transitively connected by shared keys.

    ``nodes`` has one row per bigint ``node``. ``node_keys`` has the columns ``node`` and ``tie`` (the key); nodes
    with the same key are connected. Returns ``node``, ``component`` (the component's lowest node) and
    ``size`` (its number of nodes).
    """
    key_bounds = node_keys.groupBy("tie").agg(
        F.min("node").alias("other"), F.max("node").alias("highest")
    )
    return components_from_edges(
        skew_join(node_keys, key_bounds.filter("other < highest"), ["tie"]), nodes
    )


def components_from_edges(
    raw_edges: DataFrame, nodes: DataFrame | None = None
) -> DataFrame:
    """Like ``connected_components``, but for (``node``, ``other``) edges. Omits isolated nodes by default."""
    restage, label_maps = RollingStage(), []
    edges = restage(_canonical_edges(raw_edges))
    while not edges.isEmpty():
        label_maps.append(stage(_next_labels(edges, seed=len(label_maps))))
        edges = restage(
            _canonical_edges(
                _relabel(
                    _relabel(edges, "node", label_maps[-1]), "other", label_maps[-1]
                )
            )
        )

    labels = (
        label_maps.pop() if label_maps else edges.withColumnRenamed("other", "name")
    )
    for label_map in reversed(label_maps):
        labels = _relabel(label_map, "name", labels)
    if nodes is not None:
        labels = _relabel(
            nodes.select("node", F.col("node").alias("name")), "name", labels
        )
    if label_maps or nodes is not None:
        labels = stage(labels)
    components = labels.groupBy("name").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, components, ["name"]).drop("name")


def _canonical_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return ordered.filter("node != other").distinct()


def _next_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Compute this pass's label (``name``) for each node that has an edge."""

    def compute_local_labels(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        """Label each node with the lowest-hash node reachable through these edges, using vectorized union-find."""
        table = pa.Table.from_batches(batches)
        nodes, first_idx, endpoints = np.unique(
            [table["node"], table["other"]], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(
            np.concatenate([table["node_hash"], table["other_hash"]])[first_idx]
        )
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        roots = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {"node": nodes[hash_order], "name": nodes[hash_order[roots]]}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
                yield compute_local_labels(buffer)
                buffer = []
        if buffer:
            yield compute_local_labels(buffer)

    hashed = edges.withColumns(
        {
            f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("node", "other")
        }
    )
    min_hash_label = F.min_by("name", F.xxhash64(F.lit(seed), "name")).alias("name")
    return (
        hashed.mapInArrow(label_partition, "node bigint, name bigint")
        .groupBy("node")
        .agg(min_hash_label)
    )


def _relabel(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    """Replace each value in ``column`` with its new label, leaving unmapped values unchanged."""
    lookup = label_map.select(F.col("node").alias(column), F.col("name").alias("_new"))
    return (
        skew_join(df, lookup, [column], "left")
        .withColumn(column, F.coalesce("_new", column))
        .drop("_new")
    )
