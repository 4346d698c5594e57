"""Near-duplicate document clustering using MinHash LSH with tensored banding and exact verification of each edge.

Identical shingle sets are deduplicated first. The rest are bucketed by their left half-keys, and right half-keys
are compared within the task, so a set is shuffled once per left half-key rather than once per hash table. Only
buckets skewed by a common passage are repartitioned by their full table keys.

The pairs in a large cluster are never fully enumerated. First, each set is verified against two random candidates,
which connects dense clusters and leaves few edges between the resulting components (Holm et al., "Random k-out
subgraph leaves only O(n/k) inter-component edges", 2019). Then all cross-component candidates are verified. Edges
within a component are skipped because they cannot change the result. Both passes work on tiles of bounded size.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import top_n_per_key, join_lookup
from gleanery.llm.minhash import (
    SIGNATURE_SCHEMA,
    SimilaritySettings,
    generate_candidate_pairs,
    compute_signatures,
)
from gleanery.llm.tasks import map_chunks, prefer_small_batches, to_utf8, rebatch_by_key
from gleanery.operators.components import components_from_edges
from gleanery.operators.joins import skew_join
from gleanery.storage.scratch import stage

_SKETCH = ("doc_id", "n_shingles", "right", "parity")


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_rows: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the lowest id in the document's connected component. Texts are split on ASCII whitespace,
    with A-Z lowercased, and are never truncated. A text with fewer words than the shingle size yields a single
    shingle of all its words. ``block_rows`` controls the tile size and does not affect the result.

    A null or wordless text has no shingles and forms its own component. Rows with the same id count as one
    document, and each gets a result. A row with a null id is never matched: its component is null and it is kept.
    Empty input gives an empty result, and other columns are ignored.
    """

    def signature(texts: pa.Array) -> pa.Array:
        return compute_signatures(texts, similarity)

    prefer_small_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint"), to_utf8().alias("text"))
    signatures = stage(
        texts.withColumn(
            "set", map_chunks(signature, F.col("text"), SIGNATURE_SCHEMA)
        ).select("doc_id", "set.*")
    )
    is_valid = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    unique_sets = stage(
        top_n_per_key(signatures.filter(is_valid), "digest", ["doc_id"], 1)
    )

    entries = unique_sets.select("doc_id", F.explode("left").alias("bucket"))
    members = stage(
        skew_join(
            entries, entries.groupBy("bucket").count().filter("count > 1"), ["bucket"]
        )
    )
    canonical_ids = unique_sets.select("digest", F.col("doc_id").alias("other"))
    duplicate_edges = skew_join(
        signatures.filter(is_valid), canonical_ids, ["digest"]
    ).select(F.col("doc_id").alias("node"), "other")

    sampled_pairs = stage(
        _pick_two_pairs_per_set(
            _find_candidates(
                _assign_blocks(members, block_rows),
                unique_sets,
                similarity,
                first_only=True,
            )
        )
    )
    components = stage(
        components_from_edges(
            _confirmed(sampled_pairs, texts, similarity).unionByName(duplicate_edges)
        )
    )
    buckets = _unresolved_buckets(
        _with_component(members, components),
        unique_sets,
        similarity.halves * block_rows,
    )
    tiles = _cross_component_tiles(buckets, block_rows)
    remaining_pairs = stage(
        _undirected(
            _find_candidates(tiles, unique_sets, similarity, first_only=False)
        ).subtract(sampled_pairs)
    )
    clustered = _with_component(signatures.select("doc_id", "n_shingles"), components)
    if not remaining_pairs.isEmpty():
        component_edges = _cross_component_links(
            _confirmed(remaining_pairs, texts, similarity), components
        )
        clustered = _with_component(
            clustered.withColumnRenamed("component", "part"),
            components_from_edges(component_edges),
            "part",
        )

    is_kept = F.col("doc_id").eqNullSafe(F.col("component")).alias("kept")
    return clustered.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows with the same id are deduplicated to one whose text sorts first, treating null text as empty.
    """
    status_counts = (
        find_near_duplicates(documents, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = stage(status_counts.filter("NOT kept OR count > 1").drop("count"))
    deduplicated = join_lookup(
        documents, flagged_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicates_by_id = join_lookup(
            documents, duplicate_ids, ["doc_id"], "left_semi"
        ).groupBy("doc_id")
        deduplicated = deduplicated.unionByName(
            duplicates_by_id.agg(
                F.min_by(F.struct("*"), to_utf8()).alias("row")
            ).select("row.*")
        )
    output_columns = (F.col("row")[name].alias(name) for name in documents.columns)
    return deduplicated.select(F.struct("*").alias("row")).select(*output_columns)


def _with_component(
    rows: DataFrame, components: DataFrame, node: str = "doc_id"
) -> DataFrame:
    joined = skew_join(
        rows, components.select(F.col("node").alias(node), "component"), [node], "left"
    )
    return joined.withColumn("component", F.coalesce("component", node))


def _cross_component_links(links: DataFrame, components: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        links = (
            _with_component(links, components, endpoint)
            .withColumn(endpoint, F.col("component"))
            .drop("component")
        )
    return links


def _block(count: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), count)


def _assign_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each left half-key bucket into disjoint tiles and give its sets a pseudorandom sort key."""
    tile = F.xxhash64("bucket", _block(F.ceil(F.col("count") / block_rows)))
    return members.withColumns(
        {
            "tile": tile,
            "run": F.xxhash64("doc_id", "bucket"),
            "component": F.col("doc_id"),
        }
    )


def _unresolved_buckets(
    members: DataFrame, unique_sets: DataFrame, skew_threshold: int
) -> DataFrame:
    """Return the members of buckets that span multiple components, joined with their ``_bucket_stats``.

    A left half-key bucket with more than ``skew_threshold`` sets outside its largest component is split by full
    table key, which produces far fewer collisions.
    """
    members = members.drop("count")
    stats = stage(_bucket_stats(members))
    with_stats = skew_join(members, stats, ["bucket"])
    is_skewed = F.col("loose") > skew_threshold
    if stats.filter(is_skewed).isEmpty():
        return with_stats
    skewed_members = skew_join(
        with_stats.filter(is_skewed), unique_sets.select("doc_id", "right"), ["doc_id"]
    )
    rebucketed = skewed_members.withColumn("right", F.explode("right")).withColumn(
        "bucket", F.xxhash64("bucket", "right")
    )
    rebucketed = stage(rebucketed.select(members.columns))
    return with_stats.filter(~is_skewed).unionByName(
        skew_join(rebucketed, _bucket_stats(rebucketed), ["bucket"])
    )


def _bucket_stats(members: DataFrame) -> DataFrame:
    """Return each multi-component bucket's largest component (``main``) and count of sets outside it (``loose``)."""
    component_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    non_main_count = (F.sum("count") - F.max("count")).alias("loose")
    return component_sizes.agg(
        F.max(F.struct("count", "component")).alias("main"), non_main_count
    ).filter("loose > 0")


def _cross_component_tiles(buckets: DataFrame, block_rows: int) -> DataFrame:
    """Build tiles that cover every pair of sets in a bucket, except pairs within its main component.

    Sets outside the main component go into the first blocks. Each tile pairs one of those blocks with any block.
    """
    non_main_blocks, main_blocks = (
        F.ceil(F.col(count_col) / block_rows) for count_col in ("loose", "main.count")
    )
    is_non_main = F.col("component") != F.col("main.component")
    block_id = F.when(is_non_main, _block(non_main_blocks)).otherwise(
        non_main_blocks + _block(main_blocks)
    )
    paired_block_id = F.explode(
        F.sequence(
            F.lit(0),
            non_main_blocks + F.when(is_non_main, main_blocks).otherwise(0) - 1,
        )
    )
    replicated = buckets.withColumn("own", block_id).withColumn(
        "facing", paired_block_id
    )
    tile = F.xxhash64("bucket", F.least("own", "facing"), F.greatest("own", "facing"))
    run_key = F.when(F.col("own") == F.col("facing"), F.col("component")).otherwise(
        F.col("own")
    )
    return replicated.withColumns({"tile": tile, "run": run_key})


def _find_candidates(
    tiles: DataFrame,
    unique_sets: DataFrame,
    similarity: SimilaritySettings,
    first_only: bool,
) -> DataFrame:
    def candidate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            for pairs in generate_candidate_pairs(batch, similarity, first_only):
                if pairs.size:
                    yield pa.record_batch(
                        [batch["doc_id"].take(indices) for indices in pairs],
                        ["node", "other"],
                    )

    with_sketches = skew_join(
        tiles.select("doc_id", "tile", "run", "component"),
        unique_sets.select(*_SKETCH),
        ["doc_id"],
    )
    sorted_tiles = with_sketches.repartition("tile").sortWithinPartitions("tile", "run")
    return sorted_tiles.mapInArrow(candidate_pairs, "node bigint, other bigint")


def _pick_two_pairs_per_set(pairs: DataFrame) -> DataFrame:
    directed_edges = (
        F.struct(F.col(a).alias("node"), F.col(b).alias("other"))
        for a, b in (pairs.columns, pairs.columns[::-1])
    )
    pair_hash = F.xxhash64("node", "other")
    sampled_neighbours = F.array(
        F.min_by("other", pair_hash), F.max_by("other", pair_hash)
    ).alias("picks")
    sampled = (
        pairs.select(F.inline(F.array(*directed_edges)))
        .groupBy("node")
        .agg(sampled_neighbours)
    )
    return _undirected(sampled.select("node", F.explode("picks").alias("other")))


def _undirected(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ).distinct()


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the pairs whose full shingle sets pass the similarity check. Only texts used in a pair are shuffled."""

    @F.arrow_udf("boolean")
    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                similarity.links(left.as_py(), right.as_py())
                for left, right in zip(left_texts, right_texts)
            ),
            pa.bool_(),
        )

    candidate_ids = pairs.select(F.explode(F.array("node", "other")).alias("doc_id"))
    candidate_texts = stage(join_lookup(texts, candidate_ids, ["doc_id"], "left_semi"))
    for endpoint in ("node", "other"):
        pairs = skew_join(
            pairs, candidate_texts.toDF(endpoint, f"{endpoint}_text"), [endpoint]
        )
    return pairs.filter(is_similar("node_text", "other_text")).select("node", "other")
