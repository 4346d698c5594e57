"""An exact Jaccard similarity join of word sets, using prefix filtering with multi-word signatures.

Based on Wang, Li and Feng, "Can we beat the prefix filtering?" (SIGMOD 2012). With every set sorted by
ascending word frequency, two sets that share ``o`` words have their first ``k`` shared words
within the first ``size - o + k`` words of both. Joining on ``k`` rare words at once keeps buckets
small even when the vocabulary stops growing with the data, and produces no false negatives.

Both set sizes are part of the join key, so ``o`` is as high as each specific pair requires. Texts generated from
the same template then join on the template's words only if they have few enough other words to match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import case_when
from gleanery.operators.joins import skew_join
from gleanery.storage.scratch import stage

# Per signature width, the maximum spare words (set size minus required overlap) before there are too many combinations.
_MAX_SPARE_WORDS = {3: 4, 2: 20}
_MAX_SIGNATURE_WORDS = max(_MAX_SPARE_WORDS)
_SIZE_BITS = 5
_TOLERANCE = 1e-9


def jaccard_similarity_join(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return all pairs of a left and a right set whose Jaccard similarity is at least ``threshold``.

    Both sides have a column ``words``: a sorted array of distinct strings. Duplicate sets are compared once.
    The result has ``left_words``, ``right_words`` and ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    combined = left.select("words", F.lit("left").alias("side")).union(
        right.select("words", F.lit("right"))
    )
    sets = stage(
        combined.distinct().withColumn("set_id", F.monotonically_increasing_id())
    )
    tokens = sets.select("set_id", "side", F.explode("words").alias("word"))
    words_by_frequency = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    ranked = stage(
        skew_join(tokens, tokens.groupBy("word").count(), ["word"])
        .groupBy("set_id", "side")
        .agg(words_by_frequency.alias("ranked"), F.count("*").cast("int").alias("size"))
    )

    signatures = (
        _build_signatures(ranked, side, threshold) for side in ("left", "right")
    )
    pairs = (
        skew_join(*signatures, ["signature"]).select("left_id", "right_id").distinct()
    )
    for side in ("left", "right"):
        pairs = skew_join(
            pairs,
            sets.select("set_id", "words").toDF(f"{side}_id", f"{side}_words"),
            [f"{side}_id"],
        )
    overlap = F.size(F.array_intersect("left_words", "right_words"))
    similarity = overlap / (F.size("left_words") + F.size("right_words") - overlap)
    return pairs.select(
        "left_words", "right_words", similarity.alias("similarity")
    ).filter(similarity >= threshold)


def _ceil_with_tolerance(value: Column) -> Column:
    return F.ceil(value - _TOLERANCE).cast("int")


def _size_bucket(size: Column) -> Column:
    """Round a size down to its leading bits, so large sets have few buckets to match. Small sizes are unchanged."""
    dropped_bits = F.greatest(F.length(F.bin(size)) - _SIZE_BITS, F.lit(0))
    return size - size % F.call_function("shiftleft", F.lit(1), dropped_bits)


def _signature_width(left_bucket: Column, threshold: float) -> Column:
    """Return the number of words per signature. Sets with many spare words use fewer to limit combinations."""
    min_overlap = _ceil_with_tolerance(left_bucket * threshold)
    widths = (
        (left_bucket - min_overlap <= max_spare, width)
        for width, max_spare in _MAX_SPARE_WORDS.items()
    )
    return F.least(min_overlap, case_when(widths, otherwise=1))


def _build_signatures(ranked: DataFrame, side: str, threshold: float) -> DataFrame:
    """Hash each combination of words in a set's rare-word prefix, once per size bucket that the set could match."""
    size = F.col("size")
    other_bucket = F.col("partner_class")
    other_sizes = F.sequence(
        _ceil_with_tolerance(size * threshold),
        F.floor(size / threshold + _TOLERANCE).cast("int"),
    )
    left_bucket, right_bucket = (
        (_size_bucket(size), other_bucket)
        if side == "left"
        else (other_bucket, _size_bucket(size))
    )
    min_overlap = _ceil_with_tolerance(
        F.greatest(
            size * threshold, (size + other_bucket) * threshold / (1 + threshold)
        )
    )
    signatures = (
        ranked.filter(F.col("side") == side)
        .withColumn(
            "partner_class",
            F.explode(F.array_distinct(F.transform(other_sizes, _size_bucket))),
        )
        .withColumns(
            {
                "spare": size - min_overlap,
                "width": _signature_width(left_bucket, threshold),
                "signature": F.xxhash64(left_bucket, right_bucket),
                "index": F.lit(-1),
            }
        )
    )
    for step in range(_MAX_SIGNATURE_WORDS):
        indexes = F.when(
            F.col("width") > step, F.sequence(F.col("index") + 1, F.col("spare") + step)
        )
        signatures = signatures.withColumn("index", F.explode_outer(indexes))
        signatures = signatures.withColumn(
            "signature", F.xxhash64("signature", F.get("ranked", "index"))
        )
    return signatures.select("signature", F.col("set_id").alias(f"{side}_id"))
