"""Matching many phrases against many texts with a single equi-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import words
from gleanery.operators.joins import skew_join
from gleanery.storage.scratch import stage

_BLOOM_FILTER_BITS = 2**16


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row for each occurrence of a ``phrase`` as consecutive words in a ``text``.

    The result has ``phrase`` and the other columns of ``texts``. Each text is split into n-grams for every
    phrase length, so the cost scales with the number of distinct phrase lengths rather than the number
    of phrases. A fixed-size Bloom filter on the phrases' first words prunes n-grams that cannot match.
    The phrases are staged, so Spark broadcasts them only if they are small.
    """
    tokenized = phrases.select("phrase", words("phrase").alias("words")).filter(
        F.size("words") > 0
    )
    lookup = stage(tokenized.withColumn("run", F.array_join("words", " ")))
    lengths, bits = lookup.agg(
        F.collect_set(F.size("words")),
        F.collect_set(_bloom_bit_index(F.get("words", 0))),
    ).first()

    other_cols = [name for name in texts.columns if name != "text"]
    ngrams = (
        texts.select(*other_cols, words("text").alias("words"))
        .select("*", F.posexplode("words").alias("start", "word"))
        .filter(_is_bit_set(_bloom_bit_index(F.col("word")), bits))
        .withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
        .filter("start + length <= size(words)")
        .select(
            *other_cols,
            F.expr("array_join(slice(words, start + 1, length), ' ') AS run")
        )
    )
    return skew_join(ngrams, lookup.drop("words"), ["run"]).drop("run")


def _bloom_bit_index(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(_BLOOM_FILTER_BITS))


def _is_bit_set(bit: Column, set_bits: list[int]) -> Column:
    bitmap = bytearray(_BLOOM_FILTER_BITS // 8)
    for index in set_bits:
        bitmap[index // 8] |= 1 << index % 8
    bitmap_bytes = F.split(F.lit(",".join(map(str, bitmap))), ",").cast("array<int>")
    return F.getbit(F.get(bitmap_bytes, F.shiftright(bit, 3)), bit % 8) == 1
