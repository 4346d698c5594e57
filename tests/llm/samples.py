"""Small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import frame

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ki", "to", "na", "shi", "mo", "ru", "ye"],
    "ul": ["ul", "gra", "zd", "ov", "bre", "ich", "dz", "yn"],
    "éo": ["éo", "lai", "que", "ss", "ain", "où", "ph", "ère"],
}

# Inputs that break code that confuses bytes with characters, relies on Unicode case mapping or assumes at least one word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "one two",
    "ONE\tTwo",
    "É é İ ß ǅ K",
    "no break space\x1cor\x85next line",
    "nul\x00inside and a ﻿ mark",
    "😀😀 漢字かな交じり文 é 😀",
    "12345 67,89 ½ ²",
    "it's we'll I'M  'd''t\n\n  end  ",
]


def generate_text(rng: Random, num_words: int, language: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts, ids=None) -> DataFrame:
    return frame(
        spark, "doc_id bigint, text string", zip(ids or range(len(texts)), texts)
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's own columns, plus one that requires quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*names, "row", "_fields", "count", "a.b")}
    )
