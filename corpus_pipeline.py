"""Convert raw documents to token ids for training, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Each stage's
output is written as Parquet to the shared checkpoint folder and read back by the next, so losing an executor
never recomputes a completed stage. All stages except the last preserve their input columns, and every stage
returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm import bpe
from gleanery.llm.decontamination import drop_contaminated
from gleanery.llm.inputs import read_input, read_vocabulary
from gleanery.llm.language_id import identify_languages, train_dictionaries
from gleanery.llm.minhash import SimilaritySettings
from gleanery.llm.near_duplicates import drop_near_duplicates
from gleanery.llm.secret_scan import redact_secrets
from gleanery.llm.tasks import to_utf8
from gleanery.session import build_session
from gleanery.storage.scratch import create_scratch_folder, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that don't clearly match one of the languages in ``lang``, including ties.

    A document's own ``lang``, null or not, is ignored when classifying it. Texts that are null or have no letters
    are dropped, as are all rows if no document has a language label. Long texts are classified without
    truncation, and duplicate rows get the same result.
    """
    classified = identify_languages(
        docs.select("text", F.struct("*").alias("row")), train_dictionaries(docs)
    )
    return classified.filter(~F.col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (80% similarity on five-word shingles), keeping the lowest id in each cluster.

    Texts that are null or have no words never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share any word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a marker and recompute ``n_chars``. Rows without secrets pass through unchanged."""
    redacted = redact_secrets(docs.select("doc_id", "text", F.struct("*").alias("row")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.size("secrets") > 0, new_length).otherwise(F.col("row.n_chars")),
        )
    return redacted.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    Null and empty texts produce no tokens. Existing columns with these names are overwritten.
    """
    encoded = bpe.round_trip(
        docs.select("text", F.struct("*").alias("row")), read_vocabulary()
    )
    row = F.col("row").withField("token_ids", F.col("token_ids")).dropFields("text")
    row = row.withField("n_tokens", F.size("token_ids").cast("bigint"))
    return encoded.select(
        row.withField("round_trip", F.col("decoded") == to_utf8()).alias("row")
    ).select("row.*")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the tokenized corpus."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        path = create_scratch_folder(spark).path
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line and clean up its scratch tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized corpus")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
