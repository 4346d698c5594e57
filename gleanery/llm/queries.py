"""Queries that take ``(spark, data_dir)``, apply one operator to a full table and return row-level results.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet. Long outputs
are reported as SHA-256 digests, so that runs are easy to compare. Models are trained on some folds of the
documents, and the remaining documents are marked ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm import bpe, warc
from gleanery.llm.decontamination import find_contamination
from gleanery.llm.frames import fingerprint
from gleanery.llm.inputs import read_input, read_vocabulary
from gleanery.llm.language_id import identify_languages, train_dictionaries
from gleanery.llm.language_model import score_texts, train_language_model
from gleanery.llm.minhash import SimilaritySettings
from gleanery.llm.near_duplicates import find_near_duplicates
from gleanery.llm.neighbours import nearest_neighbours
from gleanery.llm.quality import score_quality, train_quality_model
from gleanery.llm.secret_scan import BASE_RULES, find_secrets
from gleanery.llm.sharding import assign_shards
from gleanery.llm.tasks import to_utf8
from gleanery.storage.scratch import create_scratch_folder


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity of three-word shingles and flag the ones to keep."""
    return find_near_duplicates(
        read_input(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=3, threshold=0.85),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    documents = read_input(spark, data_dir, "documents")
    return bpe.round_trip(
        documents, read_vocabulary(tokenizer_dir), packed=True
    ).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under log-bilinear and word-count models trained on a 90% split."""
    documents = read_input(spark, data_dir, "documents")
    held_out = _in_fold(0, of=10)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scores = score_texts(documents, model)
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, storing duplicate payloads as revisit records, and read the records back."""
    archive_dir = create_scratch_folder(spark).path
    warc.write_archives(read_input(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        F.col("fields")[warc.PAGE_ID.lower()].cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("fields")[warc.REFERS_TO_PAGE_ID.lower()]
        .cast("bigint")
        .alias("refers_to"),
        "error",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with dictionaries trained on an 80% split; ``score`` is the winning margin."""
    documents = read_input(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        documents, train_dictionaries(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", F.col("margin").alias("score"), "rejected"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours by cosine of each vector whose id is divisible by 50."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on a 75% split; 0.7 or more is positive."""
    documents = read_input(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_quality_model(
        documents, read_input(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out, "score", predicted
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a ten-word benchmark window, and report the matching items."""
    documents, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards, counting 8 bytes per id. Identical texts share a shard."""
    document_sizes = read_input(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(to_utf8()).cast("bigint") + 8).alias("size"),
        F.crc32(to_utf8()).alias("text_crc32"),
        fingerprint("text").alias("text_digest"),
    )
    assignments = assign_shards(
        document_sizes,
        24,
        group=F.col("text_digest"),
        size=F.col("size"),
        order=["doc_id"],
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")
