"""Cluster projects into topics for browsing the archive, using k-means on their latent vectors.

Project texts are short and share few words, so k-means on raw TF-IDF vectors collapses into one
dominant cluster. Factorizing the project-term matrix first captures similarity between related terms. MLlib's
alternating least squares (ALS) keeps both factor matrices distributed, so the vocabulary needs no size limit.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.models.features import has_converged, project_terms
from gleanery.operators.joins import skew_join
from gleanery.operators.numbering import global_running_sums
from gleanery.storage.scratch import stage

# Document frequency bounds: terms that are too rare or too common don't distinguish topics.
_MIN_PROJECTS = 2
_MAX_SHARE = 0.5

_USES_PER_BLOCK = 20_000_000
_SEED = 7


def project_topics(
    projects: DataFrame,
    keywords: DataFrame,
    topics: int = 16,
    terms_per_topic: int = 8,
    als_iterations: int = 6,
    max_iterations: int = 50,
) -> DataFrame:
    """Return each project with its ``topic_id`` and that topic's project count and top terms.

    Topics are numbered from 1, largest first. Projects with no distinctive terms go in topic 0, which has no terms.
    ALS runs for ``als_iterations``; k-means runs until convergence and warns if it reaches ``max_iterations``.
    """
    terms = stage(project_terms(projects, keywords).distinct())
    num_projects = projects.count()
    doc_frequencies = terms.groupBy("term").agg(F.count("*").alias("projects"))
    vocabulary = doc_frequencies.filter(
        F.col("projects").between(_MIN_PROJECTS, _MAX_SHARE * num_projects)
    )
    doc_terms = stage(
        skew_join(terms, vocabulary, ["term"]).withColumnRenamed("project_id", "id")
    )
    if doc_terms.isEmpty():
        clusters = doc_terms.select("id", F.lit(0).alias("cluster"))
    else:
        clusters = stage(
            _cluster_vectors(
                _latent_vectors(doc_terms, num_projects, topics, als_iterations),
                topics,
                max_iterations,
            )
        )

    sizes = (
        clusters.groupBy("cluster")
        .agg(F.count("*").alias("size"), F.min("id").alias("first"))
        .collect()
    )
    sizes.sort(key=lambda row: (-row["size"], row["first"]))
    topic_id = F.array_position(
        F.lit([row["cluster"] for row in sizes]).cast("array<int>"), F.col("cluster")
    )
    assignments = clusters.select("id", topic_id.cast("int").alias("topic_id"))
    size = F.get(
        F.lit(
            [
                num_projects - sum(row["size"] for row in sizes),
                *(row["size"] for row in sizes),
            ]
        ),
        "topic_id",
    )

    top_terms = _top_topic_terms(
        skew_join(doc_terms, assignments, ["id"]), size, num_projects, terms_per_topic
    )
    all_projects = (
        projects.select("id").join(assignments, "id", "left").fillna({"topic_id": 0})
    )
    return skew_join(all_projects, top_terms, ["topic_id"], "left").select(
        F.col("id").alias("project_id"),
        "topic_id",
        size.cast("bigint").alias("topic_projects"),
        F.coalesce("topic_words", F.array()).alias("topic_words"),
    )


def _latent_vectors(
    doc_terms: DataFrame, num_projects: int, rank: int, iterations: int
) -> DataFrame:
    """Compute each project's latent ``vector`` using implicit-feedback ALS with IDF weights as ratings."""
    user_ids = global_running_sums(
        doc_terms.select("id").distinct(), ["id"], user=F.lit(1)
    )
    ratings = skew_join(doc_terms, user_ids, ["id"]).select(
        "user",
        F.hash("term").alias("item"),
        F.log(num_projects / F.col("projects")).alias("rating"),
    )
    num_blocks = max(
        doc_terms.sparkSession.sparkContext.defaultParallelism,
        doc_terms.count() // _USES_PER_BLOCK,
    )
    als = ALS(
        rank=rank,
        maxIter=iterations,
        implicitPrefs=True,
        seed=_SEED,
        finalStorageLevel="DISK_ONLY",
    )
    factors = (
        als.setNumBlocks(num_blocks).fit(ratings).userFactors.toDF("user", "vector")
    )
    return user_ids.join(factors, "user")


def _cluster_vectors(vectors: DataFrame, topics: int, max_iterations: int) -> DataFrame:
    """L2-normalize the vectors and assign each a k-means ``cluster``."""
    ml_vectors = vectors.select("id", array_to_vector(F.col("vector")).alias("vector"))
    normalized = stage(
        Normalizer(inputCol="vector", outputCol="features")
        .transform(ml_vectors)
        .drop("vector")
    )
    model = KMeans(
        k=topics, seed=_SEED, maxIter=max_iterations, tol=0.01, predictionCol="cluster"
    ).fit(normalized)
    has_converged("topics", model.summary.numIter, max_iterations)
    return model.transform(normalized).select("id", "cluster")


def _top_topic_terms(
    doc_terms: DataFrame, topic_size: Column, num_projects: int, terms_per_topic: int
) -> DataFrame:
    """Return the terms that contribute most to each topic's KL divergence from the whole catalog."""
    topic_frequency = F.col("count") / topic_size
    divergence = topic_frequency * F.log(
        topic_frequency * num_projects / F.col("projects")
    )
    return (
        doc_terms.groupBy("topic_id", "term", "projects")
        .count()
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("topic_id").orderBy(divergence.desc(), "term")
            ),
        )
        .filter(F.col("place") <= terms_per_topic)
        .groupBy("topic_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias(
                "topic_words"
            )
        )
    )
