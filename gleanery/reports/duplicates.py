"""Detect likely duplicate datasets stored under different catalogue keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import folded, or_null, stripped, words
from gleanery.operators.components import connected_components
from gleanery.operators.joins import skew_join
from gleanery.operators.similarity import jaccard_similarity_join
from gleanery.settings import DEFAULTS, Settings


def cluster_duplicate_projects(projects: DataFrame) -> DataFrame:
    """Cluster projects across repositories into connected components linked by shared DOIs or URLs."""
    doi = F.regexp_replace(folded("doi"), r"\Adoi:", "")
    match_keys = F.array(
        F.concat(F.lit("doi "), or_null(doi)),
        F.concat(F.lit("url "), or_null(stripped("project_url"))),
    )
    node = F.col("id").alias("node")
    edges = projects.select(node, F.explode(match_keys).alias("tie")).filter(
        "tie IS NOT NULL"
    )
    return connected_components(projects.select(node), edges).toDF(
        "project_id", "cluster_id", "cluster_size"
    )


def match_projects_by_title(
    projects: DataFrame,
    threshold: float = 0.8,
    min_words: int = 4,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Match search-site projects to feed-site projects by the Jaccard similarity of their title words."""
    title_words = F.sort_array(F.array_distinct(words("title")))
    search_projects, feed_projects = (
        projects.filter(F.col("repository_id") == site.repository.id)
        .select("id", title_words.alias("words"))
        .filter(F.size("words") >= min_words)
        for site in (settings.search, settings.feed)
    )
    pairs = jaccard_similarity_join(search_projects, feed_projects, threshold)
    pairs = skew_join(
        search_projects.toDF("search_project_id", "left_words"), pairs, ["left_words"]
    )
    pairs = skew_join(
        pairs, feed_projects.toDF("feed_project_id", "right_words"), ["right_words"]
    )
    return pairs.select("search_project_id", "feed_project_id", "similarity")
