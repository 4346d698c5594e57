"""Keyword usage reports. Keywords are trimmed and lowercased for comparison, and blanks are ignored."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.catalog.integrity import join_projects
from gleanery.functions.text import folded, is_blank
from gleanery.operators.cooccurrence import shared_group_counts, with_group_counts
from gleanery.storage.scratch import stage


def normalize_keywords(keywords: DataFrame) -> DataFrame:
    """Drop blank keywords, then trim and lowercase the rest."""
    return keywords.filter(~is_blank("keyword")).withColumn(
        "keyword", folded("keyword")
    )


def get_project_keywords(keywords: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``project_id`` and normalized ``keyword``."""
    return normalize_keywords(keywords).select("project_id", "keyword").distinct()


def get_top_keywords(
    projects: DataFrame, keywords: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each repository's top keywords by project count. Each task keeps only its local top N for ranking."""
    rank = F.row_number().over(
        Window.partitionBy("repository_id").orderBy(F.desc("projects"), "keyword")
    )
    return (
        join_projects(get_project_keywords(keywords), projects, "repository_id")
        .groupBy("repository_id", "keyword")
        .agg(F.count("*").alias("projects"))
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(projects.groupBy("repository_id").count(), "repository_id")
        .select(
            "repository_id",
            "place",
            "keyword",
            "projects",
            (F.col("projects") / F.col("count")).alias("share"),
        )
    )


def compute_keyword_cooccurrence(
    keywords: DataFrame, min_projects: int = 3
) -> DataFrame:
    """Return keyword pairs that co-occur in at least ``min_projects`` projects, with their lift."""
    project_keywords = stage(get_project_keywords(keywords).toDF("group", "item"))
    total_projects = project_keywords.agg(
        F.count_distinct("group").cast("double")
    ).scalar()
    return with_group_counts(
        shared_group_counts(project_keywords, min_projects), project_keywords
    ).select(
        F.col("item_a").alias("keyword_a"),
        F.col("item_b").alias("keyword_b"),
        F.col("shared").alias("together"),
        F.col("groups_a").alias("projects_a"),
        F.col("groups_b").alias("projects_b"),
        (
            F.col("shared")
            * total_projects
            / (F.col("groups_a").cast("double") * F.col("groups_b"))
        ).alias("lift"),
    )


def estimate_frequent_keywords(
    keywords: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find keywords making up at least ``min_share`` of all keyword rows, using a mergeable frequent-items sketch.

    A sketch with m counters has an error of at most 3.5 / m of the total. Keeping the error below half the
    tolerance and setting the threshold at ``min_share - tolerance / 2`` guarantees that no keyword above
    ``min_share`` is missed and none below ``min_share - tolerance`` is reported.
    """
    threshold = min_share - tolerance / 2
    k = ceil(1 / (min_share - tolerance))
    num_counters = ceil(7 / tolerance)
    top_k = F.call_function(
        "approx_top_k", F.col("keyword"), F.lit(k), F.lit(max(k, num_counters))
    )
    return (
        normalize_keywords(keywords)
        .agg(top_k.alias("top"), F.count("*").alias("total"))
        .select(F.inline("top").alias("keyword", "estimate"), "total")
        .filter(F.col("estimate") >= F.col("total") * threshold)
    )
