"""Author profiles and co-authorship graph analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.integrity import join_projects
from gleanery.catalog.rows import AUTHOR
from gleanery.functions.text import folded
from gleanery.operators.components import connected_components
from gleanery.operators.joins import skew_join
from gleanery.operators.partners import count_distinct_neighbors
from gleanery.operators.ranking import compute_pagerank
from gleanery.storage.scratch import stage
from gleanery.vocabulary import SUCCEEDED


def get_project_authors(persons: DataFrame) -> DataFrame:
    """Return distinct ``project_id`` and ``author`` pairs, where ``author`` is the trimmed, lowercased name."""
    authors = persons.filter(F.col("role") == AUTHOR).select(
        "project_id", folded("name").alias("author")
    )
    return authors.filter("author != ''").distinct()


def build_author_profiles(
    persons: DataFrame, projects: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each author's project, repository, distinct co-author and downloaded file counts, and first project ID."""
    download_counts = (
        files.filter(F.col("status") == SUCCEEDED)
        .groupBy(F.col("project_id").alias("id"))
        .count()
    )
    authorships = stage(
        join_projects(
            get_project_authors(persons),
            projects.join(download_counts, "id", "left"),
            "repository_id",
            "count",
        )
    )
    coauthor_counts = count_distinct_neighbors(
        authorships.select("project_id", "author").toDF("group", "item")
    ).toDF("author", "coauthors")
    return (
        authorships.groupBy("author")
        .agg(
            F.count("*").alias("projects"),
            F.count_distinct("repository_id").alias("repositories"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("files_succeeded"),
            F.min("project_id").alias("first_project_id"),
        )
        .join(coauthor_counts, "author")
        .select(
            "author",
            "projects",
            "repositories",
            "coauthors",
            "files_succeeded",
            "first_project_id",
        )
    )


def find_coauthor_communities(persons: DataFrame) -> DataFrame:
    """Assign each author to a connected component of the co-authorship graph, identified by its lowest project ID."""
    authorships = stage(get_project_authors(persons).toDF("node", "tie"))
    project_components = connected_components(
        authorships.select("node").distinct(), authorships
    )
    author_components = stage(
        skew_join(
            authorships.groupBy("tie").agg(F.min("node").alias("node")),
            project_components,
            ["node"],
        )
    )
    return skew_join(
        author_components, author_components.groupBy("component").count(), ["component"]
    ).select(
        F.col("tie").alias("author"),
        F.col("component").alias("group_id"),
        F.col("count").alias("group_authors"),
        F.col("size").alias("group_projects"),
    )


def compute_author_centrality(
    persons: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each author's project count and PageRank score, propagating scores through shared projects."""
    return compute_pagerank(
        get_project_authors(persons).toDF("group", "item"), iterations, damping
    ).toDF("author", "projects", "score")
