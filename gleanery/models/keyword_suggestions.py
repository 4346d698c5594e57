"""Suggest additional keywords for a project based on keyword co-occurrence in other projects."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.concurrency import together
from gleanery.models.features import is_held_out
from gleanery.operators.cooccurrence import shared_group_counts
from gleanery.operators.joins import skew_join, union_all
from gleanery.operators.numbering import global_running_sums
from gleanery.reports.keywords import normalize_keywords
from gleanery.storage.scratch import stage

logger = logging.getLogger(__name__)

MAX_SUGGESTIONS = 5

# Minimum number of projects two keywords must share to count as related.
_MIN_COOCCURRENCES = 2

# Sentinel added to every project to fall back on all keywords, ranked by popularity. Real keywords are never empty.
_WILDCARD = ""


def with_hidden_keyword(keywords: DataFrame) -> DataFrame:
    """Deduplicate each project's keywords, and flag the first as ``is_hidden`` in holdout projects with several."""
    project_keywords = (
        normalize_keywords(keywords)
        .groupBy("project_id", "keyword")
        .agg(F.min("id").alias("id"))
    )
    held_out = project_keywords.filter(is_held_out("project_id")).groupBy("project_id")
    hidden = held_out.agg(
        F.min("id").alias("id"), (F.count("*") > 1).alias("is_hidden")
    ).drop("project_id")
    return (
        project_keywords.join(hidden, "id", "left")
        .fillna({"is_hidden": False})
        .drop("id")
    )


def suggest_keywords(archive: Archive, keywords: DataFrame) -> DataFrame:
    """Return each project's ``hidden_keyword``, if any, and up to five ``suggestions`` based on visible keywords only.

    The hit rate on hidden keywords and that of a popularity baseline are written to the result table
    ``keyword_suggestions_quality``. The co-occurrence scores are written to ``keyword_companions``.
    """
    project_keywords = stage(with_hidden_keyword(keywords))
    visible = project_keywords.filter("NOT is_hidden").select("project_id", "keyword")
    popularity, pairs = together(
        archive.spark,
        lambda: global_running_sums(
            visible.groupBy("keyword").count(),
            [F.desc("count"), "keyword"],
            rank=F.lit(1),
        ),
        lambda: shared_group_counts(visible.toDF("group", "item"), _MIN_COOCCURRENCES),
    )
    cooccurrences = archive.keep_result(
        "keyword_companions", _cooccurring_keywords(pairs, popularity)
    )

    sorted_candidates = F.sort_array(
        F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "keyword")))
    )
    suggestions = archive.keep_result(
        "keyword_suggestions",
        union_all(
            [project_keywords, _best_candidates(visible, cooccurrences, popularity)]
        )
        .groupBy("project_id")
        .agg(
            F.max(F.when(F.col("is_hidden"), F.col("keyword"))).alias("hidden_keyword"),
            sorted_candidates["keyword"].alias("suggestions"),
        ),
    )
    metrics = archive.keep_result(
        "keyword_suggestions_quality", _hit_rates(suggestions, visible, popularity)
    )
    logger.info("keyword suggestions: %s", metrics.first().asDict())
    return suggestions


def _cooccurring_keywords(pairs: DataFrame, popularity: DataFrame) -> DataFrame:
    """Score and rank each keyword's co-occurring keywords (``companion``) by P(companion | keyword)."""
    directed = pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (keyword, companion)", "shared"
    )
    numbered = global_running_sums(
        directed, ["keyword", F.desc("shared"), "companion"], number=F.lit(1)
    )
    offsets = (
        numbered.groupBy("keyword")
        .agg(F.min("number").alias("first"))
        .join(popularity, "keyword")
    )
    return skew_join(numbered, offsets, ["keyword"]).selectExpr(
        "keyword", "companion", "shared / count AS score", "number - first + 1 AS rank"
    )


def _rank_tier(rank: Column) -> Column:
    """Bucket ranks by powers of two: ranks up to 15 are tier 0, 16-31 are tier 1, and so on."""
    return F.greatest(F.length(F.bin(rank)) - 4, F.lit(0))


def _best_candidates(
    visible: DataFrame, cooccurrences: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return each project's top new keywords, ranked by highest co-occurrence score, falling back on popularity.

    A candidate ranked beyond the project's keyword count plus five has at least five new keywords ahead of it.
    Pruning those candidates doesn't affect the result and avoids joining a hot keyword's entire list.
    """
    fallback = popularity.select(F.lit(_WILDCARD), "keyword", -F.col("rank"), "rank")
    candidates = cooccurrences.union(fallback).withColumn(
        "tier", _rank_tier(F.col("rank"))
    )
    depths = visible.groupBy("project_id").agg(
        (F.count("*") + MAX_SUGGESTIONS).alias("depth")
    )
    probes = skew_join(visible, depths, ["project_id"]).unionByName(
        depths.withColumn("keyword", F.lit(_WILDCARD))
    )
    tiered_probes = probes.withColumn(
        "tier", F.explode(F.sequence(F.lit(0), _rank_tier(F.col("depth"))))
    )
    scored = (
        skew_join(tiered_probes, candidates, ["keyword", "tier"])
        .filter("rank <= depth")
        .groupBy("project_id", F.col("companion").alias("keyword"))
        .agg(F.max("score").alias("score"))
        .join(visible, ["project_id", "keyword"], "left_anti")
    )
    rank = F.row_number().over(
        Window.partitionBy("project_id").orderBy(F.desc("score"), "keyword")
    )
    return (
        scored.withColumn("place", rank)
        .filter(F.col("place") <= MAX_SUGGESTIONS)
        .drop("score")
    )


def _hit_rates(
    suggestions: DataFrame, visible: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Compute hit rates for the suggestions and for a baseline of the five most popular keywords a project lacks."""
    ranks = popularity.select("keyword", "rank")
    test_df = suggestions.filter("hidden_keyword IS NOT NULL").selectExpr(
        "project_id",
        "hidden_keyword AS keyword",
        "array_contains(suggestions, hidden_keyword) AS is_hit",
    )
    visible_ranks = skew_join(
        visible.filter(is_held_out("project_id")),
        ranks.toDF("keyword", "own_rank"),
        ["keyword"],
    )
    return (
        skew_join(
            visible_ranks.drop("keyword"),
            skew_join(test_df, ranks, ["keyword"], "left"),
            ["project_id"],
        )
        .groupBy("project_id", "is_hit", "rank")
        .agg(F.count_if(F.col("own_rank") < F.col("rank")).alias("own_before"))
        .selectExpr(
            "count(*) AS hidden_keywords",
            "try_divide(count_if(is_hit), count(*)) AS hit_rate",
            f"try_divide(count_if(rank - own_before <= {MAX_SUGGESTIONS}), count(*)) AS most_used_hit_rate",
        )
    )
