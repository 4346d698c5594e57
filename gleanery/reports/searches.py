"""Reports on search term yield, overlap and coverage."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.integrity import join_projects
from gleanery.operators.cooccurrence import shared_group_counts, with_group_counts
from gleanery.operators.cover import greedy_cover
from gleanery.operators.joins import union_all
from gleanery.operators.phrases import find_phrases
from gleanery.schemas import SEARCH_PAGES
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources import search
from gleanery.storage.scratch import stage


def compute_term_yields(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count each search term's requests and the hits remaining after each harvest stage."""
    marked_pages = search.mark_kept_pages(
        search.get_search_responses(pages, search.SELECTION_FIELDS), settings
    )
    attempts_by_search = (
        pages.select("query_string", *SEARCH_PAGES.key)
        .distinct()
        .groupBy("query_string", "search_id")
    )
    stage_counts = union_all(
        [
            attempts_by_search.agg(
                F.lit(1).alias("searches"), F.count("*").alias("requests")
            ).drop("search_id"),
            marked_pages.select(
                "query_string",
                F.col("all_hits").alias("hits"),
                F.size("hits").alias("open_hits"),
                F.when(F.col("kept"), F.size("hits")).alias("kept_hits"),
            ),
            search.deduplicate_hits(marked_pages, settings).select(
                "query_string", F.lit(1).alias("new_projects")
            ),
        ]
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in stage_counts.columns[1:]
    )
    return (
        stage_counts.groupBy("query_string")
        .agg(*totals)
        .withColumn("new_share", F.try_divide("new_projects", "hits"))
    )


def _get_term_dataset_pairs(responses: DataFrame) -> DataFrame:
    """Return the distinct pairs of search term and dataset identifier in the search results."""
    return (
        search.explode_hits(responses)
        .filter("identifier != ''")
        .select("query_string", "identifier")
        .distinct()
    )


def compute_term_overlaps(pages: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of the result sets for each pair of terms with a dataset in common."""
    term_datasets = stage(
        _get_term_dataset_pairs(
            search.get_search_responses(pages, ["identifier"])
        ).toDF("item", "group")
    )
    return with_group_counts(shared_group_counts(term_datasets), term_datasets).select(
        F.col("item_a").alias("term_a"),
        F.col("item_b").alias("term_b"),
        F.col("groups_a").alias("datasets_a"),
        F.col("groups_b").alias("datasets_b"),
        "shared",
        (
            F.col("shared") / (F.col("groups_a") + F.col("groups_b") - F.col("shared"))
        ).alias("jaccard"),
    )


def select_covering_terms(
    pages: DataFrame, max_terms: int = 26, settings: Settings = DEFAULTS
) -> DataFrame:
    """Greedily select up to ``max_terms`` terms to maximize coverage of openly licensed datasets."""
    responses = search.filter_open_hits(
        search.get_search_responses(pages, ["identifier", "license"]), settings
    )
    term_datasets = stage(_get_term_dataset_pairs(responses).toDF("group", "item"))
    selected = greedy_cover(term_datasets, max_terms)
    terms = [term for term, _ in selected]
    gains = [gain for _, gain in selected]
    columns = {
        "pick": range(1, len(selected) + 1),
        "term": terms,
        "gained": gains,
        "covered": list(accumulate(gains)),
    }
    return pages.sparkSession.createDataFrame(
        pa.table(columns), "pick int, term string, gained bigint, covered bigint"
    ).withColumn(
        "covered_share",
        F.col("covered") / term_datasets.agg(F.count_distinct("item")).scalar(),
    )


def match_terms_to_projects(
    terms: DataFrame, projects: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Match terms to projects whose title, description or keywords contain them. ``terms`` must have one column."""
    project_texts = projects.selectExpr(
        "id AS project_id", "title", "description"
    ).unpivot("project_id", ["title", "description"], "field", "text")
    keyword_texts = keywords.select(
        "project_id", F.lit("keywords").alias("field"), F.col("keyword").alias("text")
    )
    field_flags = (
        F.bool_or(F.col("field") == name).alias(f"in_{name}")
        for name in ("title", "description", "keywords")
    )
    matches = (
        find_phrases(
            project_texts.unionByName(keyword_texts), terms.toDF("phrase").distinct()
        )
        .groupBy(F.col("phrase").alias("term"), "project_id")
        .agg(*field_flags)
    )
    return join_projects(matches, projects, how="left_semi").select(*matches.columns)
