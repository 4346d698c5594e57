"""Parse the HTML listings that identify each feed's open-access studies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.statuses import request_succeeded
from gleanery.functions.text import or_empty
from gleanery.operators.joins import union_all
from gleanery.operators.picks import first_per_key
from gleanery.operators.sequences import take_contiguous_pages, with_running_total
from gleanery.settings import DEFAULTS, Settings

# Matches a listing's pagination counter: the number of studies shown so far and the total.
COUNTER_PATTERN = r"(?U)Showing\s+([0-9]+)\s*/\s*([0-9]+)"


def get_listing_responses(
    listing_pages_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each successful page's distinct ``studies`` in order and its ``promises_more`` pagination flag."""
    link_pattern = "(?i)" + settings.feed.listing_link_pattern.replace(
        "{study}", settings.feed.study_pattern
    )
    body = or_empty("body")
    studies = F.array_distinct(
        F.transform(
            F.regexp_extract_all(body, F.lit(link_pattern), 1),
            lambda study: F.upper(study),
        )
    )
    shown, total = (
        F.regexp_extract(body, COUNTER_PATTERN, group).try_cast("decimal(38,0)")
        for group in (1, 2)
    )
    parsed_df = listing_pages_df.filter(request_succeeded()).select(
        "feed_id",
        "page",
        "attempt",
        studies.alias("studies"),
        F.coalesce(shown < total, F.lit(False)).alias("promises_more"),
    )
    return first_per_key(parsed_df, ["feed_id", "page"], ["attempt"])


def get_contiguous_pages(
    listing_pages_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each listing's contiguous successful pages from page 0, stopping after one reports no more results."""
    responses_df = get_listing_responses(listing_pages_df, settings)
    return take_contiguous_pages(
        responses_df, "feed_id", "page", 0, F.lit(True), F.col("promises_more")
    )


def get_open_studies(
    listing_pages_df: DataFrame, feed_pages_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each feed's distinct open study numbers, with the ``page`` and ``place`` of their first occurrence.

    A feed with no listed studies falls back to the default studies, flagged with ``is_default``.
    """
    pages_df = get_contiguous_pages(listing_pages_df, settings)
    occurrences_df = pages_df.select(
        "feed_id", "page", F.posexplode("studies").alias("place", "study_number")
    )
    studies_df = first_per_key(
        occurrences_df, ["feed_id", "study_number"], ["page", "place"]
    )

    feed_id_dfs = [
        feed_pages_df.select("feed_id"),
        listing_pages_df.select("feed_id"),
        occurrences_df.select("feed_id", "place"),
    ]
    fallback_feeds_df = (
        union_all(feed_id_dfs)
        .groupBy("feed_id")
        .agg(F.count("place").alias("found"))
        .filter("found = 0")
    )
    default_studies = F.lit(list(settings.feed.default_open_studies)).cast(
        "array<string>"
    )
    defaults_df = fallback_feeds_df.select(
        "feed_id",
        F.lit(0).alias("page"),
        F.posexplode(F.array_distinct(default_studies)).alias("place", "study_number"),
    )
    return studies_df.withColumn("is_default", F.lit(False)).unionByName(
        defaults_df.withColumn("is_default", F.lit(True))
    )


def with_study_ordinal(studies_df: DataFrame) -> DataFrame:
    """Return the open studies with their 1-based ``ordinal`` within each feed's list."""
    numbered_df = with_running_total(
        studies_df, ["feed_id"], ["page", "place"], F.lit(1), "ordinal"
    )
    return numbered_df.select(
        "feed_id", "study_number", F.col("ordinal").cast("int"), "is_default"
    )
