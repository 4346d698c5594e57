"""Work lists of the harvester's pending metadata requests.

Every list eventually drains if valid responses to all its requests keep being landed. A request with no logged
attempt is 'missing', and one whose attempts all failed is 'failed'. Requests that returned 404 or 410 aren't retried.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.links import format_url_template, percent_encoded
from gleanery.functions.statuses import request_is_gone, request_succeeded
from gleanery.operators.joins import skew_join, union_all
from gleanery.operators.picks import first_per_key
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources import feed, file_lists, listing, search
from gleanery.sources.responses import FAILED, MALFORMED
from gleanery.storage.scratch import stage

MISSING = "missing"
RESTART = "restart"
_ANSWERED = "answered"
_COMPLETE = "complete"
_GONE = "gone"


def get_pending_search_requests(
    pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The search pages to fetch next: where a search broke off, and page 1 of each term never searched for.

    A search that ended at an empty page, at closed licences or at the page limit is complete. A damaged page stays
    its search's answer for good, so the term is searched anew: a 'restart' at page 1, without a ``search_id`` yet.
    """
    marked_pages = stage(
        search.mark_kept_pages(
            search.get_search_responses(pages, ["license"]), settings
        ).drop("rejected_body")
    )
    next_page = (F.count_if("kept") + 1).cast("int").alias("page")
    resume_points = marked_pages.groupBy("search_id").agg(
        F.min("query_string").alias("query_string"), next_page
    )
    resume_points = _with_request_outcome(
        resume_points, pages, "search_id", "page"
    ).join(
        marked_pages.select("search_id", "page", "state"), ["search_id", "page"], "left"
    )
    reason = (
        F.when(F.col("page") > settings.search.max_pages, _COMPLETE)
        .when(F.col("state") == MALFORMED, RESTART)
        .when(F.col("fate") == _ANSWERED, _COMPLETE)
        .otherwise(F.col("fate"))
    )
    incomplete = _find_incomplete_crawls(
        resume_points.withColumn("reason", reason), "search_id", "query_string"
    )

    terms = F.explode(
        F.array_distinct(F.lit(list(settings.search.terms)).cast("array<string>"))
    )
    configured_terms = pages.sparkSession.range(1).select(terms.alias("query_string"))
    unsearched = configured_terms.join(
        pages.select("query_string").distinct(), "query_string", "left_anti"
    )
    pending = union_all(
        [
            incomplete,
            unsearched.withColumns(
                {"page": F.lit(1), "reason": F.lit("never searched")}
            ),
        ]
    )
    template = settings.search.repository.url + settings.search.search_path
    url = format_url_template(
        template, term=percent_encoded("query_string"), page=F.col("page")
    )
    return pending.select(
        "search_id", "query_string", "page", "reason", url.alias("url")
    )


def get_pending_feed_requests(
    pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the OAI-PMH request that resumes each incomplete feed from its last valid resumption token.

    ``noRecordsMatch`` completes a feed. A malformed page, a rejected token or a token returning 404 or 410 triggers
    a 'restart' of the set at page 1 with a null ``feed_id``. A set whose first page returned 404 or 410 is skipped.
    """
    page_states = stage(feed.get_feed_page_states(pages).drop("rejected_body"))
    last_pages = (
        feed.get_harvested_pages(page_states)
        .filter("is_last")
        .select("feed_id", "page", "token")
    )
    feeds = (
        pages.groupBy("feed_id")
        .agg(F.min("set_spec").alias("set_spec"))
        .join(last_pages, "feed_id", "left")
    )
    resume_points = _with_request_outcome(
        feeds.withColumn("page", F.coalesce(F.col("page") + 1, F.lit(1))),
        pages,
        "feed_id",
        "page",
    )
    resume_points = resume_points.join(
        page_states.select("feed_id", "page", "error_code"), ["feed_id", "page"], "left"
    )
    has_started = F.col("page") > 1
    reason = (
        F.when(
            (has_started & F.col("token").isNull())
            | (F.col("error_code") == "noRecordsMatch"),
            _COMPLETE,
        )
        .when(
            (F.col("fate") == _ANSWERED) | (has_started & (F.col("fate") == _GONE)),
            RESTART,
        )
        .otherwise(F.col("fate"))
    )
    pending = _find_incomplete_crawls(
        resume_points.withColumn("reason", reason), "feed_id", "set_spec"
    )

    token = F.when(F.col("reason") != RESTART, F.col("token"))
    base_url = f"{settings.feed.feed_url}?verb=ListRecords"
    url = F.coalesce(
        F.concat(F.lit(f"{base_url}&resumptionToken="), percent_encoded(token)),
        F.concat(
            F.lit(f"{base_url}&metadataPrefix=oai_dc&set="), percent_encoded("set_spec")
        ),
    )
    return pending.select(
        "feed_id",
        "set_spec",
        "page",
        token.alias("request_token"),
        "reason",
        url.alias("url"),
    )


def get_pending_listing_requests(
    listing_pages: DataFrame, feed_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the next listing page to fetch for each feed whose list of open studies is missing or incomplete."""
    last_pages = (
        listing.get_contiguous_pages(listing_pages, settings)
        .filter("is_last")
        .select("feed_id", "page", "promises_more")
    )
    feeds = union_all(
        pages.select("feed_id") for pages in (listing_pages, feed_pages)
    ).distinct()
    incomplete = feeds.join(last_pages, "feed_id", "left").filter(
        "promises_more IS NOT false"
    )
    resume_points = incomplete.withColumn(
        "page", F.coalesce(F.col("page") + 1, F.lit(0))
    )
    pending = _with_request_outcome(
        resume_points, listing_pages, "feed_id", "page"
    ).filter(_needs_fetch("fate"))
    url = format_url_template(settings.feed.listing_url, page=F.col("page"))
    return pending.select(
        "feed_id", "page", F.col("fate").alias("reason"), url.alias("url")
    )


def get_pending_file_list_requests(
    datasets: DataFrame, responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the URLs to request for datasets that have a DOI but no file list yet.

    Each dataset uses the first unattempted URL on its routes, falling back to the first failed one.
    The ``datasets`` column counts the datasets per URL; ``doi`` and ``route`` come from the first of them.
    """
    latest_responses = file_lists.get_latest_api_responses(
        responses, *file_lists.POINTER_COLUMNS, settings=settings
    )
    start_requests = stage(
        skew_join(
            file_lists.get_route_start_urls(datasets, settings),
            latest_responses,
            ["url"],
            "left",
        )
    )
    next_url = F.coalesce(
        *(
            F.when(F.col("via") == pointer, F.col(pointer))
            for pointer in file_lists.POINTER_COLUMNS
        )
    )
    next_requests = start_requests.withColumns(
        {"url": next_url, "via": F.lit("url")}
    ).filter("url IS NOT NULL")
    requests = _with_request_outcome(
        start_requests.union(next_requests), responses, "url"
    ).withColumn("is_list", F.col("via") == "url")

    priority_order = [
        ~_needs_fetch("fate"),
        F.col("fate") != MISSING,
        "rank",
        "is_list",
    ]
    has_list = F.bool_or(F.col("is_list") & (F.col("fate") == _ANSWERED))
    candidates = requests.select(
        *search.HIT_ORDER, "doi", "url", "fate", "rank", "is_list"
    )
    pending = first_per_key(
        candidates, search.HIT_ORDER, priority_order, has_list=has_list
    )
    pending = pending.filter(_needs_fetch("fate") & ~F.col("has_list"))
    route = F.get(F.lit(list(file_lists.ROUTES)), "rank").alias("route")
    per_url = first_per_key(pending, ["url"], search.HIT_ORDER, datasets=F.count("*"))
    return per_url.select(
        "url", route, F.col("fate").alias("reason"), "doi", "datasets"
    )


def _with_request_outcome(
    requests: DataFrame, attempts: DataFrame, *keys: str
) -> DataFrame:
    """Add each request's outcome as the ``fate`` column: 'answered', 'gone', 'failed' or 'missing'."""
    outcome = (
        F.when(F.bool_or(request_succeeded()), _ANSWERED)
        .when(F.bool_or(request_is_gone()), _GONE)
        .otherwise(FAILED)
    )
    return skew_join(
        requests, attempts.groupBy(*keys).agg(outcome.alias("fate")), keys, "left"
    ).fillna({"fate": MISSING})


def _needs_fetch(outcome_col: str) -> Column:
    return F.col(outcome_col).isin(MISSING, FAILED)


def _find_incomplete_crawls(
    crawls: DataFrame, id_col: str, group_col: str
) -> DataFrame:
    """Return the crawls to resume or restart for each ``group_col`` value. Restarts get page 1 and a null id.

    A crawl is resumed unless a later one in its group is complete. Only the group's latest crawl can be restarted.
    """
    crawl_id = F.col(id_col)
    is_restart = F.col("reason") == RESTART
    last_complete = F.max(F.when(F.col("reason") == _COMPLETE, crawl_id)).alias(
        "last_complete"
    )
    crawls = skew_join(
        crawls,
        crawls.groupBy(group_col).agg(last_complete, F.max(crawl_id).alias("last")),
        [group_col],
    )
    should_resume = _needs_fetch("reason") & F.coalesce(
        crawl_id > F.col("last_complete"), F.lit(True)
    )
    pending = crawls.filter(should_resume | (is_restart & (crawl_id == F.col("last"))))
    return pending.withColumns(
        {
            id_col: F.when(~is_restart, crawl_id),
            "page": F.when(is_restart, 1).otherwise(F.col("page")),
        }
    )
