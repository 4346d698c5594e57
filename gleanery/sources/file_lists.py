"""Parse the search source's file lists, resolve each dataset's list and follow pagination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.documents import (
    allow_duplicate_json_keys,
    href,
    parse_json_document,
    json_links_ddl,
)
from gleanery.functions.files import extension
from gleanery.functions.links import to_absolute_url, percent_encoded
from gleanery.functions.statuses import request_succeeded
from gleanery.functions.text import first_non_empty, or_empty
from gleanery.operators.chains import follow_chains
from gleanery.operators.joins import skew_join
from gleanery.operators.picks import first_per_key, last_per_key
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.responses import MALFORMED, OK, repartition_for_parsing
from gleanery.sources.search import HIT_ORDER
from gleanery.storage.scratch import stage

# Link relations that provide a file's download URL, in priority order.
DOWNLOAD_RELATIONS = ("stash:file-download", "stash:download", "self")

# Routes from a dataset to its file list, in fallback order.
ROUTES = ("files_link", "version_link", "version_list", "direct")

# Columns holding the file list URL referenced by a version or a version list.
POINTER_COLUMNS = ("version_files_url", "newest_files_url")


def _response_schema(with_sizes: bool) -> str:
    size_ddl = "size: variant, " if with_sizes else ""
    return f"""
        _embedded: struct<
            `stash:files`: array<struct<path: string, name: string, {size_ddl}{json_links_ddl(*DOWNLOAD_RELATIONS)}>>,
            `stash:versions`: array<struct<{json_links_ddl("stash:files")}>>
        >,
        {json_links_ddl("next", "stash:files")}"""


def _parse_size_bytes(size: Column) -> Column:
    """Parse a size given as a JSON number of 1 to 18 digits. Strings and signed or fractional values yield null."""
    size_bytes = F.try_variant_get(size, "$", "bigint")
    return F.when(
        (F.schema_of_variant(size) == "BIGINT") & size_bytes.between(0, 10**18 - 1),
        size_bytes,
    )


def parse_api_responses(
    responses: DataFrame, settings: Settings = DEFAULTS, with_sizes: bool = False
) -> DataFrame:
    """Parse each successful response as all three payload types: file list, version and version list.

    Extracted URLs are absolute, or null if the link is missing. ``with_sizes`` adds ``listed_bytes``
    to each file.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    base_url = settings.search.repository.url

    def parse_file_entry(file: Column, index: Column) -> Column:
        name = first_non_empty(file["path"], file["name"])
        url = to_absolute_url(
            first_non_empty(*(href(file, relation) for relation in DOWNLOAD_RELATIONS)),
            base_url,
        )
        values = {
            "position": index + 1,
            "file_name": name,
            "file_type": extension(name),
            "file_url": or_empty(url),
        }
        if with_sizes:
            values["listed_bytes"] = _parse_size_bytes(file["size"])
        return F.when(
            name != "",
            F.struct(*(value.alias(column) for column, value in values.items())),
        )

    is_malformed = F.col("document").isNull()
    root = F.col("document.root")
    files = F.array_compact(
        F.transform(root["_embedded"]["stash:files"], parse_file_entry)
    )
    latest_version = F.get(root["_embedded"]["stash:versions"], 0)
    return (
        repartition_for_parsing(responses.filter(request_succeeded()))
        .withColumn(
            "document", parse_json_document("body", _response_schema(with_sizes))
        )
        .select(
            "url",
            "response_id",
            F.when(is_malformed, MALFORMED).otherwise(OK).alias("state"),
            root.isNotNull().alias("is_object"),
            F.coalesce(files, F.array()).alias("files"),
            to_absolute_url(href(root, "next"), base_url).alias("next_url"),
            to_absolute_url(href(root, "stash:files"), base_url).alias(
                "version_files_url"
            ),
            to_absolute_url(href(latest_version, "stash:files"), base_url).alias(
                "newest_files_url"
            ),
            F.when(is_malformed, F.col("body")).alias("rejected_body"),
        )
    )


def get_latest_api_responses(
    responses: DataFrame,
    *columns: Column | str,
    settings: Settings = DEFAULTS,
    with_sizes: bool = False,
) -> DataFrame:
    """Return the requested columns of the latest successful response for each ``url``."""
    parsed_df = parse_api_responses(
        responses.filter("url IS NOT NULL"), settings, with_sizes
    )
    return last_per_key(
        parsed_df.select("url", "response_id", *columns), ["url"], ["response_id"]
    )


def explode_files(responses_df: DataFrame) -> DataFrame:
    """Return one row per named file in the parsed responses."""
    return responses_df.select(F.col("url").alias("list_url"), F.inline("files"))


def get_route_start_urls(
    datasets_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ``rank`` and start ``url`` of every available route for each dataset with a DOI.

    ``via`` is 'url' if the start URL is the file list itself, otherwise the ``POINTER_COLUMNS`` entry to follow.
    """
    base_url = settings.search.repository.url
    endpoint = F.concat(
        F.lit(base_url + settings.search.datasets_path), percent_encoded("doi")
    )
    route_specs = {
        "files_link": (to_absolute_url(F.col("files_href"), base_url), "url"),
        "version_link": (
            to_absolute_url(F.col("version_href"), base_url),
            "version_files_url",
        ),
        "version_list": (F.concat(endpoint, F.lit("/versions")), "newest_files_url"),
        "direct": (F.concat(endpoint, F.lit("/files")), "url"),
    }
    candidates = (
        F.struct(
            F.lit(rank).alias("rank"),
            route_specs[route][0].alias("url"),
            F.lit(route_specs[route][1]).alias("via"),
        )
        for rank, route in enumerate(ROUTES)
    )
    start_urls_df = datasets_df.select(
        *HIT_ORDER, "doi", F.inline(F.when(F.col("doi") != "", F.array(*candidates)))
    )
    return start_urls_df.filter("url IS NOT NULL")


def with_file_list(
    datasets_df: DataFrame, responses_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the ``route`` to each dataset's file list, its ``list_url`` and the response's ``files``.

    The first route that resolves to a successful response is used, even if that list is empty or malformed. All
    routes of all datasets are evaluated in a single join, and files are joined in only for the selected route.
    """
    resolved_df = skew_join(
        get_route_start_urls(datasets_df, settings),
        _resolve_list_urls(responses_df),
        ["url", "via"],
    )
    resolved_df = resolved_df.select(*HIT_ORDER, "rank", "list_url")
    file_lists_df = responses_df.select(F.col("url").alias("list_url"), "files")
    matched_df = skew_join(
        first_per_key(resolved_df, HIT_ORDER, ["rank"]), file_lists_df, ["list_url"]
    )
    route = F.coalesce(F.get(F.lit(list(ROUTES)), "rank"), F.lit("none"))
    return (
        datasets_df.join(matched_df, list(HIT_ORDER), "left")
        .withColumn("route", route)
        .drop("rank")
    )


def _resolve_list_urls(responses_df: DataFrame) -> DataFrame:
    """Map each response ``url`` to a successfully fetched ``list_url``, directly or ``via`` a pointer column."""
    pointers = (
        F.struct(F.lit(via).alias("via"), F.col(via).alias("list_url"))
        for via in POINTER_COLUMNS
    )
    indirect_df = responses_df.select("url", F.inline(F.array(*pointers))).filter(
        "list_url IS NOT NULL"
    )
    direct_df = responses_df.select(
        "url", F.lit("url").alias("via"), F.col("url").alias("list_url")
    )
    return direct_df.unionByName(
        skew_join(indirect_df, direct_df.select("list_url"), ["list_url"], "left_semi")
    )


def summarize_paginated_file_lists(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Follow each file list's pagination and return its end state and counts of pages, files and files past page one."""
    pages_df = stage(
        get_latest_api_responses(
            responses,
            "is_object",
            "next_url",
            F.size("files").alias("weight"),
            settings=settings,
        )
    )
    nodes_df = pages_df.select(
        F.col("url").alias("node"),
        F.col("weight").cast("bigint"),
        F.when(~F.col("is_object"), "unreadable")
        .when(F.col("next_url").isNull(), "complete")
        .otherwise("broken")
        .alias("ending"),
    )

    # Most lists have a single page, so only traverse pages at either end of a valid link.
    edges_df = pages_df.select(
        F.col("url").alias("node"), F.col("next_url").alias("next")
    )
    valid_edges_df = skew_join(
        edges_df, pages_df.select(F.col("url").alias("next")), ["next"], "left_semi"
    )
    edges_by_node = valid_edges_df.selectExpr(
        "stack(2, node, next, next, NULL) AS (node, next)"
    ).groupBy("node")
    linked_nodes_df = nodes_df.join(
        edges_by_node.agg(F.max("next").alias("next")), "node"
    )
    chains_df = follow_chains(
        linked_nodes_df.withColumn(
            "ending", F.when(F.col("next").isNull(), F.col("ending"))
        )
    )

    chain_summary = F.struct("ending", "visited", "weight").alias("walk")
    file_count = F.coalesce("walk.weight", "weight")
    return (
        nodes_df.filter(F.col("node").endswith("/files"))
        .join(chains_df.select("node", chain_summary), "node", "left")
        .select(
            F.col("node").alias("list_url"),
            F.coalesce("walk.ending", "ending").alias("ending"),
            F.coalesce("walk.visited", F.lit(1)).alias("pages"),
            file_count.alias("files"),
            (file_count - F.col("weight")).alias("files_missed"),
        )
    )
