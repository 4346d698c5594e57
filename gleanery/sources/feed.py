"""OAI-PMH source: parse raw XML feed pages into one record per Dublin Core study.

Elements are matched by local name. If an element expected once is repeated, the first occurrence is used.
Markup inside a value, as in ``Foo <i>bar</i>``, is preserved as part of its text.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.documents import parse_xml_document
from gleanery.functions.links import format_url_template, strip_doi_resolver
from gleanery.functions.statuses import request_succeeded
from gleanery.functions.text import (
    non_blank_values,
    first_non_empty,
    integer,
    or_empty,
    or_null,
    stripped,
)
from gleanery.operators.chains import follow_chains
from gleanery.operators.joins import skew_join
from gleanery.operators.sequences import take_contiguous_pages, with_running_total
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.responses import (
    FAILED,
    MALFORMED,
    OK,
    select_page_responses,
    repartition_for_parsing,
    successful_body,
)
from gleanery.storage.scratch import stage
from gleanery.vocabulary import FAILED_LOGIN

OPEN_ACCESS = "A"
RESTRICTED_ACCESS = "B"

# Maps each record field to its Dublin Core tag and the function that combines the tag's values.
RECORD_FIELDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "title": ("title", lambda values: F.array_join(values, "; ")),
    "description": ("description", lambda values: F.array_join(values, " ")),
    "authors": ("creator", lambda values: F.array_join(values, "; ")),
    "keywords": ("subject", lambda values: F.array_join(values, "; ")),
    "language": ("language", lambda values: F.array_join(values, "; ")),
    "publication_date": ("date", lambda values: or_empty(F.get(values, 0))),
    "license": (
        "rights",
        lambda values: first_non_empty(F.array_join(values, " | "), F.lit("Unknown")),
    ),
}

# Optional field that preserves the header identifier and rights values as JSON, since licences get overridden.
RAW_FIELD = "raw_metadata"


def _page_schema(fields: Sequence[str]) -> str:
    """Build the page DDL. All elements are arrays, since Spark would otherwise keep only the last occurrence."""
    required_tags = (
        "rights" if name == RAW_FIELD else RECORD_FIELDS[name][0] for name in fields
    )
    tags_ddl = ", ".join(
        f"{tag}: array<string>" for tag in dict.fromkeys(["identifier", *required_tags])
    )
    return f"""
        error array<struct<_code: string>>,
        ListRecords array<struct<
            record: array<struct<
                header: array<struct<_status: string, identifier: array<string>, datestamp: array<string>>>,
                metadata: array<struct<dc: array<struct<{tags_ddl}>>>>
            >>,
            resumptionToken: array<struct<_VALUE: string, _completeListSize: string>>
        >>"""


def _entries(records: Column, fields: Sequence[str]) -> Column:
    """Convert record elements to structs with their position, header values, identifiers and requested fields."""

    def flatten_record(record: Column) -> Column:
        dublin_core = F.get(F.get(record["metadata"], 0)["dc"], 0)
        return F.struct(
            F.get(record["header"], 0).alias("header"), dublin_core.alias("dc")
        )

    def build_entry(record: Column, index: Column) -> Column:
        header = record["header"]
        dublin_core = record["dc"]
        is_deleted = header["_status"].eqNullSafe("deleted")

        def get_tag_values(tag: str) -> Column:
            return F.coalesce(non_blank_values(dublin_core[tag]), F.array())

        values = {
            "position": index + 1,
            "is_deleted": is_deleted,
            "is_usable": header.isNotNull() & dublin_core.isNotNull() & ~is_deleted,
            "header_id": or_empty(stripped(F.get(header["identifier"], 0))),
            "datestamp": or_empty(stripped(F.get(header["datestamp"], 0))),
            "identifiers": get_tag_values("identifier"),
        }
        values |= {
            name: combine(get_tag_values(tag))
            for name, (tag, combine) in RECORD_FIELDS.items()
            if name in fields
        }
        if RAW_FIELD in fields:
            raw_metadata = F.struct(
                values["header_id"].alias("identifier"),
                get_tag_values("rights").alias("rights"),
            )
            values[RAW_FIELD] = F.to_json(raw_metadata)
        return F.struct(*(value.alias(name) for name, value in values.items()))

    return F.coalesce(
        F.transform(F.transform(records, flatten_record), build_entry), F.array()
    )


def parse_feed_pages(pages_df: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Parse each request attempt into its ``state``, resumption ``token``, record counts and ``entries`` array.

    Only the tags required by ``fields`` are parsed. An invalid page never fails the job.
    """
    document = F.col("document")
    is_ok = F.col("state") == OK
    state = (
        F.when(~request_succeeded(), FAILED)
        .when(document.isNull(), MALFORMED)
        .when(document["error"].isNotNull(), "error")
        .when(document["ListRecords"].isNull(), "no_list")
        .otherwise(OK)
    )
    list_records = F.when(is_ok, F.get(document["ListRecords"], 0))
    return (
        repartition_for_parsing(pages_df)
        .withColumn(
            "document", parse_xml_document(successful_body(), _page_schema(fields))
        )
        .withColumn("state", state)
        .withColumns(
            {
                "entries": _entries(list_records["record"], fields),
                "resumption": F.get(list_records["resumptionToken"], 0),
            }
        )
        .select(
            "feed_id",
            "page",
            "attempt",
            "set_spec",
            "request_token",
            "state",
            F.when(
                F.col("state") == "error", F.get(document["error"], 0)["_code"]
            ).alias("error_code"),
            or_null(stripped("resumption._VALUE")).alias("token"),
            integer("resumption._completeListSize").alias("list_size"),
            F.size("entries").cast("bigint").alias("records"),
            F.size(F.array_remove("entries.is_usable", False))
            .cast("bigint")
            .alias("usable"),
            "entries",
            F.when(~is_ok, F.col("body")).alias("rejected_body"),
        )
    )


def get_feed_responses(pages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the attempts and deduplicate them to one response per feed page."""
    return select_page_responses(parse_feed_pages(pages_df, fields), "feed_id")


def get_feed_page_states(pages_df: DataFrame) -> DataFrame:
    """Return the same rows as ``get_feed_responses``, without the ``entries`` column."""
    return select_page_responses(parse_feed_pages(pages_df).drop("entries"), "feed_id")


def get_harvested_pages(responses_df: DataFrame) -> DataFrame:
    """Return each feed's contiguous valid pages from page 1, stopping after the first without a token."""
    return take_contiguous_pages(
        responses_df,
        "feed_id",
        "page",
        1,
        F.col("state") == OK,
        F.col("token").isNotNull(),
    )


def compute_feed_progress(responses_df: DataFrame) -> DataFrame:
    """Return harvested pages with a running total of usable records and each feed's end state on its last page."""
    harvested_df = get_harvested_pages(
        responses_df.select("feed_id", "page", "state", "token", "usable")
    )
    end_state = F.when(
        F.col("is_last"),
        F.when(F.col("token").isNull(), "complete").otherwise("interrupted"),
    )
    totals_df = with_running_total(
        harvested_df, ["feed_id"], ["page"], F.col("usable"), "running_total"
    )
    return totals_df.select(
        "feed_id", "page", "usable", "running_total", end_state.alias("ending")
    )


def explode_entries(parsed_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per record element with its identifiers, including deleted and incomplete records."""
    return _with_identifiers(
        parsed_df.select("feed_id", "page", "attempt", "set_spec", F.inline("entries")),
        settings,
    )


def extract_records(parsed_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the non-deleted entries that have both a header and Dublin Core metadata."""
    return (
        explode_entries(parsed_df, settings)
        .filter("is_usable")
        .drop("is_usable", "is_deleted")
    )


def _with_identifiers(entries_df: DataFrame, settings: Settings) -> DataFrame:
    """Derive ``doi``, ``study_number`` and ``source_url`` from each record's mixed identifiers."""
    site = settings.feed
    dois = F.filter("identifiers", lambda value: value.contains(settings.doi_host))
    links = F.filter(
        "identifiers",
        lambda value: value.startswith("http") & ~value.contains(settings.doi_host),
    )
    study_number = F.regexp_extract(
        F.concat_ws("\n", "identifiers", "header_id"), f"(?i){site.study_pattern}", 0
    )
    enriched_df = entries_df.withColumns(
        {
            "doi": strip_doi_resolver(
                or_empty(F.try_element_at(dois, F.lit(-1))), settings.doi_host
            ),
            "study_number": F.upper(study_number),
            "links": links,
        }
    )
    last_site_link = F.try_element_at(
        F.filter("links", lambda link: link.contains(site.domain)), F.lit(-1)
    )
    fallback_url = format_url_template(site.study_url, study=or_null("study_number"))
    source_url = F.coalesce(last_site_link, F.get("links", 0), fallback_url, F.lit(""))
    return enriched_df.withColumn("source_url", source_url).drop("identifiers", "links")


def with_access_class(
    records_df: DataFrame, open_studies_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify records using their feed's list of open studies, and override the licence of open records."""
    join_keys = ["feed_id", "study_number"]
    joined_df = skew_join(
        records_df,
        open_studies_df.select(*join_keys, F.lit(True).alias("is_open")),
        join_keys,
        "left",
    )
    is_open = F.col("is_open")
    return joined_df.withColumns(
        {
            "access_class": F.when(is_open, OPEN_ACCESS).otherwise(RESTRICTED_ACCESS),
            "license": F.when(is_open, settings.feed.open_license).otherwise(
                F.col("license")
            ),
            "license_url": F.when(is_open, settings.feed.open_license_url).otherwise(
                ""
            ),
            "query_string": F.concat(F.lit("oai-pmh:"), "set_spec"),
        }
    ).drop("is_open")


def build_study_files(settings: Settings = DEFAULTS) -> Column:
    """Build a classified record's files array: one archive if it has a study number, with URLs if it is open."""
    study_number = F.col("study_number")
    is_open = F.col("access_class") == OPEN_ACCESS
    referrer_url = format_url_template(settings.feed.referrer_url, study=study_number)
    archive = F.struct(
        F.concat(study_number, F.lit(".zip")).alias("file_name"),
        F.lit("zip").alias("file_type"),
        F.when(is_open, settings.feed.download_url).otherwise("").alias("file_url"),
        F.when(is_open, referrer_url).otherwise("").alias("referrer_url"),
        F.lit(FAILED_LOGIN).alias("status"),
    )
    return F.when(study_number != "", F.array(archive)).otherwise(F.array())


def follow_resumption_tokens(responses_df: DataFrame) -> DataFrame:
    """Follow each feed's resumption tokens from its first request and return the chain's end state and totals."""
    pages_df = stage(
        responses_df.select(
            "feed_id", "page", "request_token", "state", "token", "usable"
        )
    )
    is_successful = F.col("state") != FAILED
    requests_by_token = pages_df.filter(is_successful).groupBy(
        "feed_id", F.col("request_token").alias("token")
    )
    edges_df = skew_join(
        pages_df.filter(is_successful),
        requests_by_token.agg(F.min("page").alias("next")),
        ["feed_id", "token"],
        "left",
    )

    def build_node_id(page_col: str) -> Column:
        return F.when(
            F.col(page_col).isNotNull(),
            F.struct("feed_id", F.col(page_col).alias("page")),
        )

    end_state = (
        F.when(F.col("state") != OK, "bad_page")
        .when(F.col("token").isNull(), "complete")
        .when(F.col("next").isNull(), "broken")
    )
    chains_df = follow_chains(
        edges_df.withColumns(
            {
                "node": build_node_id("page"),
                "next": build_node_id("next"),
                "ending": end_state,
                "weight": F.col("usable"),
            }
        )
    )
    start_page = F.min(
        F.when(is_successful & F.col("request_token").isNull(), F.col("page"))
    )
    start_pages_df = pages_df.groupBy("feed_id").agg(start_page.alias("page"))
    return start_pages_df.join(
        chains_df.select("node.*", *chains_df.columns[1:]), ["feed_id", "page"], "left"
    ).select(
        "feed_id",
        F.coalesce("ending", F.lit("no_start")).alias("ending"),
        F.coalesce("visited", F.lit(0)).alias("pages"),
        F.coalesce("weight", F.lit(0)).alias("usable"),
        F.col("last.page").alias("last_page"),
    )
