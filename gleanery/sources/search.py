"""Parse raw JSON search pages into one record per openly licensed dataset.

A *hit* is one dataset on one page. Hits are not exploded until the page-level steps, selecting
the attempt to use and finding the pagination cutoff, are complete.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.documents import (
    allow_duplicate_json_keys,
    href,
    parse_json_document,
    json_links_ddl,
)
from gleanery.functions.licenses import is_open_license
from gleanery.functions.links import to_absolute_url, strip_doi_resolver
from gleanery.functions.statuses import request_succeeded
from gleanery.functions.text import first_non_empty, or_empty
from gleanery.operators.picks import first_per_key
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.responses import (
    FAILED,
    MALFORMED,
    OK,
    select_page_responses,
    repartition_for_parsing,
    successful_body,
)

HIT_ORDER = ("search_id", "page", "position")


class HitField(NamedTuple):
    """A string field of a hit: ``members`` is the DDL of its source JSON fields and ``read`` extracts its value."""

    members: str
    read: Callable[[Column], Column]


def _cast_if_type(value: Column, data_type: str) -> Column:
    """Cast a variant to the given type, returning null if the cast fails."""
    return F.try_variant_get(value, "$", data_type)


def _parse_license(dataset: Column) -> Column:
    """Extract the licence from a string or from an object with a URI or a name."""
    license_struct = _cast_if_type(
        dataset["license"], "struct<uri: string, name: string>"
    )
    uri_or_name = first_non_empty(license_struct["uri"], license_struct["name"])
    return F.when(license_struct.isNotNull(), uri_or_name).otherwise(
        _cast_if_type(dataset["license"], "string")
    )


def _parse_authors(dataset: Column) -> Column:
    """Extract the authors from a string or from an array of objects with optional first and last names."""
    authors = _cast_if_type(
        dataset["authors"], "array<struct<lastName: string, firstName: string>>"
    )
    names = F.transform(
        authors,
        lambda author: F.btrim(
            F.concat_ws(", ", author["lastName"], author["firstName"]), F.lit(", ")
        ),
    )
    return F.coalesce(
        F.array_join(names, "; "), _cast_if_type(dataset["authors"], "string")
    )


def _text_or_list_field(field_name: str) -> HitField:
    def extract_value(dataset: Column) -> Column:
        return F.coalesce(
            F.array_join(_cast_if_type(dataset[field_name], "array<string>"), "; ", ""),
            _cast_if_type(dataset[field_name], "string"),
        )

    return HitField(f"{field_name}: variant", extract_value)


def _first_non_empty_field(*field_names: str) -> HitField:
    fields_ddl = ", ".join(f"{name}: string" for name in field_names)
    return HitField(
        fields_ddl,
        lambda dataset: first_non_empty(*(dataset[name] for name in field_names)),
    )


def _link_field(relation: str) -> HitField:
    return HitField(
        json_links_ddl("self", "stash:files", "stash:version"),
        lambda dataset: href(dataset, relation),
    )


HIT_FIELDS = {
    "identifier": _first_non_empty_field("identifier"),
    "title": _first_non_empty_field("title"),
    "description": _first_non_empty_field("abstract", "description"),
    "publication_date": _first_non_empty_field(
        "publicationDate", "lastModificationDate"
    ),
    "license": HitField("license: variant", _parse_license),
    "authors": HitField("authors: variant", _parse_authors),
    "keywords": _text_or_list_field("keywords"),
    "subject_area": _text_or_list_field("fieldOfScience"),
    "self_href": _link_field("self"),
    "files_href": _link_field("stash:files"),
    "version_href": _link_field("stash:version"),
}

# Optional field that holds the dataset's raw JSON.
RAW_FIELD = "raw_metadata"

# Fields required to select hits, and to build a full project record.
SELECTION_FIELDS = ("identifier", "self_href", "license")
RECORD_FIELDS = (
    *SELECTION_FIELDS,
    "title",
    "description",
    "publication_date",
    "authors",
    "keywords",
    "subject_area",
)
LINK_FIELDS = ("files_href", "version_href")


def _parse_page_body(dataset_type: str) -> Column:
    return parse_json_document(
        successful_body(), f"_embedded: struct<`stash:datasets`: array<{dataset_type}>>"
    )


def parse_search_pages(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each fetch attempt into a ``state`` and an array of ``hits`` with ``position`` and the requested fields.

    Only the required JSON fields are parsed. Hit fields are never null.
    """
    allow_duplicate_json_keys(pages.sparkSession)
    requested_fields = {name: HIT_FIELDS[name] for name in fields if name != RAW_FIELD}
    fields_ddl = ", ".join(
        dict.fromkeys(field.members for field in requested_fields.values())
    )
    documents = {"document": _parse_page_body(f"struct<{fields_ddl}>")}
    if RAW_FIELD in fields:
        documents["raw"] = _parse_page_body("string")
    datasets_path = "root._embedded.`stash:datasets`"

    def build_hit(dataset: Column, index: Column) -> Column:
        values = [
            or_empty(field.read(dataset)).alias(name)
            for name, field in requested_fields.items()
        ]
        if RAW_FIELD in fields:
            values.append(F.get(f"raw.{datasets_path}", index).alias(RAW_FIELD))
        return F.when(
            dataset.isNotNull(), F.struct((index + 1).alias("position"), *values)
        )

    document = F.col("document")
    return (
        repartition_for_parsing(pages)
        .withColumns(documents)
        .select(
            "search_id",
            "page",
            "attempt",
            "query_string",
            "fetched_at",
            F.when(~request_succeeded(), FAILED)
            .when(document.isNull(), MALFORMED)
            .otherwise(OK)
            .alias("state"),
            F.coalesce(
                F.array_compact(F.transform(f"document.{datasets_path}", build_hit)),
                F.array(),
            ).alias("hits"),
            F.when(document.isNull(), F.col("body")).alias("rejected_body"),
        )
    )


def get_search_responses(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one parsed response per search page."""
    return select_page_responses(parse_search_pages(pages, fields), "search_id")


def explode_hits(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per hit."""
    return parsed_pages.select(
        "search_id", "page", "attempt", "query_string", "fetched_at", F.inline("hits")
    )


def filter_open_hits(
    parsed_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep only the openly licensed ``hits`` of each page and add the unfiltered count as ``all_hits``."""
    tokens = settings.search.open_license_tokens
    open_hits = F.filter("hits", lambda hit: is_open_license(hit["license"], tokens))
    return parsed_pages.withColumns({"all_hits": F.size("hits"), "hits": open_hits})


def with_doi_and_urls(hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``doi``, ``source_url`` and ``license_url``. A 'doi:' prefix stays part of the DOI."""
    identifier = F.col("identifier")
    license_text = F.col("license")
    bare_doi = strip_doi_resolver(identifier, settings.doi_host)
    self_url = to_absolute_url(F.col("self_href"), settings.search.repository.url)
    return hits.withColumns(
        {
            "doi": F.when(identifier.startswith("http"), bare_doi).otherwise(
                identifier
            ),
            "source_url": F.coalesce(
                self_url,
                to_absolute_url(identifier, f"https://{settings.doi_host}/"),
                F.lit(""),
            ),
            "license_url": F.when(
                license_text.startswith("http"), license_text
            ).otherwise(""),
        }
    )


def dataset_key() -> Column:
    """Return the dataset deduplication key: the DOI, falling back to the source URL and then to ''."""
    return first_non_empty("doi", "source_url")


def mark_kept_pages(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter each response to its openly licensed hits and add the ``kept`` flag.

    Pagination runs from page 1 to the page limit and stops at the first page without open hits,
    so a page is kept only if it and all preceding pages have open hits. Pages beyond the limit
    get their own window partitions, which bounds the partition size.
    """
    page = F.col("page")
    within_limit = page.between(1, settings.search.max_pages)
    page_window = Window.partitionBy("search_id", F.when(~within_limit, page)).orderBy(
        "page"
    )
    running_non_empty_count = F.count_if(F.size("hits") > 0).over(page_window)
    return filter_open_hits(responses, settings).withColumn(
        "kept", within_limit & (running_non_empty_count == page)
    )


def compute_page_cutoffs(
    marked_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each search's kept page count, kept and discarded open hit counts, and pagination stop reason."""
    is_kept = F.col("kept")
    open_hit_count = F.size("hits")
    discard_reason = (
        F.when(F.col("state") == FAILED, "failed")
        .when(F.col("all_hits") == 0, "empty")
        .otherwise("closed")
    )
    searches = marked_pages.groupBy("search_id").agg(
        F.count_if(is_kept).cast("int").alias("pages_kept"),
        F.sum(F.when(is_kept, open_hit_count).otherwise(0)).alias("hits_kept"),
        F.sum(F.when(is_kept, 0).otherwise(open_hit_count)).alias("hits_discarded"),
        F.min(
            F.when(
                ~is_kept & (F.col("page") >= 1),
                F.struct("page", discard_reason.alias("fault")),
            )
        ).alias("discarded"),
    )
    stop_reason = (
        F.when(F.col("pages_kept") == settings.search.max_pages, "page_limit")
        .when(
            F.col("discarded.page") == F.col("pages_kept") + 1, F.col("discarded.fault")
        )
        .otherwise("missing")
    )
    return searches.withColumn("stop_reason", stop_reason).drop("discarded")


def deduplicate_hits(
    marked_pages: DataFrame,
    settings: Settings = DEFAULTS,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each dataset's first kept hit in discovery order, with its occurrence count in ``sightings``.

    Hits without a key can't be identified as duplicates, so each forms its own group. The columns
    in ``drop_columns`` are dropped before the shuffle.
    """
    hits = with_doi_and_urls(explode_hits(marked_pages.filter("kept")), settings)
    keyed_hits = hits.withColumns(
        {
            "key": dataset_key(),
            "lone": F.when(dataset_key() == "", F.concat_ws("/", *HIT_ORDER)),
        }
    )
    pruned_hits = keyed_hits.drop(
        "attempt", "fetched_at", "identifier", "self_href", *drop_columns
    )
    return first_per_key(
        pruned_hits, ["key", "lone"], HIT_ORDER, sightings=F.count("*")
    ).drop("key", "lone")
