"""The canonical project record schema and the sources that produce it.

To add a repository, subclass ``Source`` and register the repository in
``Settings.further_repositories``. Downstream code depends only on the canonical columns.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from copy import copy
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.concurrency import together
from gleanery.functions.files import MAX_STEM_LENGTH, UNSAFE_CHARACTER
from gleanery.operators.joins import union_all
from gleanery.schemas import API_RESPONSES, FEED_PAGES, LISTING_PAGES, SEARCH_PAGES
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources import feed, file_lists, listing, search
from gleanery.sources.responses import get_invalid_responses
from gleanery.sources.tables import TableProvider
from gleanery.storage.scratch import stage
from gleanery.vocabulary import FAILED_SERVER

# Columns that locate a record and define its discovery order within its source.
POSITION_COLUMNS = ("origin_id", "page", "position")

# A record's string columns. These are never null.
TEXT_COLUMNS = (
    "query_string",
    "source_url",
    "doi",
    "title",
    "description",
    "authors",
    "keywords",
    "subject_area",
    "publication_date",
    "language",
    "license",
    "license_url",
    "study_number",
    "access_class",
)

RECORD_COLUMNS = ("source", *POSITION_COLUMNS, *TEXT_COLUMNS)


def _prune_fields(
    names: Iterable[str], excluded: Sequence[str], always: Sequence[str] = ()
) -> list[str]:
    """Drop the ``excluded`` names unless they are listed in ``always``."""
    return [name for name in names if name in always or name not in excluded]


@dataclass(frozen=True)
class HarvestResult:
    """The output of harvesting a source.

    ``records`` has the ``RECORD_COLUMNS`` and ``files``, an array of (file_name, file_type, file_url,
    referrer_url, status). ``rejects`` holds the responses to quarantine, keyed by table name.
    """

    records: DataFrame
    rejects: dict[str, DataFrame] = field(default_factory=dict)


class Source(ABC):
    """Base class for converting a repository type's raw responses into canonical records."""

    name: str
    unread_texts: Sequence[str] = ()

    @abstractmethod
    def records(self, raw_tables: TableProvider, settings: Settings) -> DataFrame:
        """Return the source's projects with the ``RECORD_COLUMNS``. Columns in ``unread_texts`` may be omitted."""

    def leaving_out(self, texts: Sequence[str]) -> "Source":
        """Return a copy of the source whose ``records`` may omit the given text columns."""
        source = copy(self)
        source.unread_texts = texts
        return source

    def harvest(self, raw_tables: TableProvider, settings: Settings) -> HarvestResult:
        """Return the projects with their files, and any rejected responses. Defaults to no files and no rejects."""
        empty_files = F.array().cast(
            "array<struct<file_name:string,file_type:string,file_url:string,referrer_url:string,status:string>>"
        )
        return HarvestResult(
            self.records(raw_tables, settings).withColumn("files", empty_files)
        )

    def download_prefixes(self, settings: Settings) -> tuple[str, str]:
        """Return the path and URL prefixes shared by this source's files, so a harvest can skip other downloads."""
        return "", ""


class SearchSource(Source):
    """Openly licensed datasets from the JSON search API, deduplicated to their first occurrence."""

    name = "search"

    def records(self, raw_tables: TableProvider, settings: Settings) -> DataFrame:
        fields = _prune_fields(
            search.RECORD_FIELDS, self.unread_texts, always=search.SELECTION_FIELDS
        )
        responses_df = search.get_search_responses(raw_tables[SEARCH_PAGES], fields)
        return self._canonical(responses_df, settings, self.unread_texts).select(
            *_prune_fields(RECORD_COLUMNS, self.unread_texts)
        )

    def harvest(self, raw_tables: TableProvider, settings: Settings) -> HarvestResult:
        pages_df = raw_tables[SEARCH_PAGES]
        api_responses_df = raw_tables[API_RESPONSES]
        list_columns = ("state", "rejected_body", "files", *file_lists.POINTER_COLUMNS)
        search_responses_df, file_lists_df = together(
            pages_df.sparkSession,
            lambda: stage(
                search.get_search_responses(
                    pages_df, search.RECORD_FIELDS + search.LINK_FIELDS
                )
            ),
            lambda: stage(
                file_lists.get_latest_api_responses(
                    api_responses_df, *list_columns, settings=settings
                )
            ),
        )
        resolved_df = file_lists.with_file_list(
            self._canonical(search_responses_df, settings), file_lists_df, settings
        )
        files = F.coalesce(F.transform("files", self._file_entry), F.array())
        return HarvestResult(
            resolved_df.select(*RECORD_COLUMNS, files.alias("files")),
            {
                SEARCH_PAGES.name: get_invalid_responses(
                    search_responses_df, *SEARCH_PAGES.key
                ),
                API_RESPONSES.name: get_invalid_responses(
                    file_lists_df, "response_id", "url"
                ),
            },
        )

    @staticmethod
    def _canonical(
        responses_df: DataFrame,
        settings: Settings,
        excluded_columns: Sequence[str] = (),
    ) -> DataFrame:
        return search.deduplicate_hits(
            search.mark_kept_pages(responses_df, settings), settings, excluded_columns
        ).withColumns(
            {
                "source": F.lit(settings.search.repository.source),
                "origin_id": F.col("search_id"),
                **dict.fromkeys(
                    ("language", "study_number", "access_class"), F.lit("")
                ),
            }
        )

    @staticmethod
    def _file_entry(file: Column) -> Column:
        file_fields = (
            file[name].alias(name) for name in ("file_name", "file_type", "file_url")
        )
        return F.struct(
            *file_fields,
            F.lit("").alias("referrer_url"),
            F.lit(FAILED_SERVER).alias("status"),
        )


class FeedSource(Source):
    """All open and restricted studies from the OAI-PMH feed, without deduplication."""

    name = "feed"

    def records(self, raw_tables: TableProvider, settings: Settings) -> DataFrame:
        fields = _prune_fields(
            feed.RECORD_FIELDS, self.unread_texts, always=("keywords", "license")
        )
        responses_df, open_studies_df = self._read(
            raw_tables, fields, settings, keep=lambda df: df
        )
        return self._canonical(responses_df, open_studies_df, settings).select(
            *_prune_fields(RECORD_COLUMNS, self.unread_texts)
        )

    def harvest(self, raw_tables: TableProvider, settings: Settings) -> HarvestResult:
        responses_df, open_studies_df = self._read(
            raw_tables, tuple(feed.RECORD_FIELDS), settings, keep=stage
        )
        records_df = self._canonical(responses_df, open_studies_df, settings)
        return HarvestResult(
            records_df.select(
                *RECORD_COLUMNS, feed.build_study_files(settings).alias("files")
            ),
            {
                FEED_PAGES.name: get_invalid_responses(
                    responses_df, *FEED_PAGES.key, with_failed=True
                )
            },
        )

    def download_prefixes(self, settings: Settings) -> tuple[str, str]:
        folder_prefix = re.split(
            UNSAFE_CHARACTER, settings.feed.repository.source, flags=re.ASCII
        )[0][:MAX_STEM_LENGTH]
        return (
            f"{settings.downloads.root_folder}/{folder_prefix}",
            settings.feed.download_url,
        )

    def _read(
        self,
        raw_tables: TableProvider,
        fields: Sequence[str],
        settings: Settings,
        keep: Callable[[DataFrame], DataFrame],
    ) -> list[DataFrame]:
        """Return the feed responses and open studies, applying ``keep`` to each DataFrame."""
        feed_pages_df = raw_tables[FEED_PAGES]
        listing_pages_df = raw_tables[LISTING_PAGES]
        return together(
            feed_pages_df.sparkSession,
            lambda: keep(feed.get_feed_responses(feed_pages_df, fields)),
            lambda: keep(
                listing.get_open_studies(listing_pages_df, feed_pages_df, settings)
            ),
        )

    @staticmethod
    def _canonical(
        responses_df: DataFrame, open_studies_df: DataFrame, settings: Settings
    ) -> DataFrame:
        records_df = feed.extract_records(
            feed.get_harvested_pages(responses_df), settings
        )
        return feed.with_access_class(
            records_df, open_studies_df, settings
        ).withColumns(
            {
                "source": F.lit(settings.feed.repository.source),
                "origin_id": F.col("feed_id"),
                "subject_area": F.col("keywords"),
            }
        )


SEARCH_SOURCE = SearchSource()
FEED_SOURCE = FeedSource()
ALL_SOURCES = (SEARCH_SOURCE, FEED_SOURCE)


def union_sources(
    record_dfs: Sequence[DataFrame], required_columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Union the records of several sources, adding each source's index as ``source_rank``."""
    for df in record_dfs:
        missing_columns = [name for name in required_columns if name not in df.columns]
        if missing_columns:
            raise ValueError(
                f"a source's records lack the columns {', '.join(missing_columns)}"
            )
    return union_all(
        df.withColumn("source_rank", F.lit(rank)) for rank, df in enumerate(record_dfs)
    )


def harvest_sources(
    spark: SparkSession,
    raw_tables: TableProvider,
    sources: Sequence[Source] = ALL_SOURCES,
    settings: Settings = DEFAULTS,
) -> HarvestResult:
    """Harvest the given sources and combine their projects, files and rejected responses."""
    results = together(
        spark, *(partial(source.harvest, raw_tables, settings) for source in sources)
    )
    rejects = {name: df for result in results for name, df in result.rejects.items()}
    return HarvestResult(union_sources([result.records for result in results]), rejects)


def build_canonical_records(
    spark: SparkSession,
    raw_tables: TableProvider,
    sources: Sequence[Source] = ALL_SOURCES,
    settings: Settings = DEFAULTS,
    texts: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Union the projects of the given sources without deduplicating across sources.

    Limit ``texts`` to the columns you need. They pass through several shuffles inside arrays and structs,
    where Spark can't prune unused fields. The selection doesn't affect which records are returned.
    """
    if excluded_columns := [name for name in TEXT_COLUMNS if name not in texts]:
        sources = [source.leaving_out(excluded_columns) for source in sources]
    record_dfs = together(
        spark, *(partial(source.records, raw_tables, settings) for source in sources)
    )
    return union_sources(
        record_dfs, _prune_fields(RECORD_COLUMNS, excluded_columns)
    ).drop(*excluded_columns)
