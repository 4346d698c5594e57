"""Normalize canonical records into rows for the five catalogue tables.

Each record is first converted to an *entry*: its project row plus one array of rows per child table. Entries
are numbered once, using running row counts for projects and all child tables. Each table is then a simple
projection of the numbered entries.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.licenses import normalized_license
from gleanery.functions.text import first_non_empty, case_when, or_null, pieces
from gleanery.operators.numbering import global_running_sums
from gleanery.schemas import FILES, KEYWORDS, LICENSES, PERSONS, PROJECTS, Table
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.records import POSITION_COLUMNS

AUTHOR = "AUTHOR"
DISCOVERY_ORDER = ("source_rank", *POSITION_COLUMNS)

# Text columns needed to build an entry without a project row.
CHILD_TEXTS = ("authors", "keywords", "license", "access_class")


def folder_name() -> Column:
    """Derive ``download_project_folder`` from the study number, falling back to the last DOI segment, then ''."""
    return first_non_empty("study_number", F.substring_index("doi", "/", -1))


def _project_values(harvested_at: datetime, settings: Settings) -> list[Column | str]:
    """Return the column expressions for a project row, excluding its id."""

    def lookup_repository(attribute: str) -> Column:
        cases = (
            (F.col("source") == repo.source, getattr(repo, attribute))
            for repo in settings.repositories
        )
        return case_when(
            cases, otherwise=getattr(settings.unknown_repository, attribute)
        )

    derived = {
        "repository_id": lookup_repository("id"),
        "repository_url": lookup_repository("url"),
        "project_url": F.col("source_url"),
        "version": F.lit(""),
        "doi": or_null("doi"),
        "upload_date": F.col("publication_date"),
        "download_date": F.lit(f"{harvested_at:%Y-%m-%d %H:%M:%S}"),
        "download_repository_folder": F.lower("source"),
        "download_project_folder": folder_name(),
        "download_version_folder": F.lit(""),
        "download_method": F.lit(PROJECTS.defaults["download_method"]),
    }
    return [
        derived[name].alias(name) if name in derived else name
        for name in PROJECTS.columns
        if name != "id"
    ]


def _child_values(table: Table) -> Column:
    """Return a record's rows for the child table as an array of structs, without ids."""
    if table == KEYWORDS:
        return F.transform(
            pieces("keywords"), lambda keyword: F.struct(keyword.alias("keyword"))
        )
    if table == PERSONS:
        return F.transform(
            pieces("authors"),
            lambda name: F.struct(name.alias("name"), F.lit(AUTHOR).alias("role")),
        )
    if table == LICENSES:
        license_struct = F.struct(normalized_license("license").alias("license"))
        return F.when(F.col("license") != "", F.array(license_struct)).otherwise(
            F.array()
        )
    if table == FILES:
        return F.col("files")
    raise ValueError(f"{table.name} is no child table")


def catalog_entry_columns(
    tables: Sequence[Table], settings: Settings = DEFAULTS
) -> list[Column | str]:
    """Return the columns that map a canonical record to an entry for ``tables``, stamped with the current time."""
    project_columns = (
        _project_values(datetime.now(UTC), settings) if PROJECTS in tables else []
    )
    child_columns = (
        _child_values(table).alias(table.name) for table in tables if table != PROJECTS
    )
    return [
        *DISCOVERY_ORDER,
        "source",
        "access_class",
        *project_columns,
        *child_columns,
    ]


def counter_column_name(table: Table) -> str:
    """Return the column name for the table's running row count, which includes the current entry."""
    return f"{table.name}_so_far"


def row_counts(tables: Sequence[Table]) -> dict[str, Column]:
    """Return the number of rows an entry adds to projects and to each given table, keyed by counter column."""
    child_counts = {
        counter_column_name(table): F.size(table.name)
        for table in tables
        if table != PROJECTS
    }
    return {counter_column_name(PROJECTS): F.lit(1), **child_counts}


def build_numbered_entries(
    records: DataFrame, tables: Sequence[Table], settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert records to entries, numbered in discovery order."""
    return global_running_sums(
        records,
        DISCOVERY_ORDER,
        catalog_entry_columns(tables, settings),
        **row_counts(tables),
    )


def build_project_rows(entries: DataFrame, id_offset: int = 0) -> DataFrame:
    """Build project rows from numbered entries, with consecutive ids starting at ``id_offset + 1``."""
    return entries.withColumn(
        "id", F.col(counter_column_name(PROJECTS)) + id_offset
    ).select(*PROJECTS.columns)


def build_child_rows(
    entries: DataFrame,
    table: Table,
    id_offset: int = 0,
    project_id_offset: int = 0,
    parent_columns: Sequence[str] = (),
) -> DataFrame:
    """Explode numbered entries into child rows with ``parent_columns`` and consecutive ids from ``id_offset + 1``."""
    entry_offset = F.col(counter_column_name(table)) - F.size(table.name) + id_offset
    project_id = F.col(counter_column_name(PROJECTS)) + project_id_offset
    parents = entries.select(
        entry_offset.alias("earlier"),
        project_id.alias("project_id"),
        table.name,
        *parent_columns,
    )
    children = parents.select("*", F.posexplode(table.name).alias("index", "child"))
    return children.select(
        (F.col("earlier") + F.col("index") + 1).alias("id"),
        "project_id",
        "child.*",
        *parent_columns,
    )


def build_address_rows(files: DataFrame) -> DataFrame:
    """Build ``file_addresses`` rows for the file rows from ``build_child_rows`` that have a URL."""
    return files.filter("file_url != ''").select(
        F.col("id").alias("file_id"), "file_url", "referrer_url"
    )
