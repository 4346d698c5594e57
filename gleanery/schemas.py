"""Schemas and keys of the landed tables and the five catalogue tables."""

from dataclasses import dataclass, field

from gleanery.vocabulary import FAILED_SERVER


@dataclass(frozen=True)
class Table:
    """A table definition: its name, columns with their Spark types, and constraints.

    Rows with the same ``key`` are duplicates. ``required`` columns must not be null.
    ``defaults`` provides values for columns missing from new rows.
    """

    name: str
    columns: dict[str, str] = field(compare=False)
    key: tuple[str, ...]
    required: tuple[str, ...]
    defaults: dict[str, str] = field(default_factory=dict, compare=False)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def text_columns(self) -> list[str]:
        """Names of the string columns, in table order."""
        return [
            name for name, data_type in self.columns.items() if data_type == "string"
        ]


_RESPONSE_COLUMNS = {
    "attempt": "int",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

SEARCH_PAGES = Table(
    "search_pages",
    {
        "search_id": "bigint",
        "query_string": "string",
        "page": "int",
        **_RESPONSE_COLUMNS,
    },
    key=("search_id", "page", "attempt"),
    required=("search_id", "query_string", "page", "attempt", "fetched_at"),
)

API_RESPONSES = Table(
    "api_responses",
    {"response_id": "bigint", "url": "string", **_RESPONSE_COLUMNS},
    key=("response_id",),
    required=("response_id", "url", "attempt", "fetched_at"),
)

FEED_PAGES = Table(
    "feed_pages",
    {
        "feed_id": "bigint",
        "set_spec": "string",
        "page": "int",
        "request_token": "string",
        **_RESPONSE_COLUMNS,
    },
    key=("feed_id", "page", "attempt"),
    required=("feed_id", "set_spec", "page", "attempt", "fetched_at"),
)

LISTING_PAGES = Table(
    "listing_pages",
    {"feed_id": "bigint", "page": "int", **_RESPONSE_COLUMNS},
    key=("feed_id", "page", "attempt"),
    required=("feed_id", "page", "attempt", "fetched_at"),
)

FETCH_LOG = Table(
    "fetch_log",
    {
        "download_id": "bigint",
        "attempt": "int",
        "started_at": "timestamp",
        "logged_at": "timestamp",
        "file_id": "bigint",
        "source": "string",
        "method": "string",
        "project_folder": "string",
        "file_name": "string",
        "file_url": "string",
        "referrer_url": "string",
        "net_error": "boolean",
        "final_url": "string",
        "http_status": "int",
        "retry_after": "string",
        "content_type": "string",
        "content_length": "string",
        "probe_head": "binary",
        "bytes_read": "bigint",
        "head": "binary",
        "elapsed_ms": "int",
    },
    key=("download_id", "attempt"),
    required=(
        "download_id",
        "attempt",
        "started_at",
        "logged_at",
        "source",
        "method",
        "project_folder",
        "file_name",
        "net_error",
    ),
)

LANDED_FILES = Table(
    "landed_files",
    {
        "path": "string",
        "modified_at": "timestamp",
        "length": "bigint",
        "content": "binary",
    },
    key=("path",),
    required=("path", "modified_at", "length", "content"),
)

STATUS_UPDATES = Table(
    "status_updates",
    {
        "seq": "bigint",
        "file_id": "bigint",
        "status": "string",
        "updated_at": "timestamp",
        "logged_at": "timestamp",
    },
    key=("seq",),
    required=("seq", "file_id", "updated_at", "logged_at"),
)

FILE_ADDRESSES = Table(
    "file_addresses",
    {"file_id": "bigint", "file_url": "string", "referrer_url": "string"},
    key=("file_id",),
    required=("file_id",),
)

PROJECTS = Table(
    "catalog_projects",
    {
        "id": "bigint",
        "query_string": "string",
        "repository_id": "int",
        "repository_url": "string",
        "project_url": "string",
        "version": "string",
        "title": "string",
        "description": "string",
        "language": "string",
        "doi": "string",
        "upload_date": "string",
        "download_date": "string",
        "download_repository_folder": "string",
        "download_project_folder": "string",
        "download_version_folder": "string",
        "download_method": "string",
    },
    key=("id",),
    required=("id", "repository_id", "repository_url"),
    defaults={"download_method": "API-CALL"},
)

FILES = Table(
    "catalog_files",
    {
        "id": "bigint",
        "project_id": "bigint",
        "file_name": "string",
        "file_type": "string",
        "status": "string",
    },
    key=("id",),
    required=("id", "project_id", "file_name"),
    defaults={"status": FAILED_SERVER},
)

KEYWORDS = Table(
    "catalog_keywords",
    {"id": "bigint", "project_id": "bigint", "keyword": "string"},
    key=("id",),
    required=("id", "project_id", "keyword"),
)

PERSONS = Table(
    "catalog_persons",
    {"id": "bigint", "project_id": "bigint", "name": "string", "role": "string"},
    key=("id",),
    required=("id", "project_id", "name", "role"),
    defaults={"role": "UNKNOWN"},
)

LICENSES = Table(
    "catalog_licenses",
    {"id": "bigint", "project_id": "bigint", "license": "string"},
    key=("id",),
    required=("id", "project_id", "license"),
)

RESPONSE_TABLES = (SEARCH_PAGES, API_RESPONSES, FEED_PAGES, LISTING_PAGES)
CHILD_TABLES = (FILES, KEYWORDS, PERSONS, LICENSES)
CATALOG_TABLES = (PROJECTS, *CHILD_TABLES)
ALL_TABLES = (
    *RESPONSE_TABLES,
    FETCH_LOG,
    LANDED_FILES,
    STATUS_UPDATES,
    FILE_ADDRESSES,
    *CATALOG_TABLES,
)
