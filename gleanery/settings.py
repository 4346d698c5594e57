"""Deployment-specific configuration: hosts, limits and request throttling.

The defaults describe two example repositories. ``Settings.from_json`` overrides any part of them.
"""

import json
from dataclasses import dataclass, is_dataclass, replace

from gleanery.vocabulary import (
    ANALYSIS_EXTENSIONS,
    OPEN_LICENSE_TOKENS,
    PRIMARY_EXTENSIONS,
    SEARCH_TERMS,
)


@dataclass(frozen=True)
class Repository:
    """A repository's catalogue entry. ``source`` is also the name of its download folder."""

    source: str
    id: int
    url: str


@dataclass(frozen=True)
class SearchSite:
    """Configuration for a repository with a JSON search API."""

    repository: Repository = Repository("Grove", 2, "https://grove.example")
    search_path: str = "/api/v2/search?q={term}&page={page}&per_page=20"
    datasets_path: str = "/api/v2/datasets/"
    terms: tuple[str, ...] = SEARCH_TERMS
    max_pages: int = 50
    open_license_tokens: tuple[str, ...] = OPEN_LICENSE_TOKENS
    request_pause_seconds: float = 1.0


@dataclass(frozen=True)
class FeedSite:
    """Configuration for a repository with an OAI-PMH feed and an HTML listing of its open-access studies."""

    repository: Repository = Repository("KSD", 11, "https://www.ksd.example")
    domain: str = "ksd.example"
    study_pattern: str = "KSD[0-9]+"
    listing_link_pattern: str = r"/catalogue/({study})\?"
    listing_url: str = (
        "https://services.ksd.example/catalogue/index?limit=50&study_language=en&lang=en&page={page}"
        "&field=publishing_date&direction=descending"
        "&dissemination_policy_string_facet=A&data_kind_string_facet=Qualitative"
    )
    feed_url: str = "https://services.ksd.example/v0/oai"
    study_url: str = "https://services.ksd.example/catalogue/{study}?lang=en"
    download_url: str = (
        "https://services.ksd.example/catalogue/download?lang=en&study_language=en"
    )
    referrer_url: str = (
        "https://services.ksd.example/catalogue/{study}?tab=download&lang=en&study_language=en"
    )
    default_open_studies: tuple[str, ...] = ("KSD3892", "KSD3847")
    open_license: str = "CC BY 4.0"
    open_license_url: str = "https://commons.example/licenses/by/4.0/"
    request_pause_seconds: float = 1.5


@dataclass(frozen=True)
class DownloadPolicy:
    """Limits and destination folder for file downloads."""

    root_folder: str = "files"
    max_bytes: int = 500 * 1024 * 1024
    max_attempts: int = 3
    pause_seconds: int = 3
    unfinished_endings: tuple[str, ...] = ("tmp", "part", "partial", "crdownload")


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a deployment."""

    search: SearchSite = SearchSite()
    feed: FeedSite = FeedSite()
    downloads: DownloadPolicy = DownloadPolicy()
    doi_host: str = "doi.example"
    further_repositories: tuple[Repository, ...] = ()
    unknown_repository: Repository = Repository("Annex", 0, "")
    analysis_extensions: tuple[str, ...] = ANALYSIS_EXTENSIONS
    primary_extensions: tuple[str, ...] = PRIMARY_EXTENSIONS

    @property
    def repositories(self) -> tuple[Repository, ...]:
        """All repositories that are harvested."""
        return (
            self.search.repository,
            self.feed.repository,
            *self.further_repositories,
        )

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Return the defaults overridden by a JSON object such as ``{"search": {"max_pages": 10}}``."""
        overrides = json.loads(text)
        extra_repositories = [
            Repository(**values) for values in overrides.get("further_repositories", [])
        ]
        return _apply_overrides(
            cls(), {**overrides, "further_repositories": extra_repositories}
        )


def _apply_overrides(default, override):
    if not is_dataclass(default):
        return tuple(override) if isinstance(override, list) else override
    unknown_keys = sorted(set(override) - set(vars(default)))
    if unknown_keys:
        raise ValueError(
            f"{type(default).__name__} has no setting named {', '.join(unknown_keys)}"
        )
    return replace(
        default,
        **{
            name: _apply_overrides(getattr(default, name), value)
            for name, value in override.items()
        },
    )


DEFAULTS = Settings()
