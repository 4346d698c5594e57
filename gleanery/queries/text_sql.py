"""String expression builders shared by the DuckDB queries."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

VALID_STATUSES = "('SUCCEEDED', 'FAILED_SERVER_UNRESPONSIVE', 'FAILED_LOGIN_REQUIRED', 'FAILED_TOO_LARGE')"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(expr: str) -> str:
    """Return SQL that trims and lowercases a string."""
    return f"lower({strip(expr)})"


def blank(expr: str) -> str:
    """Return SQL that checks whether a string is null, empty or only whitespace."""
    return f"(coalesce({strip(expr)}, '') = '')"


def words(expr: str) -> str:
    """Return SQL that tokenizes a string into a list of lowercase words."""
    return rf"regexp_extract_all(lower(coalesce({expr}, '')), '[\p{{L}}\p{{Nd}}]+')"


def extension(file_name: str) -> str:
    """Return SQL that extracts the lowercased file extension after the last dot."""
    return rf"lower(regexp_extract({file_name}, '\.([^.]*)$', 1))"


def to_absolute_url(href: str, prefix: str = "https://grove.example") -> str:
    """Return SQL that converts an href to an absolute URL, or null if it is empty."""
    return f"CASE WHEN starts_with({href}, 'http') THEN {href} ELSE '{prefix}' || nullif({href}, '') END"
