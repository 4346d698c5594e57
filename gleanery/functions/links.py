"""URL and DOI helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL substrings that suggest a login page.
SIGN_IN_PATTERN = "login|signin|auth"


def to_absolute_url(href: Column, prefix: str) -> Column:
    """Prepend the prefix unless the href starts with 'http'. Return null for an empty href."""
    return F.when(href.startswith("http"), href).when(
        href != "", F.concat(F.lit(prefix), href)
    )


def strip_doi_resolver(identifier: Column, doi_host: str) -> Column:
    """Remove the DOI resolver URL from the identifier."""
    for scheme in ("https", "http"):
        identifier = F.replace(identifier, F.lit(f"{scheme}://{doi_host}/"))
    return identifier


def percent_encoded(text: Column | str) -> Column:
    """Percent-encode a path segment (RFC 3986), leaving only ASCII letters, digits and ``_.-~`` unescaped."""
    encoded = F.url_encode(text)
    for form_style, path_style in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form_style), F.lit(path_style))
    return encoded


def host(url: Column | str) -> Column:
    """Extract the lowercased host between the first '://' and the next '/', ':', '?' or '#'; '' without '://'."""
    return F.regexp_extract(F.lower(url), "://([^/:?#]*)", 1)


def is_sign_in_url(url: Column) -> Column:
    """Check whether the URL contains a login keyword anywhere, even inside another word."""
    return url.rlike(f"(?i){SIGN_IN_PATTERN}")


def format_url_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder in the URL template with its value; null if any value is null."""
    url = F.lit(template)
    for name, value in values.items():
        url = F.replace(url, F.lit(f"{{{name}}}"), value.cast("string"))
    return url
