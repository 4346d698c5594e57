"""Content sniffing to detect login or error pages saved in place of the requested file.

Null content is treated as empty. File extensions are case-sensitive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A body is a web page if its first SNIFF_BYTES contain '<html' or '<!doctype' (ASCII case-insensitive).
SNIFF_BYTES = 500
HTML_PATTERN = "<(?i:html|!doctype)"


def _starts_with(content: Column | str, signature: bytes) -> Column:
    return F.substring(content, 1, len(signature)).eqNullSafe(F.lit(signature))


def has_html_marks(content: Column | str) -> Column:
    """Check whether the leading bytes contain the start of an HTML document.

    The cast preserves the bytes even if they aren't valid text. Checking for '<' first skips the regex for most files.
    """
    prefix = F.substring(content, 1, SNIFF_BYTES).cast("string")
    return F.coalesce(prefix.contains("<") & prefix.rlike(HTML_PATTERN), F.lit(False))


def is_bad_xml(content: Column | str, file_name: Column) -> Column:
    """Check whether an .xml file starts with anything other than '<', including a space or a byte-order mark."""
    return file_name.endswith(".xml") & ~_starts_with(content, b"<")


def is_bad_zip(content: Column | str, file_name: Column) -> Column:
    """Check whether a .zip file lacks the ZIP signature."""
    return file_name.endswith(".zip") & ~_starts_with(content, b"PK")


def is_web_page(content: Column | str, file_name: Column) -> Column:
    """Check whether the content looks like a web page rather than the expected file."""
    return has_html_marks(content) | is_bad_xml(content, file_name)
