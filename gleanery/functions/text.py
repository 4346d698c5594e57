"""Text helpers. *Empty* means null or ''; *blank* means empty after stripping whitespace."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def stripped(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace (``trim`` removes plain spaces only)."""
    return F.btrim(text, F.lit(WHITESPACE))


def folded(text: Column | str) -> Column:
    """Strip and lowercase the text to normalize keywords and names for comparison."""
    return F.lower(stripped(text))


def or_empty(text: Column | str) -> Column:
    """Replace null with ''."""
    return F.coalesce(text, F.lit(""))


def or_null(text: Column | str) -> Column:
    """Replace '' with null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text != "", text)


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, '' or only whitespace. Never null."""
    return ~or_empty(text).rlike(r"\P{IsWhite_Space}")


def first_non_empty(*texts: Column | str) -> Column:
    """Return the first non-empty value, or '' if there is none."""
    return F.coalesce(*map(or_null, texts[:-1]), texts[-1], F.lit(""))


def non_blank_values(texts: Column) -> Column:
    """Strip each string in the array and drop blank values."""
    return F.array_remove(F.transform(texts, lambda text: or_empty(stripped(text))), "")


def pieces(text: Column | str) -> Column:
    """Split the text on ';' and return the stripped, non-blank values in order."""
    return non_blank_values(F.split(or_empty(text), ";"))


def words(text: Column | str) -> Column:
    """Tokenize the lowercased text into maximal runs of letters and decimal digits. Null yields an empty array."""
    return F.regexp_extract_all(F.lower(or_empty(text)), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def integer(text: Column | str, kind: str = "bigint") -> Column:
    """Parse the space-trimmed text as an integer and cast it to ``kind``; null if invalid or out of range."""
    return F.regexp_extract(text, r"\A *([+-]?[0-9]+) *\z", 1).try_cast(kind)


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)
