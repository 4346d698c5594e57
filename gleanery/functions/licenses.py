"""Detect open licenses and normalize license names."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.text import case_when, or_empty
from gleanery.vocabulary import LICENSE_FRAGMENTS, OPEN_LICENSE_TOKENS


def is_open_license(
    license_text: Column | str, tokens: Sequence[str] = OPEN_LICENSE_TOKENS
) -> Column:
    """Check whether the license text contains any of the tokens, ignoring case.

    Word boundaries are ignored, so 'permitted' matches 'mit'. This favours recall: for the archive,
    inspecting a closed dataset is better than missing an open one.
    """
    token_pattern = "|".join(re.escape(token.lower()) for token in tokens)
    return (
        F.lower(or_empty(license_text)).rlike(token_pattern) if tokens else F.lit(False)
    )


def open_token(
    license_text: Column | str, tokens: Sequence[str] = OPEN_LICENSE_TOKENS
) -> Column:
    """Return the first of ``tokens`` that the license text contains, or null if none match."""
    lowercased = F.lower(license_text)
    return case_when(
        (lowercased.contains(token.lower()), token) for token in tokens
    ).cast("string")


def normalize_license(license_text: Column | str) -> Column:
    """Return the canonical license name, or null if the license is unknown.

    Names in the CC BY family include the first version number found anywhere in the text.
    """
    lowercased = F.lower(license_text)
    version = F.regexp_substr(license_text, F.lit(r"(?<![0-9])[0-9]+\.[0-9]+"))
    return case_when(
        (
            lowercased.contains(fragment),
            (
                F.concat_ws(" ", F.lit(name), version)
                if name.startswith("CC BY")
                else name
            ),
        )
        for name, fragments in LICENSE_FRAGMENTS.items()
        for fragment in fragments
    )


def normalized_license(license_text: Column | str) -> Column:
    """Return the canonical license name, falling back to the original text."""
    return F.coalesce(normalize_license(license_text), license_text)
