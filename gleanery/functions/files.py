"""File name helpers for extensions, file classes and download paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.text import first_non_empty, or_null
from gleanery.settings import DEFAULTS, Settings

# Sanitized names contain only ASCII letters, digits, spaces and ._-() and are truncated to these lengths.
UNSAFE_CHARACTER = r"[^\w .()-]"
MAX_STEM_LENGTH = 95
MAX_BARE_NAME_LENGTH = 100


def extension(file_name: Column) -> Column:
    """Return the lowercased text after the last dot in the full name, or '' if there is no dot."""
    return F.when(
        file_name.contains("."), F.lower(F.substring_index(file_name, ".", -1))
    ).otherwise("")


def file_class(file_extension: Column, settings: Settings = DEFAULTS) -> Column:
    """Classify an extension as 'analysis' (analysis software projects), 'primary' (primary data) or 'additional'."""
    return (
        F.when(file_extension.isin(*settings.analysis_extensions), "analysis")
        .when(file_extension.isin(*settings.primary_extensions), "primary")
        .otherwise("additional")
    )


def sanitize_path_segment(text: Column) -> Column:
    """Make a portable path segment: truncate, preserve the extension and replace unsafe code points with '_'."""
    suffix = F.concat(F.lit("."), F.substring_index(text, ".", -1))
    stem_length = F.least(F.length(text) - F.length(suffix), F.lit(MAX_STEM_LENGTH))
    truncated = F.when(text.contains("."), F.concat(F.left(text, stem_length), suffix))
    return F.regexp_replace(
        truncated.otherwise(F.substring(text, 1, MAX_BARE_NAME_LENGTH)),
        UNSAFE_CHARACTER,
        "_",
    )


def safe_file_name(file_name: Column | str) -> Column:
    """Return the sanitized name to save a file under, defaulting to 'file' if the name is empty."""
    return sanitize_path_segment(first_non_empty(file_name, F.lit("file")))


def landing_folder(
    source: Column, folder: Column, settings: Settings = DEFAULTS
) -> Column:
    """Build the path ROOT/SOURCE/FOLDER. The source and folder are sanitized, and omitted if empty."""
    segments = (sanitize_path_segment(or_null(segment)) for segment in (source, folder))
    return F.concat_ws("/", F.lit(settings.downloads.root_folder), *segments)
