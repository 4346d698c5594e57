"""Resolve the expected paths of catalogue files and reconcile them with the download folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.content import has_html_marks, is_bad_xml, is_bad_zip
from gleanery.functions.files import extension, landing_folder, safe_file_name
from gleanery.functions.text import first_non_empty, case_when
from gleanery.operators.joins import skew_join, union_all
from gleanery.settings import DEFAULTS, Settings
from gleanery.vocabulary import SUCCEEDED

LANDED = "landed"

# File validation results: invalid files must be re-downloaded, valid files are usable.
INVALID_VERDICTS = ("html", "bad_xml", "bad_zip")
VALID_VERDICTS = ("ok", "too_large")


def project_folder(settings: Settings = DEFAULTS) -> Column:
    """Derive a row's download folder from ``project_id``, ``repository_id`` and ``download_project_folder``."""
    source = case_when(
        (
            (F.col("repository_id") == repository.id, repository.source)
            for repository in settings.repositories
        ),
        otherwise=settings.unknown_repository.source,
    )
    folder = first_non_empty(
        "download_project_folder", F.col("project_id").cast("string")
    )
    return landing_folder(source, folder, settings)


def file_path(settings: Settings = DEFAULTS) -> Column:
    """Build a row's download path from its ``project_folder`` and sanitized ``file_name``."""
    return F.concat_ws("/", project_folder(settings), safe_file_name("file_name"))


def resolve_file_paths(
    files: DataFrame, projects: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``safe_name`` and ``path`` to each file and rename ``id`` to ``file_id``. Orphaned files are dropped."""
    folders = projects.select(
        F.col("id").alias("project_id"), "repository_id", "download_project_folder"
    )
    joined = skew_join(
        files.withColumnRenamed("id", "file_id"), folders, ["project_id"]
    )
    return joined.withColumns(
        {"safe_name": safe_file_name("file_name"), "path": file_path(settings)}
    )


def find_path_collisions(files_with_paths: DataFrame) -> DataFrame:
    """Find paths shared by multiple files, where one download could be mistaken for another."""
    path_counts = files_with_paths.groupBy("path").agg(
        F.count("*").alias("files"),
        F.count_distinct("project_id").alias("projects"),
        F.count_distinct("file_name").alias("names"),
        F.min("file_id").alias("first_file_id"),
    )
    return path_counts.filter("files > 1")


def with_disk_state(files_with_paths: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Add each file's on-disk ``length`` and ``state``: absent, empty, html or landed.

    Content is checked before the join, so two flags per saved file are shuffled instead of its bytes.
    """
    content_flags = landed_files.select(
        "path",
        "length",
        has_html_marks("content").alias("has_html"),
        is_bad_xml("content", F.lit(".xml")).alias("is_no_xml"),
    )
    state = (
        F.when(F.col("length").isNull(), "absent")
        .when(F.col("length") <= 0, "empty")
        .when(
            F.col("has_html")
            | (F.col("is_no_xml") & F.col("file_name").endswith(".xml")),
            "html",
        )
        .otherwise(LANDED)
    )
    return (
        skew_join(files_with_paths, content_flags, ["path"], "left")
        .withColumn("state", state)
        .drop("has_html", "is_no_xml")
    )


def validate_saved_files(
    landed_files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each saved file's leading bytes and size, returning the result as ``verdict``."""
    path, length = F.col("path"), F.col("length")
    verdict = (
        F.when(has_html_marks("content"), "html")
        .when(is_bad_xml("content", path), "bad_xml")
        .when(is_bad_zip("content", path), "bad_zip")
        .when(length > settings.downloads.max_bytes, "too_large")
        .when(length == 0, "empty")
        .otherwise("ok")
    )
    return landed_files.select("path", "length", verdict.alias("verdict"))


def _untracked_files(saved_files: DataFrame, files_with_paths: DataFrame) -> DataFrame:
    return saved_files.join(
        files_with_paths.select("path").distinct(), "path", "left_anti"
    )


def find_manually_added_files(
    files: DataFrame,
    projects: DataFrame,
    landed_files: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return new file rows for valid files that are in a project folder but missing from the catalogue.

    If several projects share a folder, its files are assigned to the lowest project id. Files with
    unsanitized names are skipped, since the catalogue would resolve them to a different path.
    """
    valid_files = validate_saved_files(landed_files, settings).filter(
        F.col("verdict").isin(*VALID_VERDICTS)
    )
    name = F.substring_index("path", "/", -1)
    untracked = _untracked_files(
        valid_files, resolve_file_paths(files, projects, settings)
    ).filter(name == safe_file_name(name))
    projects_by_folder = projects.withColumnRenamed("id", "project_id").groupBy(
        project_folder(settings).alias("folder")
    )
    with_folder = untracked.withColumn(
        "folder", F.left("path", F.length("path") - F.length(name) - 1)
    )
    return skew_join(
        with_folder,
        projects_by_folder.agg(F.min("project_id").alias("project_id")),
        ["folder"],
    ).select(
        "project_id",
        name.alias("file_name"),
        extension(name).alias("file_type"),
        F.lit(SUCCEEDED).alias("status"),
    )


def find_disk_mismatches(
    files_with_paths: DataFrame, landed_files: DataFrame
) -> DataFrame:
    """Find mismatches between the catalogue and the download folder: missing, bad_content, unrecorded or stray."""
    succeeded = F.col("status").eqNullSafe(SUCCEEDED)
    state = F.col("state")
    finding = (
        F.when(state == LANDED, "unrecorded")
        .when(state == "absent", "missing")
        .otherwise("bad_content")
    )
    mismatched = with_disk_state(files_with_paths, landed_files).filter(
        succeeded != (state == LANDED)
    )
    untracked = _untracked_files(
        landed_files.select("path", "length"), files_with_paths
    )
    return union_all(
        [
            mismatched.select(
                "path", "file_id", "status", finding.alias("finding"), "length"
            ),
            untracked.withColumn("finding", F.lit("stray")),
        ]
    )
