"""Reports on project contents, metadata completeness and version history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.files import extension, file_class
from gleanery.functions.licenses import normalize_license
from gleanery.functions.text import is_blank, or_empty
from gleanery.operators.joins import union_all
from gleanery.operators.picks import first_per_key
from gleanery.operators.sequences import with_previous_value, with_running_total
from gleanery.schemas import FILES, KEYWORDS, LICENSES, PERSONS, PROJECTS
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.tables import TableProvider
from gleanery.vocabulary import SUCCEEDED

# Metadata fields checked for completeness: project columns and one column from each child table.
PROJECT_FIELDS = (
    "title",
    "description",
    "language",
    "doi",
    "project_url",
    "upload_date",
)
CHILD_FIELDS = {
    "file_name": FILES,
    "keyword": KEYWORDS,
    "name": PERSONS,
    "license": LICENSES,
}


def with_file_class(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``extension`` and ``file_class`` columns derived from the file name."""
    with_extension = files.withColumn("extension", extension(F.col("file_name")))
    return with_extension.withColumn(
        "file_class", file_class(F.col("extension"), settings)
    )


def compute_content_flags(
    projects: DataFrame, files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each project's file counts by class and its content flags.

    A project is reusable if both an analysis file and a primary data file were downloaded, and complete if it
    has files and all of them were downloaded.
    """
    class_col = F.col("file_class")
    is_downloaded = F.col("status").eqNullSafe(SUCCEEDED)
    counts = {
        f"{name}_files": F.count_if(class_col == name)
        for name in ("analysis", "primary", "additional")
    }
    flags = {
        "has_analysis_file": F.bool_or(class_col == "analysis"),
        "has_primary_data": F.bool_or(class_col == "primary"),
        "is_reusable": F.bool_or(is_downloaded & (class_col == "analysis"))
        & F.bool_or(is_downloaded & (class_col == "primary")),
        "is_complete": F.bool_and(is_downloaded),
    }
    aggs = (column.alias(name) for name, column in {**counts, **flags}.items())
    file_stats = with_file_class(files, settings).groupBy("project_id").agg(*aggs)
    project_stats = projects.select(F.col("id").alias("project_id")).join(
        file_stats, "project_id", "left"
    )
    return project_stats.fillna(0, list(counts)).fillna(False, list(flags))


def build_version_history(projects: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per repository and DOI, merging consecutive snapshots with the same title and URL."""
    dataset_key = ["repository_id", "doi"]
    content = F.struct(
        or_empty("title").alias("title"), or_empty("project_url").alias("project_url")
    )
    snapshots = projects.filter(
        "doi != '' AND repository_id IS NOT NULL AND id IS NOT NULL"
    ).select(*dataset_key, "id", "download_date", content.alias("content"))
    with_previous = with_previous_value(
        snapshots, dataset_key, "id", "content", "previous"
    )
    flagged = with_previous.withColumn(
        "is_new", ~F.col("content").eqNullSafe(F.col("previous"))
    ).drop("previous")
    numbered = with_running_total(
        flagged, dataset_key, ["id"], F.col("is_new").cast("int"), "version_no"
    )
    versions = first_per_key(
        numbered, [*dataset_key, "version_no"], ["id"], copies=F.count("*")
    )
    next_versions = versions.select(
        *dataset_key,
        (F.col("version_no") - 1).alias("version_no"),
        F.struct(F.col("download_date").alias("valid_from")).alias("successor"),
    )
    return versions.join(next_versions, [*dataset_key, "version_no"], "left").select(
        *dataset_key,
        F.col("version_no").cast("int"),
        "content.*",
        F.col("id").alias("first_id"),
        "copies",
        F.col("download_date").alias("valid_from"),
        F.col("successor.valid_from").alias("valid_to"),
        F.col("successor").isNull().alias("is_current"),
    )


def compute_completeness(catalog: TableProvider) -> DataFrame:
    """Compute the count and share of projects with a non-blank value, per repository and metadata field."""
    populated_fields = union_all(
        catalog[table]
        .filter(~is_blank(name))
        .select(F.col("project_id").alias("id"), F.lit(name).alias("field"))
        for name, table in CHILD_FIELDS.items()
    )
    child_flags = populated_fields.groupBy("id").agg(
        *(F.bool_or(F.col("field") == name).alias(name) for name in CHILD_FIELDS)
    )
    fields = [*PROJECT_FIELDS, *CHILD_FIELDS]
    return (
        catalog[PROJECTS]
        .select(
            "id",
            "repository_id",
            *((~is_blank(name)).alias(name) for name in PROJECT_FIELDS),
        )
        .join(child_flags, "id", "left")
        .groupBy("repository_id")
        .agg(
            F.count("*").alias("projects"),
            *(F.count_if(name).alias(name) for name in fields),
        )
        .unpivot(["repository_id", "projects"], fields, "field", "filled")
        .select(
            "repository_id",
            "field",
            "projects",
            "filled",
            (F.col("filled") / F.col("projects")).alias("share"),
        )
    )


def compute_license_distribution(projects: DataFrame, licenses: DataFrame) -> DataFrame:
    """Count projects by repository, upload year (0 if unknown) and the normalized name of their first licence."""
    first_licenses = licenses.groupBy(F.col("project_id").alias("owner")).agg(
        F.min_by("license", "id").alias("text")
    )
    normalized = first_licenses.select(
        F.col("owner").alias("id"),
        F.coalesce(normalize_license("text"), F.lit("OTHER")).alias("name"),
    )
    year = F.regexp_extract("upload_date", "(?<![0-9])[0-9]{4}(?![0-9])", 0).try_cast(
        "int"
    )
    year_total = F.sum("projects").over(
        Window.partitionBy("repository_id", "upload_year")
    )
    return (
        projects.select(
            "id", "repository_id", F.coalesce(year, F.lit(0)).alias("upload_year")
        )
        .join(normalized, "id", "left")
        .groupBy(
            "repository_id",
            "upload_year",
            F.coalesce("name", F.lit("NONE")).alias("license"),
        )
        .agg(F.count("*").alias("projects"))
        .withColumn("share", F.col("projects") / year_total)
    )
