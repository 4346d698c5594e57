"""End-to-end harvest jobs and the intermediate transformations from the sources to the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.catalog.archive import (
    Archive,
    create_scratch_archive,
    create_working_copy,
)
from gleanery.catalog.integrity import join_projects
from gleanery.catalog.overview import project_inventory
from gleanery.catalog.rows import (
    CHILD_TEXTS,
    build_child_rows,
    build_numbered_entries,
    build_project_rows,
)
from gleanery.downloads.settlement import build_download_queue
from gleanery.functions.statuses import STATUS_COUNTERS
from gleanery.operators.joins import union_all
from gleanery.plans.export import read_export_statistics
from gleanery.plans.harvest import Harvest
from gleanery.plans.load import load_file_urls
from gleanery.plans.merge import PROJECT_UPDATE_COLUMNS, merge_catalog, merge_projects
from gleanery.schemas import (
    CATALOG_TABLES,
    CHILD_TABLES,
    FETCH_LOG,
    FILE_ADDRESSES,
    FILES,
    KEYWORDS,
    LANDED_FILES,
    LICENSES,
    PERSONS,
    PROJECTS,
    Table,
)
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.records import (
    ALL_SOURCES,
    FEED_SOURCE,
    RECORD_COLUMNS,
    SEARCH_SOURCE,
    build_canonical_records,
    harvest_sources,
)
from gleanery.sources.tables import TableFolder


def _build_harvest(
    archive: Archive, data_dir: str, settings: Settings, **options
) -> Harvest:
    return Harvest(
        archive,
        TableFolder(archive.spark, data_dir),
        "trial",
        settings=settings,
        **options
    )


def _records(
    spark: SparkSession, data_dir: str, settings: Settings, **options
) -> DataFrame:
    return build_canonical_records(
        spark, TableFolder(spark, data_dir), ALL_SOURCES, settings, **options
    )


def _with_table_name(children: DataFrame, table: Table) -> DataFrame:
    value_column = {
        FILES: "file_name",
        KEYWORDS: "keyword",
        PERSONS: "name",
        LICENSES: "license",
    }[table]
    return children.select(
        F.lit(table.name).alias("table_name"), "*"
    ).withColumnRenamed(value_column, "value")


def source_union(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the projects from both sources as canonical records."""
    return _records(spark, data_dir, settings).select(*RECORD_COLUMNS)


def new_project_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build catalogue project rows from harvested records, with IDs starting at 1 in discovery order."""
    return build_project_rows(
        build_numbered_entries(
            _records(spark, data_dir, settings), [PROJECTS], settings
        )
    )


def new_child_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build keyword, person and licence rows from harvested records, with IDs starting at 1 per table."""
    tables = [PERSONS, KEYWORDS, LICENSES]
    entries = build_numbered_entries(
        _records(spark, data_dir, settings, texts=CHILD_TEXTS), tables, settings
    )
    return union_all(
        _with_table_name(build_child_rows(entries, table), table) for table in tables
    )


def harvest_search_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Harvest the search source into an empty catalogue and return each project with its child row counts."""
    archive = create_scratch_archive(spark)
    _build_harvest(archive, data_dir, settings, sources=[SEARCH_SOURCE]).run(
        export=False
    )
    count_columns = ("keywords", "persons", "licenses", "files", *STATUS_COUNTERS)
    return project_inventory(archive).select(
        "id", "query_string", "doi", "title", *count_columns
    )


def harvest_feed_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Harvest the feed source into an empty catalogue and return each project with its licence and file."""
    archive = create_scratch_archive(spark)
    _build_harvest(archive, data_dir, settings, sources=[FEED_SOURCE]).run(export=False)
    projects = project_inventory(archive)
    for table in (LICENSES, FILES):
        projects = projects.join(
            archive[table].drop("id").withColumnRenamed("project_id", "id"),
            "id",
            "left",
        )
    return projects.select(
        "id",
        "query_string",
        "doi",
        "title",
        "project_url",
        "keywords",
        "persons",
        "license",
        "file_name",
        "status",
    )


def harvest_all_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the main job: append both sources to the existing catalogue, export it and return its statistics."""
    archive = create_working_copy(spark, data_dir)
    _build_harvest(archive, data_dir, settings).run()
    return read_export_statistics(archive)


def harvest_metadata_only_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Harvest both sources without downloads and return the file rows with their initial statuses."""
    archive = create_scratch_archive(spark)
    _build_harvest(archive, data_dir, settings, download=False).run()
    return archive[FILES]


def harvest_restart_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Interrupt a harvest between table writes, resume it, rerun it and return the ID ranges written."""
    archive = create_scratch_archive(spark)
    _build_harvest(archive, data_dir, settings, download=False).write_tables([KEYWORDS])
    for _ in range(2):
        _build_harvest(archive, data_dir, settings, download=False).run()

    projects = archive[PROJECTS]
    child_rows = union_all(
        archive[table].select(F.lit(table.name).alias("table_name"), "id", "project_id")
        for table in CHILD_TABLES
    )
    project_rows = projects.select(
        F.lit(PROJECTS.name), "id", F.col("id").alias("project_id"), "repository_id"
    )
    return (
        join_projects(child_rows, projects, "repository_id")
        .select("table_name", "id", "project_id", "repository_id")
        .union(project_rows)
        .groupBy("table_name", "repository_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("project_id").alias("projects"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def harvest_run_counters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run a harvest and count the projects, files and open-access studies it would insert per source."""
    return _build_harvest(
        create_scratch_archive(spark), data_dir, settings, download=False
    ).report()


def download_queue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append a metadata-only harvest to the catalogue and return the download queue for existing and new files."""
    source_tables = TableFolder(spark, data_dir)
    archive = create_working_copy(spark, data_dir)
    load_file_urls(archive, source_tables[FILE_ADDRESSES])
    _build_harvest(archive, data_dir, settings, download=False).write_tables([FILES])
    return build_download_queue(
        archive, source_tables[FETCH_LOG], source_tables[LANDED_FILES], settings
    )


def catalog_merge_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert harvested projects into the existing table and return every project with its merge action."""
    merged = merge_projects(
        create_working_copy(spark, data_dir),
        new_project_rows(spark, data_dir, settings),
    )
    return merged.select(
        "id", "repository_id", "doi", "project_url", *PROJECT_UPDATE_COLUMNS, "action"
    )


def catalog_merge_children(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the harvest into all five tables and return each file, keyword, person and licence with its action."""
    records = harvest_sources(
        spark, TableFolder(spark, data_dir), ALL_SOURCES, settings
    ).records
    merged = merge_catalog(
        create_working_copy(spark, data_dir),
        build_numbered_entries(records, CATALOG_TABLES, settings),
    )
    child_rows = union_all(
        _with_table_name(children, table) for table, children in merged.items()
    )
    return child_rows.select(
        "table_name",
        "id",
        "project_id",
        "value",
        "role",
        "file_type",
        "status",
        "action",
    )
