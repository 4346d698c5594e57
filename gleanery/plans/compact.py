"""Deduplication of projects appended by repeated harvests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.catalog.integrity import ORPHAN, project_key, join_projects
from gleanery.concurrency import together
from gleanery.operators.joins import skew_join
from gleanery.operators.picks import first_per_key
from gleanery.schemas import (
    CHILD_TABLES,
    FILES,
    KEYWORDS,
    LICENSES,
    PERSONS,
    PROJECTS,
    Table,
)
from gleanery.storage.scratch import stage
from gleanery.vocabulary import SUCCEEDED

# Child rows of the same project that match on these columns are duplicates.
CHILD_DEDUP_KEYS = {
    FILES: ("file_name",),
    KEYWORDS: ("keyword",),
    PERSONS: ("name", "role"),
    LICENSES: ("license",),
}


def assign_survivor_ids(projects: DataFrame) -> DataFrame:
    """Return each project's ``survivor_id`` (lowest id with the same repository and key) and number of ``copies``."""
    dedup_keys = ["repository_id", "key", "lone_id"]
    keyless_id = F.when(project_key() == "", F.col("id")).otherwise(0)
    keyed = projects.select(
        "id", "repository_id", project_key().alias("key"), keyless_id.alias("lone_id")
    )
    survivors = keyed.groupBy(*dedup_keys).agg(
        F.min("id").alias("survivor_id"), F.count("*").alias("copies")
    )
    return skew_join(keyed, survivors, dedup_keys).drop(*dedup_keys)


def deduplicate_children(
    children: DataFrame, table: Table, survivors: DataFrame
) -> DataFrame:
    """Remap child rows to their surviving project and deduplicate, preferring downloaded files, then the lowest id."""
    remapped = join_projects(children, survivors, "survivor_id").withColumn(
        "project_id", F.col("survivor_id")
    )
    order = [~F.col("status").eqNullSafe(SUCCEEDED), "id"] if table == FILES else ["id"]
    deduplicated = first_per_key(
        remapped.drop("survivor_id"), ["project_id", *CHILD_DEDUP_KEYS[table]], order
    )
    return deduplicated.select(*table.columns)


def compact_catalog(archive: Archive) -> DataFrame:
    """Merge duplicate projects and return each survivor's ``id`` and number of ``copies``.

    The result table ``merged_projects`` maps removed ids to surviving ones, and orphans are quarantined.
    The projects table is replaced last: until then every child row still has its parent, and a restart
    selects the same survivors.
    """
    projects = archive[PROJECTS]
    survivors = stage(assign_survivor_ids(projects))
    is_survivor = F.col("id") == F.col("survivor_id")

    def compact_children(table: Table) -> None:
        children = archive[table]
        orphans = join_projects(children, survivors, how="left_anti").select(
            *table.columns
        )
        archive.set_aside(
            table.name, orphans.withColumn("reason", F.lit(ORPHAN)), list(table.columns)
        )
        archive.stored(table).replace(deduplicate_children(children, table, survivors))

    id_mapping = survivors.filter(~is_survivor).select(
        F.col("id").alias("removed_id"), "survivor_id"
    )
    together(
        archive.spark,
        lambda: archive.result("merged_projects").append_new(
            id_mapping, id_mapping.columns
        ),
        *(partial(compact_children, table) for table in CHILD_TABLES),
    )
    archive.stored(PROJECTS).replace(
        projects.join(survivors.filter(~is_survivor), "id", "left_anti")
    )
    return survivors.filter(is_survivor).select("id", "copies")
