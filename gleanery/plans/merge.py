"""Merge a harvest into the catalogue, updating existing projects instead of duplicating them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.catalog.integrity import project_key
from gleanery.catalog.rows import (
    build_address_rows,
    build_child_rows,
    build_project_rows,
)
from gleanery.concurrency import run_concurrently, together
from gleanery.functions.licenses import normalized_license
from gleanery.functions.text import or_empty
from gleanery.operators.joins import skew_join
from gleanery.operators.numbering import global_running_sums
from gleanery.operators.picks import first_per_key
from gleanery.plans.compact import CHILD_DEDUP_KEYS
from gleanery.schemas import (
    CHILD_TABLES,
    FILE_ADDRESSES,
    FILES,
    LICENSES,
    PROJECTS,
    Table,
)
from gleanery.storage.tables import replace_tables_atomically

# Columns that a newer harvest may overwrite, for projects and by table.
PROJECT_UPDATE_COLUMNS = ("title", "description", "upload_date")
_UPDATE_COLUMNS_BY_TABLE = {PROJECTS: PROJECT_UPDATE_COLUMNS, LICENSES: ("license",)}


def merge_projects(archive: Archive, incoming: DataFrame) -> DataFrame:
    """Upsert projects by repository and ``project_key``, using the lowest id per key on each side.

    New projects get consecutive ids after the current maximum, in incoming order. Rows without a key are
    quarantined. Returns the merged table with the ``action`` taken on each project: inserted, updated,
    unchanged or untouched.
    """
    upserts = _plan_project_upserts(archive, incoming)
    archive.stored(PROJECTS).replace(
        _apply_upserts(archive[PROJECTS], PROJECTS, upserts)
    )
    return _with_action(archive[PROJECTS], upserts, otherwise="untouched")


def merge_catalog(archive: Archive, entries: DataFrame) -> dict[Table, DataFrame]:
    """Atomically merge the output of ``build_numbered_entries`` into all five tables.

    Projects are upserted as in ``merge_projects``. A file, keyword or person is inserted unless its project already
    has it, so existing files keep their status. A licence is inserted if the project has none, and otherwise
    overwrites the first one unless they match after normalisation.
    Returns each merged child table with the ``action`` taken on its rows: inserted, updated or kept.
    """
    projects = _plan_project_upserts(archive, build_project_rows(entries))
    id_mapping = projects.select(
        F.col("incoming_id").alias("project_id"), F.col("id").alias("merged_id")
    )

    def plan_child_upserts(table: Table) -> DataFrame:
        incoming = skew_join(
            build_child_rows(entries, table), id_mapping, ["project_id"]
        )
        incoming = incoming.withColumn("project_id", F.col("merged_id"))
        return _assign_ids(
            archive, table, _match_children(incoming, archive[table], table)
        )

    children = run_concurrently(archive.spark, CHILD_TABLES, plan_child_upserts)
    merged = {
        table: _apply_upserts(archive[table], table, df)
        for table, df in {PROJECTS: projects, **children}.items()
    }
    file_urls = archive.create_tables(FILE_ADDRESSES)[FILE_ADDRESSES]
    merged[FILE_ADDRESSES] = file_urls.union(build_address_rows(children[FILES]))
    replace_tables_atomically(
        {archive.stored(table): df for table, df in merged.items()}
    )
    return {
        table: _with_action(archive[table], upserts, otherwise="kept")
        for table, upserts in children.items()
    }


def _plan_project_upserts(archive: Archive, incoming: DataFrame) -> DataFrame:
    missing_key_rows = incoming.filter(project_key() == "").withColumn(
        "reason", F.lit("no key")
    )
    upserts, _ = together(
        archive.spark,
        lambda: _assign_ids(
            archive, PROJECTS, _match_projects(incoming, archive[PROJECTS])
        ),
        lambda: archive.set_aside(
            "unmerged_projects",
            missing_key_rows,
            ["id", "repository_id", *PROJECT_UPDATE_COLUMNS],
        ),
    )
    return upserts


def _assign_ids(archive: Archive, table: Table, matched: DataFrame) -> DataFrame:
    """Assign each row its ``id`` in the merged table, keeping the original as ``incoming_id``."""
    numbered = global_running_sums(
        matched, ["id"], inserted_so_far=F.isnull("known_id").cast("int")
    )
    merged_id = F.coalesce(
        "known_id", F.col("inserted_so_far") + archive.highest_id(table)
    )
    return numbered.withColumnRenamed("id", "incoming_id").withColumn("id", merged_id)


def _apply_upserts(existing: DataFrame, table: Table, upserts: DataFrame) -> DataFrame:
    if update_columns := _UPDATE_COLUMNS_BY_TABLE.get(table):
        new_values = F.col("fresh")
        updates = upserts.filter("action = 'updated'").select(
            "id", F.struct(*update_columns).alias("fresh")
        )
        existing = existing.join(updates, "id", "left").withColumns(
            {
                name: F.when(new_values.isNotNull(), new_values[name]).otherwise(
                    F.col(name)
                )
                for name in update_columns
            }
        )
    return existing.select(*table.columns).union(
        upserts.filter("action = 'inserted'").select(*table.columns)
    )


def _with_action(merged: DataFrame, upserts: DataFrame, otherwise: str) -> DataFrame:
    return merged.join(upserts.select("id", "action"), "id", "left").fillna(
        {"action": otherwise}
    )


def _merge_action(is_changed: Column) -> Column:
    return (
        F.when(F.isnull("known_id"), "inserted")
        .when(is_changed, "updated")
        .otherwise("unchanged")
    )


def _match_children(
    incoming: DataFrame, existing: DataFrame, table: Table
) -> DataFrame:
    """Return the child rows to insert or update, with the ``action`` and the ``known_id`` of any row to overwrite."""
    if table == LICENSES:
        current = first_per_key(existing, ["project_id"], ["id"]).toDF(
            "project_id", "known_id", "known"
        )
        action = _merge_action(F.col("license") != normalized_license("known"))
        return (
            incoming.join(current, "project_id", "left")
            .withColumn("action", action)
            .filter("action != 'unchanged'")
        )
    join_keys = ["project_id", *CHILD_DEDUP_KEYS[table]]
    inserts = skew_join(
        incoming, existing.select(join_keys).distinct(), join_keys, "left_anti"
    )
    return inserts.withColumns(
        {"known_id": F.lit(None).cast("bigint"), "action": F.lit("inserted")}
    )


def _match_projects(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate incoming projects that have a key, and add the matching project's ``known_id`` and the ``action``."""

    def deduplicate(projects: DataFrame) -> DataFrame:
        return first_per_key(
            projects.filter("key != ''"), ["repository_id", "key"], ["id"]
        )

    key = project_key().alias("key")
    content = F.array(*map(or_empty, PROJECT_UPDATE_COLUMNS))
    current = deduplicate(
        existing.select("id", "repository_id", key, content.alias("known_content"))
    )
    return (
        deduplicate(incoming.select("*", key))
        .join(
            current.withColumnRenamed("id", "known_id"),
            ["repository_id", "key"],
            "left",
        )
        .select(
            *PROJECTS.columns,
            "known_id",
            _merge_action(content != F.col("known_content")).alias("action"),
        )
    )
