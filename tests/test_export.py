"""Tests for full catalog exports: row counts, statistics and the number of table scans."""

from gleanery.catalog.overview import catalog_statistics
from gleanery.plans.export import export_catalog, read_export_statistics
from gleanery.schemas import (
    CATALOG_TABLES,
    FILES,
    KEYWORDS,
    LICENSES,
    PERSONS,
    PROJECTS,
)
from tests.support import (
    assert_same_rows,
    with_read_counter,
    collect_rows,
    create_table_df,
)


def make_catalog(spark, rows_by_table):
    return {
        table: create_table_df(spark, table, rows_by_table.get(table, []))
        for table in CATALOG_TABLES
    }


def test_export_scans_table_only_for_statistics_range_sampling_and_write(
    spark, archive
):
    catalog = make_catalog(spark, {KEYWORDS: [{"id": i} for i in range(10)]})
    read_counter = spark.sparkContext.accumulator(0)
    catalog[KEYWORDS] = with_read_counter(catalog[KEYWORDS], read_counter)
    assert export_catalog(catalog, archive)[KEYWORDS] == 10
    assert read_counter.value == 3 * 10


def test_counts_and_statistics_handle_null_ids_duplicate_ids_and_empty_tables(
    spark, archive
):
    projects = [
        {"id": 7},
        {"id": 7},
        {"id": None, "repository_url": None},
        {"id": -1, "repository_url": "max_id"},
    ]
    catalog = make_catalog(
        spark, {PROJECTS: projects, FILES: [{"id": None, "status": None}]}
    )
    assert export_catalog(catalog, archive) == {
        PROJECTS: 4,
        FILES: 1,
        KEYWORDS: 0,
        PERSONS: 0,
        LICENSES: 0,
    }
    assert [
        table for table in CATALOG_TABLES if archive.export(table).folder.has("")
    ] == [PROJECTS, FILES]
    assert_same_rows(
        collect_rows(archive.result("statistics").read()),
        collect_rows(catalog_statistics(catalog)),
    )
    assert_same_rows(
        collect_rows(read_export_statistics(archive)),
        collect_rows(catalog_statistics(catalog, with_highest_ids=True)),
    )


def test_export_rerun_with_same_label_includes_new_rows(spark, archive):
    export_catalog(make_catalog(spark, {}), archive, "night")
    catalog = make_catalog(spark, {KEYWORDS: [{"id": 1}]})
    assert export_catalog(catalog, archive, "night")[KEYWORDS] == 1
    assert archive.export(KEYWORDS).read(catalog[KEYWORDS].schema).count() == 1
