"""Tests for harvest restarts, side outputs and extension points. Output rows are verified in ``test_queries``."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gleanery.catalog.archive import Archive
from gleanery.plans.export import compute_export_metrics
from gleanery.plans.harvest import Harvest
from gleanery.schemas import (
    CATALOG_TABLES,
    FETCH_LOG,
    FILES,
    KEYWORDS,
    LANDED_FILES,
    PERSONS,
    PROJECTS,
)
from gleanery.settings import DEFAULTS, Repository
from gleanery.sources.records import TEXT_COLUMNS, Source
from gleanery.sources.tables import TableFolder
from tests.support import assert_same_rows, get_file_mtimes, collect_rows


class FakeSource(Source):
    """A fake source for a third repository with two projects."""

    name = "attic"

    def __init__(self, spark):
        self.spark = spark

    def records(self, landed, settings):
        text_values = dict.fromkeys(TEXT_COLUMNS, "") | {
            "source": "Attic",
            "keywords": "a; b",
            "doi": "10.5/attic",
        }
        positions_df = self.spark.range(2).selectExpr(
            "id AS origin_id", "1 AS page", "1 AS position"
        )
        return positions_df.withColumns(
            {name: F.lit(value) for name, value in text_values.items()}
        )


@pytest.fixture(scope="module")
def landed(spark, tables_dir):
    return TableFolder(spark, tables_dir("awkward"))


@pytest.fixture(scope="module")
def finished(spark, landed, tmp_path_factory):
    harvest = Harvest(
        Archive(spark, str(tmp_path_factory.mktemp("archive"))), landed, "whole"
    )
    harvest.run()
    return harvest


def test_interrupted_harvest_resumes_from_persisted_state(
    archive, landed, finished, stop_at_write
):
    with stop_at_write(archive.stored(PERSONS)):
        Harvest(archive, landed, "night").run()
    assert archive[PERSONS].count() == 0 < archive[PROJECTS].count()
    project_mtimes_before = get_file_mtimes(archive.stored(PROJECTS).folder.path)

    tables_without_responses = {
        table: landed[table] for table in (FETCH_LOG, LANDED_FILES)
    }
    Harvest(archive, tables_without_responses, "night").run()
    assert (
        get_file_mtimes(archive.stored(PROJECTS).folder.path) == project_mtimes_before
    )
    for table in CATALOG_TABLES:
        assert_same_rows(
            *(
                collect_rows(catalog[table].drop("download_date"))
                for catalog in (archive, finished.archive)
            )
        )


def test_rerunning_completed_harvest_writes_nothing(finished):
    mtimes_before = get_file_mtimes(finished.archive.folder.path)
    assert Harvest(finished.archive, {}, "whole").run().count() == 2
    assert get_file_mtimes(finished.archive.folder.path) == mtimes_before


def test_resuming_harvest_with_different_options_raises(finished):
    with pytest.raises(ValueError, match="was started with"):
        Harvest(finished.archive, {}, "whole", download=False)


def test_report_and_exports_match_table_row_counts(finished):
    archive = finished.archive
    report = {row.source: row for row in finished.report().collect()}
    row_counts = {table.name: archive[table].count() for table in CATALOG_TABLES}
    assert {
        row.table_name: row.row_count
        for row in compute_export_metrics(archive).collect()
    } == row_counts
    assert sum(row.projects for row in report.values()) == row_counts[PROJECTS.name]
    assert sum(row.files for row in report.values()) == row_counts[FILES.name]
    assert report["Grove"].class_a_projects == 0 < report["KSD"].class_a_projects


def test_invalid_responses_are_quarantined_with_reason_and_body(finished):
    reasons = {"search_pages": {"malformed"}, "api_responses": {"malformed"}}
    reasons["feed_pages"] = {"malformed", "failed", "error", "no_list"}
    for table_name, expected in reasons.items():
        rows = finished.archive.quarantine(table_name).read().collect()
        assert {row.reason for row in rows} == expected
        assert any(row.body for row in rows)


def test_interleaved_runs_with_custom_source_assign_unique_ids(spark, archive):
    custom_settings = replace(
        DEFAULTS,
        further_repositories=(Repository("Attic", 7, "https://attic.example"),),
    )
    options = {"sources": [FakeSource(spark)], "download": False}
    Harvest(archive, {}, "first", settings=custom_settings, **options).write_tables([])
    Harvest(archive, {}, "second", **options).run(export=False)
    Harvest(archive, {}, "first", settings=custom_settings, **options).run(export=False)

    projects_df = archive[PROJECTS].select("id", "repository_id", "repository_url")
    attic_repository = (7, "https://attic.example")
    assert sorted(projects_df.collect()) == [
        (1, *attic_repository),
        (2, *attic_repository),
        (3, 0, ""),
        (4, 0, ""),
    ]
    assert sorted(archive[KEYWORDS].collect()) == list(
        zip(range(1, 9), [3, 3, 4, 4, 1, 1, 2, 2], "abababab")
    )
