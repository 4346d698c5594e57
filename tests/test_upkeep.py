"""Tests for quarantining, failure recovery and idempotency in the jobs that modify an existing archive."""

import json

import pytest

from gleanery.catalog.archive import Archive, create_working_copy
from gleanery.catalog.integrity import find_violations
from gleanery.catalog.rows import build_numbered_entries
from gleanery.downloads.settlement import build_download_queue
from gleanery.plans.append import append_rows, register_manual_files
from gleanery.plans.compact import compact_catalog
from gleanery.plans.ingest import ingest_landing_folder
from gleanery.plans.load import load_catalog
from gleanery.plans.merge import merge_catalog, merge_projects
from gleanery.plans.statuses import (
    apply_status_updates,
    resume_downloads,
    settle_manual_downloads,
)
from gleanery.queries.catalog_sql import CATALOG_COMPACT
from gleanery.schemas import (
    CATALOG_TABLES,
    FEED_PAGES,
    FETCH_LOG,
    FILE_ADDRESSES,
    FILES,
    KEYWORDS,
    LANDED_FILES,
    LISTING_PAGES,
    PROJECTS,
    SEARCH_PAGES,
    STATUS_UPDATES,
)
from gleanery.sources.records import harvest_sources
from gleanery.sources.tables import TableFolder
from gleanery.storage.tables import SchemaMismatchError
from gleanery.vocabulary import (
    FAILED_LARGE,
    FAILED_LOGIN,
    FAILED_SERVER,
    TERMINAL_STATUSES,
    SUCCEEDED,
)
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    frame,
    collect_rows,
    run_duckdb_query,
    create_table_df,
    write_tables,
)


@pytest.fixture
def tables(spark, tables_dir):
    return TableFolder(spark, tables_dir("awkward"))


@pytest.fixture
def catalog(spark, tables):
    return create_working_copy(spark, tables.folder.path)


def test_apply_status_updates_is_idempotent(catalog, tables):
    apply_status_updates(catalog, tables[STATUS_UPDATES])
    after_first_run = collect_rows(catalog[FILES])
    assert (
        apply_status_updates(catalog, tables[STATUS_UPDATES])
        .filter("changed")
        .isEmpty()
    )
    assert_same_rows(collect_rows(catalog[FILES]), after_first_run)

    file_ids = {file["id"] for file in after_first_run}
    orphan_seqs = {
        update["seq"]
        for update in collect_rows(tables[STATUS_UPDATES])
        if update["file_id"] not in file_ids
    }
    assert sorted(
        row.seq for row in catalog.quarantine("status_updates").read().collect()
    ) == sorted(orphan_seqs)


def test_resume_downloads_persists_statuses_and_lists_pending_files(catalog, tables):
    original_files = collect_rows(catalog[FILES])
    decisions = resume_downloads(catalog, tables[FETCH_LOG], tables[LANDED_FILES])
    statuses = dict(decisions.select("file_id", "new_status").collect())
    expected = [
        file | {"status": statuses.get(file["id"], file["status"])}
        for file in original_files
    ]
    assert_same_rows(collect_rows(catalog[FILES]), expected)
    pending_ids = {row.id for row in catalog.result("pending_files").read().collect()}
    assert pending_ids == {
        file_id
        for file_id, status in statuses.items()
        if status not in TERMINAL_STATUSES
    }

    resume_downloads(catalog, tables[FETCH_LOG], tables[LANDED_FILES])
    assert_same_rows(collect_rows(catalog[FILES]), expected)


def test_compact_catalog_is_restartable_and_idempotent(catalog, tables, stop_at_write):
    with stop_at_write(catalog.stored(KEYWORDS)):
        compact_catalog(catalog)
    compact_catalog(catalog)
    expected = run_duckdb_query(tables.folder.path, CATALOG_COMPACT)
    compacted = {table: collect_rows(catalog[table]) for table in CATALOG_TABLES}
    assert len(compacted[FILES]) == sum(project["files"] for project in expected)
    assert len(compacted[KEYWORDS]) == sum(project["keywords"] for project in expected)
    assert find_violations(catalog).filter("rule = 'orphan'").isEmpty()

    compact_catalog(catalog)
    for table, rows in compacted.items():
        assert_same_rows(collect_rows(catalog[table]), rows)
    assert catalog.result("merged_projects").read().count() == tables[
        PROJECTS
    ].count() - len(expected)
    orphans = find_violations(tables).filter(
        "rule = 'orphan' AND table_name = 'catalog_keywords'"
    )
    assert catalog.quarantine(KEYWORDS.name).read().count() == orphans.count() > 0


def test_merge_projects_is_idempotent(spark, archive):
    existing = [
        {"id": 5, "doi": "a", "title": "old"},
        {"id": 6, "doi": "a"},
        {"id": 9, "project_url": "u"},
    ]
    incoming = [
        {"doi": "new"},
        {"doi": "a", "title": "fresh"},
        {"doi": "a"},
        {"project_url": "u", "title": ""},
        {},
    ]
    incoming = create_table_df(
        spark,
        PROJECTS,
        [row | {"id": row_id} for row_id, row in enumerate(incoming, 1)],
    )
    archive.stored(PROJECTS).append(create_table_df(spark, PROJECTS, existing))

    first, second = (
        sorted(
            merge_projects(archive, incoming).select("id", "title", "action").collect()
        )
        for _ in "12"
    )
    assert first == [
        (5, "fresh", "updated"),
        (6, None, "untouched"),
        (9, None, "unchanged"),
        (10, None, "inserted"),
    ]
    assert [row.action for row in second] == [
        "unchanged",
        "untouched",
        "unchanged",
        "unchanged",
    ]
    assert archive.quarantine("unmerged_projects").read().select(
        "id", "reason"
    ).collect() == [(5, "no key")]


def test_merge_catalog_is_atomic_and_idempotent(spark, catalog, tables, stop_at_write):
    def assert_catalog_equals(expected):
        for table in CATALOG_TABLES:
            assert_same_rows(
                collect_rows(catalog[table]), collect_rows(expected[table])
            )

    entries = build_numbered_entries(
        harvest_sources(spark, tables).records, CATALOG_TABLES
    )
    with stop_at_write(catalog.stored(KEYWORDS)):
        merge_catalog(catalog, entries)
    assert_catalog_equals(tables)

    inserted = merge_catalog(catalog, entries)[FILES].filter("action = 'inserted'")
    assert (
        set()
        < set(catalog[FILE_ADDRESSES].select("file_id").collect())
        <= set(inserted.select("id").collect())
    )
    after_first_merge = {table: catalog[table] for table in CATALOG_TABLES}
    assert all(
        df.filter("action != 'kept'").isEmpty()
        for df in merge_catalog(catalog, entries).values()
    )
    assert_catalog_equals(after_first_merge)


def test_manual_downloads_are_reconciled_and_partial_files_quarantined(spark, archive):
    statuses = {
        "KSD1.zip": FAILED_LOGIN,
        "big.zip": FAILED_LARGE,
        "page.zip": FAILED_LOGIN,
        "cut.zip": FAILED_LOGIN,
    }
    files = [
        {"id": file_id, "file_name": name, "status": statuses[name]}
        for file_id, name in enumerate(statuses)
    ]
    archive.stored(FILES).append(create_table_df(spark, FILES, files))
    archive.stored(PROJECTS).append(
        create_table_df(spark, PROJECTS, [{"repository_id": 11}])
    )
    # Synthetic downloads, including a login page saved as a data file.
    contents = {
        "KSD1.zip": b"PK",
        "big.zip": b"PK",
        "page.zip": b"<html>",
        "cut.zip.tmp": b"PK",
    }
    downloads = [
        {"path": f"files/KSD/1/{name}", "content": content}
        for name, content in contents.items()
    ]
    landed_files = create_table_df(
        spark,
        LANDED_FILES,
        [downloads[0], downloads[1] | {"length": 2**30}, *downloads[2:]],
    )

    for _ in range(2):
        assert register_manual_files(archive, landed_files).isEmpty()
        settle_manual_downloads(archive, landed_files)
        assert [row.status for row in sorted(archive[FILES].collect())] == [
            SUCCEEDED
        ] * 2 + [FAILED_LOGIN] * 2
    assert archive.result("unsound_copies").read().select(
        "file_id", "verdict"
    ).collect() == [(2, "html")]
    assert archive.quarantine("unfinished_downloads").read().collect() == [
        (1, "cut.zip.tmp", "unfinished")
    ]


def test_download_queue_excludes_files_with_terminal_outcomes(spark):
    # File name -> (status, referrer, downloads of its URL in chronological order).
    cases = {
        "new": (FAILED_SERVER, None, []),
        "study": (FAILED_LOGIN, "mine", [{"referrer_url": "another study"}]),
        "broke": (FAILED_SERVER, None, [{"http_status": 401}, {"http_status": 503}]),
        "fetched": (FAILED_SERVER, None, [{"http_status": 503}, {}]),
        "moved": (FAILED_SERVER, None, [{"file_id": 4, "file_url": "elsewhere"}]),
        "huge": (FAILED_SERVER, None, [{"content_length": str(2**30)}]),
        "refused": (FAILED_LOGIN, None, []),
        "done": (SUCCEEDED, None, []),
    }
    rows = {
        PROJECTS: [{}],
        FILES: [],
        FILE_ADDRESSES: [],
        FETCH_LOG: [],
        LANDED_FILES: [],
    }
    for file_id, (name, (status, referrer, downloads)) in enumerate(cases.items()):
        rows[FILES].append({"id": file_id, "file_name": name, "status": status})
        rows[FILE_ADDRESSES].append(
            {"file_id": file_id, "file_url": name, "referrer_url": referrer}
        )
        for download_id, download in enumerate(downloads, 10 * file_id):
            rows[FETCH_LOG].append(
                {"download_id": download_id, "file_url": name, "http_status": 200}
                | download
            )
    inputs = {table: create_table_df(spark, table, rows[table]) for table in rows}
    queue = build_download_queue(
        inputs, inputs[FETCH_LOG], inputs[LANDED_FILES]
    ).select("file_id", "file_name")
    assert sorted(queue.collect()) == [(0, "new"), (1, "study"), (2, "broke")]


def test_load_catalog_quarantines_invalid_rows_and_rejects_schema_mismatch(
    spark, archive
):
    rows = {
        PROJECTS: [{"id": 1}, {"id": 2, "repository_url": None}],
        FILES: [
            {"id": 1, "file_name": ""},
            {"id": 2, "project_id": 2},
            {"id": 3, "file_name": None},
        ],
    }
    incoming = {
        table: create_table_df(spark, table, rows.get(table, []))
        for table in CATALOG_TABLES
    }
    with pytest.raises(SchemaMismatchError, match="catalog_keywords"):
        load_catalog(archive, incoming | {KEYWORDS: incoming[KEYWORDS].drop("keyword")})
    assert archive[PROJECTS].isEmpty()

    load_catalog(archive, incoming)
    summary = {
        name: tuple(counts)
        for name, *counts in load_catalog(archive.create_tables(), incoming).collect()
    }
    assert (summary[FILES.name], summary[KEYWORDS.name]) == ((3, 1, 2, 2), (0, 0, 0, 1))
    rejected = archive.quarantine(FILES.name).read().select("id", "reason")
    assert sorted(rejected.collect()) == [(2, "orphan"), (3, "missing file_name")]


def test_appended_rows_get_defaults_and_gapless_ids(spark, archive):
    archive.create_tables().stored(PROJECTS).append(
        create_table_df(spark, PROJECTS, [{"id": 4}])
    )
    for rows in ([(4, "c"), (9, "b"), (4, "a"), (4, None)], [(4, "a")]):
        append_rows(
            archive,
            FILES,
            frame(spark, "project_id bigint, file_name string", rows),
            ["file_name"],
        )
    expected = [
        (file_id, 4, name, None, FAILED_SERVER) for file_id, name in enumerate("aca", 1)
    ]
    assert sorted(archive[FILES].collect()) == expected
    assert {row.reason for row in archive.quarantine(FILES.name).read().collect()} == {
        "orphan",
        "missing file_name",
    }


def test_archive_registers_existing_parquet_tables_in_its_folder(spark, tmp_path):
    write_tables(tmp_path, {PROJECTS: [{"id": 7}]})
    archive = Archive(spark, str(tmp_path)).create_tables()
    assert (archive.highest_id(PROJECTS), archive.highest_id(FILES)) == (7, 0)


def test_load_catalog_rejects_already_populated_archive(catalog, tables):
    with pytest.raises(ValueError, match="already has rows"):
        load_catalog(catalog, tables)


def test_ingest_landing_folder_deduplicates_rows_and_is_idempotent(archive, tmp_path):
    def make_line(page, **fields):
        request = {
            "feed_id": 1,
            "page": page,
            "attempt": 1,
            "fetched_at": "2025-03-03T00:00:00.000001",
        }
        return json.dumps(request | fields)

    def ingest():
        summary = ingest_landing_folder(archive, str(folder.parent)).filter(
            "table_name = 'listing_pages'"
        )
        return summary.select(
            "rows_loaded", "repeats_dropped", "lines_quarantined", "null_bodies"
        ).first()

    folder = tmp_path / "landing" / "listing_pages"
    folder.mkdir(parents=True)
    # The malformed lines are synthetic test data.
    (folder / "a.json").write_text(
        "\n".join(
            [
                make_line(0, body="ä\n"),
                make_line(0, body="ä\n"),
                make_line(1)[:-1],
                make_line("x"),
                "{}",
            ]
        )
    )
    assert ingest() == ingest() == (1, 1, 3, 0)
    (folder / "b.json").write_text(
        "\n".join([make_line(0, body="ä\n"), make_line(1), make_line(2, body="")])
    )
    assert ingest() == (3, 2, 3, 1)

    (first_page,) = collect_rows(archive[LISTING_PAGES].filter("page = 0"))
    assert (first_page["body"], first_page["fetched_at"]) == (
        "ä\n",
        BASE_TIMESTAMP.replace(microsecond=1),
    )
    quarantined = archive.quarantine("listing_pages_lines").read().collect()
    assert sorted(row.reason for row in quarantined) == [
        "missing feed_id",
        "unreadable",
        "unreadable",
    ]
    assert all(row.file_name.endswith("/a.json") for row in quarantined)
