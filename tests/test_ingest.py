"""Tests for landing folder ingestion: how incremental loads handle duplicates, invalid lines and empty files."""

import json

import pytest

from gleanery.plans.ingest import ingest_landing_folder

# A synthetic JSON line truncated mid-record.
TRUNCATED_JSON = '{"feed_id": 1, "pa'


def line(page, day=3, **overrides):
    request = {
        "feed_id": 1,
        "page": page,
        "attempt": 1,
        "fetched_at": f"2025-03-{day:02}T00:00:00.000001",
    }
    return json.dumps(request | overrides)


@pytest.fixture
def load(archive, tmp_path):
    """Provide a function that ingests listing page files and returns cumulative loaded/duplicate/quarantined counts."""
    table_dir = tmp_path / "landing" / "listing_pages"
    table_dir.mkdir(parents=True)

    def load_files(**files):
        for name, lines in files.items():
            (table_dir / f"{name}.json").write_text("\n".join(lines))
        summary_df = ingest_landing_folder(archive, str(table_dir.parent)).filter(
            "table_name = 'listing_pages'"
        )
        return summary_df.select(
            "rows_loaded", "repeats_dropped", "lines_quarantined"
        ).first()

    return load_files


def test_incremental_loads_drop_duplicates_of_any_age_and_handle_null_keys_and_empty_files(
    archive, load
):
    assert load(first=[line(0, day=1), line(1, day=5), line(1, day=5), line(None)]) == (
        2,
        1,
        1,
    )
    assert load(timeless=[TRUNCATED_JSON, line(2, fetched_at=None)]) == (2, 1, 3)
    assert load(blank=[" ", ""]) == (2, 1, 3)
    assert load(
        old=[line(0, day=1)],
        recent=[line(1, day=5), line(2, day=9)],
        broken=[TRUNCATED_JSON],
    ) == (3, 3, 4)

    ingested_files = archive.result("listing_pages_files").read().collect()
    assert {path.rpartition("/")[2]: counts for path, *counts in ingested_files} == {
        "first.json": [3, 1],
        "timeless.json": [0, 2],
        "old.json": [1, 0],
        "recent.json": [2, 0],
        "broken.json": [0, 1],
    }
