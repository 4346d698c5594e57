"""Check that streams converge to the batch result despite out-of-order rows, duplicates and restarts."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from gleanery.schemas import FETCH_LOG, FILES, PROJECTS, STATUS_UPDATES
from gleanery.sources.tables import TableFolder
from gleanery.streaming.attempts import SessionStream
from tests.support import BASE_TIMESTAMP, create_arrow_table, collect_rows


def write_input_file(folder, table, name, rows):
    (folder / f"{table.name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        folder / f"{table.name}.parquet" / f"{name}.parquet",
    )


def attempt(download_id, minutes):
    return {
        "download_id": download_id,
        "started_at": BASE_TIMESTAMP + timedelta(minutes=minutes),
        "http_status": 200,
    }


def test_late_arriving_attempt_merges_two_sessions(spark, archive, tmp_path):
    source_tables = TableFolder(spark, str(tmp_path))
    write_input_file(tmp_path, FETCH_LOG, "early", [attempt(1, 0), attempt(2, 20)])
    assert SessionStream(archive).catch_up(source_tables).count() == 2
    write_input_file(tmp_path, FETCH_LOG, "late", [attempt(3, 10), attempt(1, 0)])
    (session,) = collect_rows(SessionStream(archive).catch_up(source_tables))
    assert (session["session_end"] - session["session_start"], session["attempts"]) == (
        timedelta(minutes=20),
        3,
    )
