"""End-to-end CLI tests covering the lifecycle of an archive."""

from pathlib import Path

import pytest

from gleanery.cli import main
from gleanery.schemas import FILES, PROJECTS
from gleanery.vocabulary import FAILED_LOGIN, SUCCEEDED
from tests.support import get_file_mtimes, create_table_df


@pytest.fixture
def run(archive, tables_dir, capsys):
    def run_command(command: str) -> str:
        placeholders = {
            "ARCHIVE": f"--archive={archive.folder.path}",
            "DATA": f"--data={tables_dir('sf0.001')}",
        }
        main([placeholders.get(arg, arg) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_harvest_single_source_with_custom_settings_and_no_download(
    archive, run, tmp_path
):
    (tmp_path / "settings.json").write_text('{"feed": {"repository": {"id": 40}}}')
    output = run(
        f"--settings {tmp_path}/settings.json harvest ARCHIVE DATA --source feed --no-download"
    )
    assert "--run-id" in output and "total_projects" in output
    assert archive[PROJECTS].select("repository_id").distinct().collect() == [(40,)]
    assert archive[FILES].select("status").distinct().collect() == [(FAILED_LOGIN,)]

    mtimes_before = get_file_mtimes(archive.folder.path)
    assert "https://www.ksd.example" in run("stats ARCHIVE")
    assert get_file_mtimes(archive.folder.path) == mtimes_before

    export_path = (
        run(f"export ARCHIVE --table files --to {tmp_path}/csv")
        .splitlines()[0]
        .split(" rows in ")[1]
    )
    (part_file,) = Path(export_path).glob("part-*")
    assert part_file.parent == tmp_path / "csv" and part_file.read_text().startswith(
        "id,project_id,file_name"
    )


def test_maintenance_commands_run_on_loaded_catalog(spark, archive, run, tmp_path):
    assert "rows_loaded" in run("load ARCHIVE DATA")
    assert "changed" in run("apply-statuses ARCHIVE DATA")
    assert "decided_by" in run("resume ARCHIVE DATA")
    assert "inserted" in run("merge ARCHIVE DATA --source search")
    assert "after" in run("compact ARCHIVE")
    assert "catalog_licenses:" in run("export ARCHIVE")
    assert "updated_files" in run("stream status_counts ARCHIVE DATA")
    assert (
        archive.result("status_counts").read().groupBy().sum("files").first()[0]
        == archive[FILES].count()
    )

    run(f"query pending_files --data={archive.folder.path} --to {tmp_path}/pending")
    assert (
        0
        < spark.read.parquet(f"{tmp_path}/pending").count()
        <= archive.result("pending_files").read().count()
    )
    assert "catalog_persons" in run("merge ARCHIVE DATA --source search --children")
    assert "verdict" in run("settle-manual ARCHIVE DATA")


def test_queue_uses_archive_ids_for_existing_and_new_files(
    spark, archive, run, tmp_path
):
    run("load ARCHIVE DATA")
    max_existing_id = archive.highest_id(FILES)
    run("harvest ARCHIVE DATA --no-download")
    run("train ARCHIVE DATA")
    run(f"queue ARCHIVE DATA --scored --to {tmp_path}/queue")
    queue = spark.read.parquet(f"{tmp_path}/queue").collect()
    assert {row[1:4] for row in queue} < {row[:3] for row in archive[FILES].collect()}
    assert {row.file_id > max_existing_id for row in queue} == {False, True}
    assert all(0 < row.score < 1 for row in queue) and "score" in run("score ARCHIVE")


def test_registering_manual_download_is_idempotent(spark, archive, run, tmp_path):
    project = {"id": 3, "repository_id": 11, "download_project_folder": "KSD1"}
    archive.stored(PROJECTS).append(create_table_df(spark, PROJECTS, [project]))
    (tmp_path / "files/KSD/KSD1").mkdir(parents=True)
    (tmp_path / "files/KSD/KSD1/notes.txt").write_text("notes")
    assert "ok" in run(f"check-files ARCHIVE --folder {tmp_path}/files")
    for _ in range(2):
        run(f"register-files ARCHIVE --data={archive.folder.path}")
    assert archive[FILES].collect() == [(1, 3, "notes.txt", "txt", SUCCEEDED)]


def test_export_of_new_archive_reports_empty_tables_and_statistics(run):
    output = run("export ARCHIVE")
    assert "catalog_projects: empty" in output and "total_projects" in output


def test_export_to_directory_requires_table_option(run):
    with pytest.raises(SystemExit):
        run("export ARCHIVE --to somewhere")
