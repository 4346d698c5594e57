"""Tests for stored tables, CSV exports and scratch space."""

import csv
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.concurrency import together
from gleanery.plans.export import export_table
from gleanery.storage.exports import CsvExport
from gleanery.storage.folders import Folder
from gleanery.storage.scratch import (
    RollingStage,
    scratch_scope,
    get_checkpoint_folder,
    stage,
)
from gleanery.storage.tables import (
    SchemaMismatchError,
    StoredTable,
    replace_tables_atomically,
)
from tests.support import get_file_mtimes, frame


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(Folder(spark, tmp_path / "table"))


@pytest.fixture
def export(spark, tmp_path):
    return CsvExport(Folder(spark, tmp_path / "export"))


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_folder_lists_entries_with_special_characters(spark, tmp_path, prefix):
    folder = Folder(spark, f"{prefix}{tmp_path}/a, b/")
    assert folder.names() == []
    for name in ("z,1", "_y"):
        folder.publish_text(name, "ä")
    assert folder.names() == ["_y", "z,1"] and folder.read_text("_y") == "ä"


def test_appends_accumulate_and_replace_supersedes_them(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(2, 4))
    snapshot = table.read()
    table.replace(snapshot.filter("id > 1"))
    table.append(spark.range(9, 10))
    assert (collect_sorted_ids(snapshot), collect_sorted_ids(table.read())) == (
        [0, 1, 2, 3],
        [2, 3, 9],
    )
    assert len(table.superseded_paths()) == 2


def test_labelled_write_is_idempotent(spark, table):
    for _ in range(2):
        table.append(spark.range(2), "run-1")
    assert collect_sorted_ids(table.read()) == [0, 1]
    with pytest.raises(ValueError):
        table.append(spark.range(2), "../elsewhere")


def test_interrupted_write_preserves_previous_version(spark, table, stop_at_write):
    table.replace(spark.range(2))
    with stop_at_write(table):
        table.replace(spark.range(5, 7), "second")
    assert collect_sorted_ids(table.read()) == [0, 1] and not table.has_finished(
        "second"
    )
    table.replace(spark.range(5, 7), "second")
    assert collect_sorted_ids(table.read()) == [5, 6]


def test_multi_table_replace_is_atomic(spark, table, tmp_path, stop_at_write):
    tables = [table, StoredTable(Folder(spark, tmp_path / "other"))]
    replace_tables_atomically(dict.fromkeys(tables, spark.range(1)))
    with stop_at_write(tables[1]):
        replace_tables_atomically(dict.fromkeys(tables, spark.range(2)))
    assert [collect_sorted_ids(table.read()) for table in tables] == [[0], [0]]
    replace_tables_atomically(dict.fromkeys(tables, spark.range(3)))
    assert [collect_sorted_ids(table.read()) for table in tables] == [[0, 1, 2]] * 2


def test_append_rejects_schema_mismatch(spark, table):
    table.append(spark.range(1))
    with pytest.raises(SchemaMismatchError):
        table.append(spark.range(1).selectExpr("int(id) AS id"))


def test_working_copy_does_not_modify_base_files(spark, table, tmp_path):
    base_path = str(tmp_path / "base")
    spark.range(3).write.parquet(base_path)
    original_mtimes = get_file_mtimes(base_path)
    table.create(spark.range(0).schema, [base_path])
    table.append(spark.range(3, 4))
    table.replace(table.read().filter("id > 1"))
    assert (
        collect_sorted_ids(table.read()) == [2, 3]
        and get_file_mtimes(base_path) == original_mtimes
    )


def test_append_new_skips_existing_keys_including_nulls(spark, table):
    table.append_new(frame(spark, "id bigint, name string", [(1, None)]), ["name"])
    table.append_new(
        frame(spark, "id bigint, name string", [(2, None), (3, "")]), ["name"]
    )
    assert collect_sorted_ids(table.read()) == [1, 3]


def test_csv_round_trip_preserves_special_characters(spark, export):
    texts = [
        None,
        "",
        " a ",
        "a\rb",
        "a\r\nb\n",
        '"',
        '""',
        "a\\",
        '\\"x',
        "a,b",
        "#",
        "😀",
        "\0",
        "x" * 100_000,
    ]
    assert export_table(
        frame(spark, "id int, text string", list(enumerate(texts))[::-1]), export
    ) == len(texts)
    expected = [(row_id, text or "") for row_id, text in enumerate(texts)]
    assert (
        sorted(export.read(StructType.fromDDL("id int, text string")).collect())
        == expected
    )

    (part_file,) = Path(export.folder.path).glob("part-*")
    assert part_file.read_bytes().startswith(b'id,text\n0,\n1,\n2, a \n3,"a\rb"\n')
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert [
            (int(row["id"]), row["text"]) for row in csv.DictReader(csv_file)
        ] == expected


def test_csv_round_trip_preserves_random_special_character_sequences(spark, export):
    rng = Random(10)

    def generate_text() -> str:
        return "".join(
            rng.choices(',"\\\r\n \t\0#a😀', k=rng.choice([0, 1, 2, 3, 8, 200]))
        )

    rows = [(row_id, generate_text(), generate_text()) for row_id in range(50_000)]
    df = frame(spark, "id int, one string, other string", rows)
    export_table(df, export)
    assert sorted(export.read(df.schema).collect()) == rows


def test_csv_part_files_are_sorted_by_id(spread_out, export):
    export_table(spread_out.range(1000).selectExpr("id * 7 % 1000 AS id"), export)
    parts = [
        part.read_text().split()
        for part in sorted(Path(export.folder.path).glob("part-*"))
    ]
    assert len(parts) > 1 and {lines[0] for lines in parts} == {"id"}
    assert [int(line) for lines in parts for line in lines[1:]] == list(range(1000))


def test_export_replaces_previous_version_unless_input_is_empty(spark, export):
    assert [export_table(spark.range(size), export) for size in (5, 2, 0)] == [5, 2, 0]
    assert collect_sorted_ids(
        spark.read.csv(
            export.folder.path, "id int", header=True, recursiveFileLookup=True
        )
    ) == [0, 1]
    parts = sorted(Path(export.folder.path).rglob("*.csv"))
    assert [
        row["id"]
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines())
    ] == ["0", "1"]
    assert (
        len(
            list(
                Path(export.folder.path).parent.glob(
                    ".export.versions/until-*/_SUCCESS"
                )
            )
        )
        == 1
    )


def test_failed_export_preserves_previous_version(spark, export):
    export.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped for the test"):
        export.replace(
            spark.range(1).select(
                F.raise_error("stopped for the test").cast("bigint").alias("id")
            )
        )
    assert collect_sorted_ids(export.read(spark.range(0).schema)) == [0, 1]


@pytest.mark.parametrize("foreign", ["export/notes.csv", "export"])
def test_export_rejects_path_with_unrelated_files(spark, export, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("mine")
    original_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        export_table(spark.range(2), export)
    assert get_file_mtimes(tmp_path) == original_mtimes


def exists(staged) -> bool:
    return Path(staged.inputFiles()[0].removeprefix("file://")).exists()


def test_rolling_stage_keeps_only_latest_checkpoint(spark):
    restage = RollingStage()
    first = restage(spark.range(2))
    second = restage(first.selectExpr("id + 1 AS id"))
    assert collect_sorted_ids(second) == [1, 2] and not exists(first)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = stage(spark.range(1))
    with scratch_scope():
        scoped_dfs = [
            stage(spark.range(1)),
            *together(spark, lambda: stage(spark.range(1))),
        ]
        assert all(map(exists, scoped_dfs))
    assert exists(outer_df) and not any(map(exists, scoped_dfs))
    assert spark.conf.get("spark.checkpoint.dir") in outer_df.inputFiles()[0]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
