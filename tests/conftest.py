"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from gleanery.catalog.archive import Archive
from gleanery.schemas import ALL_TABLES
from gleanery.session import build_session
from gleanery.storage.tables import StoredTable
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward,empty",
        help="where to compare every query: folders of TEST_DATA_DIR, 'empty', 'awkward' or 'awkward-SEED'",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC to expose time zone dependencies."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark):
    """Create a session without AQE partition coalescing or automatic broadcast joins, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def tables_dir(tmp_path_factory):
    """Return a function that resolves a dataset name to its directory, writing generated datasets on first use."""
    generated_dirs = {}

    def get_data_dir(name: str) -> str:
        kind, _, seed = name.partition("-")
        if kind not in ("awkward", "empty"):
            if "TEST_DATA_DIR" not in os.environ:
                pytest.fail(
                    "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                    pytrace=False,
                )
            return str(Path(os.environ["TEST_DATA_DIR"]) / name)
        if name not in generated_dirs:
            tables = (
                generate_edge_case_tables(int(seed or 0))
                if kind == "awkward"
                else dict.fromkeys(ALL_TABLES, [])
            )
            generated_dirs[name] = write_tables(tmp_path_factory.mktemp(kind), tables)
        return generated_dirs[name]

    return get_data_dir


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


@pytest.fixture
def stop_at_write(monkeypatch):
    """Return a context manager that simulates a job failing partway through a write to the given table."""

    @contextmanager
    def inject_write_failure(table: StoredTable):
        original_save = DataFrameWriter.save

        def save_without_commit(writer, path, *args, **kwargs):
            original_save(writer, path, *args, **kwargs)
            if Path(path).parent == Path(table.folder.path):
                (Path(path) / "_SUCCESS").unlink()
                raise OSError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(DataFrameWriter, "save", save_without_commit)
            yield

    return inject_write_failure
