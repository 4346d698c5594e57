"""Helpers for building small test tables and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.schemas import Table

BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULT_VALUES = {
    "bigint": 1,
    "int": 1,
    "string": "x",
    "boolean": False,
    "binary": b"",
    "timestamp": BASE_TIMESTAMP,
}


def create_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the table's schema. Omitted columns are null, or get a default value if required."""
    defaults = {name: _DEFAULT_VALUES[table.columns[name]] for name in table.required}
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist([defaults | row for row in rows], schema)


def create_table_df(spark, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def frame(spark, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, tables: dict[Table, list[dict]]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            create_arrow_table(table, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_rows(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""

    def sort_key(row: dict) -> list:
        non_float_items = (
            (name, value)
            for name, value in sorted(row.items())
            if not isinstance(value, float)
        )
        return [(name, value is None, value) for name, value in non_float_items]

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        rows_match = left.keys() == right.keys() and all(
            values_match(left[name], right[name]) for name in left
        )
        assert (
            rows_match
        ), f"of {len(actual)} and {len(expected)} rows:\n   found {left}\nexpected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def get_file_mtimes(path: str) -> dict[Path, int]:
    """Return the modification time of every file under ``path``, for checking that a job wrote nothing."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a row is read."""

    def count_read() -> bool:
        read_counter.add(1)
        return True

    return df.where(F.udf(count_read, "boolean").asNondeterministic()())


def final_plan(result: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )
