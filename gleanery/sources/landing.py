"""Parse the harvester's raw responses from the landing zone, which has one folder of JSON Lines files per table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import case_when
from gleanery.schemas import Table

_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_unreadable",
    "allowSingleQuotes": "false",
    "timeZone": "UTC",
}


def parse_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse text lines (``value``, ``file_name``) with the table's schema. Response bodies are left unparsed.

    A line that is truncated, has a type mismatch or lacks a required value gets a rejection ``reason`` and
    keeps its raw text in ``line``. Both are null for a valid line.
    """
    parsed_df = lines_df.filter(F.trim("value") != "").withColumn(
        "row", F.from_json("value", f"{table.ddl}, _unreadable string", _JSON_OPTIONS)
    )
    rejection_rules = [
        (F.col("row").isNull() | F.col("row._unreadable").isNotNull(), "unreadable")
    ]
    rejection_rules += [
        (F.col(f"row.{name}").isNull(), f"missing {name}") for name in table.required
    ]
    reason = case_when(rejection_rules)
    return parsed_df.select(
        *(f"row.{name}" for name in table.columns),
        "file_name",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("value")).alias("line"),
    )
