"""Load the input tables and vocabulary used by the queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gleanery.llm.bpe import Vocabulary
from gleanery.storage.folders import Folder

RANK_FILE = "byte_bpe_50k.tiktoken"

_MIN_BYTES_PER_TASK = 2**20
_ROW_GROUP_BYTES = 2**27


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``.

    A single small file is repartitioned for parallelism: Spark can't split a row group, and text processing is slow.
    """
    table = Folder(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(table.path)
    if table.is_file() and 2 * _MIN_BYTES_PER_TASK <= table.size() <= _ROW_GROUP_BYTES:
        return df.repartition(
            min(
                table.size() // _MIN_BYTES_PER_TASK,
                spark.sparkContext.defaultParallelism,
            )
        )
    return df


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )
