"""Tests for the corpus pipeline on synthetic documents with known defects. The credential is fake."""

from random import Random

import pytest

import corpus_pipeline
from gleanery.llm import bpe
from gleanery.llm.inputs import read_vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    apply_random_edits,
    generate_text,
    with_extra_columns,
)
from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = generate_text(Random(15), 15)


def write_inputs(spark, data_dir, rows) -> str:
    document_rows = [
        (*row, "web", None if row[1] is None else len(row[1])) for row in rows
    ]
    input_df = with_extra_columns(
        frame(spark, DOCUMENTS_SCHEMA, document_rows),
        "rejected",
        "kept",
        "spans",
        "secrets",
        "n_tokens",
    )
    input_df.write.parquet(str(data_dir / "documents.parquet"))
    frame(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(16)
    clean_rows = [
        (doc_id, generate_text(rng, 120, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 20)
    ]
    clean_rows += [
        (60, generate_text(rng, 100_000), "ka"),
        (61, generate_text(rng, 100), None),
    ]
    text_before_secret = generate_text(rng, 100)
    dirty_rows = [
        (100, None, "ka"),
        (101, "".join(rng.choices("абвгдежзиклмн ", k=500)), None),
        (102, clean_rows[0][1], "ka"),
        (103, apply_random_edits(rng, clean_rows[1][1], 1), "ul"),
        clean_rows[2],
        (104, f"{generate_text(rng, 100)} {QUESTION.upper()}", "ka"),
        (105, f"{text_before_secret} password: made-up-value end", "ka"),
    ]
    result_df = bpe.decode(
        corpus_pipeline.run(
            spark, write_inputs(spark, tmp_path, clean_rows + dirty_rows)
        ),
        read_vocabulary(),
    )
    rows = result_df.orderBy("doc_id").collect()
    expected = [
        *(row[:2] for row in clean_rows),
        (105, f"{text_before_secret} [REDACTED] end"),
    ]
    assert [(row.doc_id, row.decoded.decode()) for row in rows] == expected
    assert [row.n_chars for row in rows] == [len(text) for _, text in expected]
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) and row.kept == "extra"
        for row in rows
    )


@pytest.mark.parametrize(
    "name, apply",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, apply):
    rows = [
        (i or None, text, [None, "ka"][i % 2]) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = write_inputs(spark, tmp_path, [*rows, rows[-1]])
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = apply(spark, input_df, data_dir)
    output_ids = sorted(row.doc_id or 0 for row in result_df.collect())
    if name == "language_id":
        assert not {0, 1, 2, 10} & set(output_ids)
    elif name == "near_duplicates":
        assert output_ids == [0, 1, 2, 3, 4, *range(6, 12)]
    else:
        assert output_ids == [*range(12), 11]
    assert name == "byte_level_bpe" or result_df.dtypes == input_df.dtypes
    assert apply(spark, input_df.limit(0), data_dir).collect() == []
