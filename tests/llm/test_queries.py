"""Tests for each query on the sample tables against reference SQL, brute-force results or held-out labels."""

import base64
import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from gleanery.llm import queries, queries_sql
from gleanery.llm.inputs import RANK_FILE
from tests.llm import brute_force
from tests.support import assert_same_rows, final_plan, collect_rows, run_duckdb_query


@pytest.fixture(scope="module")
def data_dir(tables_dir):
    return tables_dir("sf0.01")


@pytest.fixture
def paired(spark, data_dir):
    """Return a function that runs a query and pairs each input row with its result row by key."""

    def pair_with_results(
        query, table: str = "documents", key: str = "doc_id"
    ) -> list[tuple[dict, dict]]:
        input_table = pq.read_table(f"{data_dir}/{table}.parquet").sort_by(key)
        result_table = query(spark, data_dir).toArrow().sort_by(key)
        assert result_table[key].to_pylist() == input_table[key].to_pylist()
        return list(zip(input_table.to_pylist(), result_table.to_pylist()))

    return pair_with_results


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def assign_fold(document: dict, n_folds: int) -> int:
    return zlib.crc32(str(document["doc_id"]).encode()) % n_folds


@pytest.mark.parametrize("name", ["near_duplicate_groups", "benchmark_overlap"])
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_duckdb_query(data_dir, getattr(queries_sql, name.upper()))
    assert_same_rows(collect_rows(getattr(queries, name)(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "query",
    [queries.token_round_trip, queries.benchmark_overlap, queries.language_predictions],
)
def test_scan_plan_has_no_shuffle_and_one_python_udf_pass(spark, tables_dir, query):
    plan = final_plan(query(spark, tables_dir("sf0.001")))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_secret_spans(paired):
    for document, row in paired(queries.secret_spans):
        spans = brute_force.find_baseline_secrets(document["text"])
        serialised_spans, kind_counts = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        ), Counter(s[0] for s in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialised_spans,
            sha256(serialised_spans.encode()),
        )
        assert all(
            row[f"n_{kind}"] == kind_counts[kind]
            for kind in ("assign", "access", "hex")
        )


def test_token_round_trip(paired):
    reference_encoding = brute_force.load_tiktoken_encoding(
        Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )
    for document, row in paired(queries.token_round_trip):
        token_ids = np.array(
            reference_encoding.encode_ordinary(document["text"]), "<u4"
        )
        assert list(row.values())[1:] == [
            len(token_ids),
            sha256(token_ids.tobytes()),
            sha256(document["text"].encode()),
        ]


def test_language_model_scores(paired):
    documents, rows = zip(*paired(queries.language_model_scores))
    train_texts = [
        document["text"] for document in documents if assign_fold(document, 10)
    ]
    for row, expected in zip(
        rows,
        brute_force.compute_unigram_scores(
            train_texts, [document["text"] for document in documents]
        ),
    ):
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )
        assert row["held_out"] == (assign_fold(row, 10) == 0)
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in rows if not row["held_out"])
    }
    assert (
        mean(row["score"] > row["base_score"] for row in rows if row["held_out"])
        >= 0.95
    )


def test_archive_round_trip(paired):
    for page, row in paired(queries.archive_round_trip, "pages", "page_id"):
        payload = page["html"].encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert list(row.values())[1:] == [len(payload), digest, "response", None, None]


def test_language_predictions(paired):
    pairs = paired(queries.language_predictions)
    assert all(
        row["held_out"] == (assign_fold(row, 5) == 0) and 0 <= row["score"] <= 1
        for _, row in pairs
    )
    assert (
        mean(
            row["lang_pred"] == document["lang"]
            for document, row in pairs
            if row["held_out"]
        )
        >= 0.98
    )
    assert mean(row["rejected"] for _, row in pairs) <= 0.02


def test_embedding_neighbours(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    }
    expected = brute_force.find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    actual = queries.embedding_neighbours(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (query, rank) for query in sorted(expected) for rank in range(1, 6)
    ]
    assert (
        mean(
            (row.vec_id, pytest.approx(row.score, rel=1e-12)) in expected[row.query_id]
            for row in actual
        )
        >= 0.9
    )


def test_quality_scores(paired, data_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = [row for _, row in paired(queries.quality_scores)]
    assert all(
        (row["held_out"], row["predicted"])
        == (assign_fold(row, 4) == 2, row["score"] >= 0.7)
        for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        mean(row["predicted"] == labels[row["doc_id"]] for row in held_out_rows) >= 0.95
    )


def test_shard_assignments(paired):
    group_sizes = Counter()
    loads = [0] * 24
    pairs = paired(queries.shard_assignments)
    for document, row in pairs:
        data = document["text"].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(data) + 8,
            zlib.crc32(data),
            "bytes",
        )
        group_sizes[data] += row["size"]
        loads[row["shard"]] += row["size"]
    assert loads == brute_force.compute_shard_loads(list(group_sizes.values()), 24)
    assert len({(document["text"], row["shard"]) for document, row in pairs}) == len(
        group_sizes
    )
