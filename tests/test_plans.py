"""Check the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from gleanery.operators import numbering
from gleanery.operators.joins import skew_join
from gleanery.operators.numbering import running_sums_within_partitions
from gleanery.queries import QUERIES
from gleanery.storage.scratch import stage
from tests.support import final_plan


@pytest.fixture
def plan_of(spread_out, tables_dir):
    spread_out.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def get_validated_plan(query_name: str) -> str:
        plan = final_plan(QUERIES[query_name](spread_out, tables_dir("sf0.01")))
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan
        )
        assert (
            "BroadcastExchange" not in plan
        ), "only Spark's size check may choose a broadcast"
        return plan

    return get_validated_plan


def test_skew_join_splits_hot_key_when_joined_to_its_own_aggregate(spread_out):
    for option in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        spread_out.conf.set(f"spark.sql.adaptive.{option}", "20k")
    spread_out.conf.set("spark.sql.shuffle.partitions", "64")
    ids_df = spread_out.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("size"))
    assert "skew=true" not in final_plan(skewed_df.join(counts_df, "key"))
    assert "skew=true" in final_plan(skew_join(skewed_df, counts_df, ["key"]))


@pytest.mark.parametrize(
    "name, parsed_tables",
    [("source_union", 3), ("file_list_resolve", 2), ("search_term_yield", 1)],
)
def test_bodies_are_read_and_parsed_once(plan_of, name, parsed_tables):
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*body#", plan_of(name)))
        == parsed_tables
    )


def test_child_rows_prune_project_text_columns_before_shuffles(
    spread_out, tables_dir, monkeypatch
):
    spread_out.conf.set("spark.sql.debug.maxToStringFields", "1000")
    staged_dfs = []
    monkeypatch.setattr(
        numbering, "stage", lambda df: staged_dfs.append(df) or stage(df.limit(0))
    )
    QUERIES["new_child_rows"](spread_out, tables_dir("awkward"))
    (plan,) = map(final_plan, staged_dfs)
    assert len(re.findall(r"FileScan parquet \[[^\]]*body#", plan)) == 3
    assert not re.findall(
        "title|description|publication_date|subject_area|license_url", plan
    )


def test_harvest_all_job_reports_statistics_without_rescanning_catalog(
    spark, tables_dir
):
    plan = final_plan(QUERIES["harvest_all_job"](spark, tables_dir("awkward")))
    assert re.findall(r"FileScan parquet \[(\w*)", plan) == ["metric"]


def test_pending_files_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("pending_files")
    assert re.search(r"PushedFilters: \[[^\n]*Not\(In\(status", plan)
    assert "description" not in plan


def test_post_attempt_verdicts_pushes_down_method_filter_and_shuffles_once(plan_of):
    plan = plan_of("post_attempt_verdicts")
    assert "EqualTo(method,POST)" in plan and plan.count("Exchange ") == 1


def test_download_outcomes_shuffle_once(plan_of):
    assert plan_of("download_outcomes").count("Exchange ") == 1


def test_search_cutoff_shuffles_once_to_deduplicate_and_once_by_search_id(plan_of):
    exchanges = re.findall(
        r"Exchange hashpartitioning\(search_id#\w+, (\w+)", plan_of("first_seen_dedup")
    )
    assert len(exchanges) == 2 and exchanges[-1] == "page"


def test_running_sums_shuffle_once(spread_out):
    increments = {"number": F.lit(1), "total": F.col("id") % 3}
    assert (
        final_plan(
            running_sums_within_partitions(spread_out.range(100), ["id"], increments)
        ).count("Exchange ")
        == 1
    )


def test_top_keywords_applies_partial_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan_of("top_keywords"))


@pytest.mark.parametrize(
    "name", ["project_history", "status_transitions", "constraint_check"]
)
def test_ordered_and_row_level_queries_avoid_single_partition(plan_of, name):
    assert "SinglePartition" not in plan_of(name)
