"""Check that approximate reports stay within their documented error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest

from gleanery.queries import downloads, reports
from gleanery.reports.distincts import estimate_distinct_counts, value_sketches
from gleanery.schemas import FETCH_LOG, KEYWORDS, PERSONS, PROJECTS
from gleanery.sources.tables import read_tables
from tests.support import read_table_rows


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def data_dir(request, tables_dir):
    return tables_dir(request.param)


def assert_distinct_counts_close(estimates_df, data_dir):
    repository_ids = {
        project["id"]: project["repository_id"]
        for project in read_table_rows(data_dir, PROJECTS)
    }
    values_by_group = defaultdict(list)
    for table, measure in ((PROJECTS, "doi"), (KEYWORDS, "keyword"), (PERSONS, "name")):
        for row in read_table_rows(data_dir, table):
            value = (row[measure] or "").strip().lower()
            project_id = row.get("project_id", row["id"])
            if value and project_id in repository_ids:
                for scope in (str(repository_ids[project_id]), "all"):
                    values_by_group[scope, measure].append(value)
    actual = estimates_df.collect()
    assert sorted((row.scope, row.measure) for row in actual) == sorted(values_by_group)
    for scope, measure, occurrences, estimate in actual:
        assert occurrences == len(values_by_group[scope, measure])
        assert estimate == pytest.approx(
            len(set(values_by_group[scope, measure])), rel=0.05, abs=2
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    assert_distinct_counts_close(
        reports.approx_catalog_distincts(spark, data_dir), data_dir
    )


def test_sketches_can_be_appended_incrementally(spark, archive, tables_dir):
    projects_df, keywords_df, persons_df = read_tables(
        spark, tables_dir("sf0.01"), PROJECTS, KEYWORDS, PERSONS
    )
    sketch_table = archive.result("value_sketches")
    for batch_filter in ("id <= 300", "id > 300"):
        sketch_table.append(
            value_sketches(projects_df.filter(batch_filter), keywords_df, persons_df)
        )
    assert_distinct_counts_close(
        estimate_distinct_counts(sketch_table.read()), tables_dir("sf0.01")
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in {
        (row["download_id"], row["attempt"]): row
        for row in read_table_rows(data_dir, FETCH_LOG)
    }.values():
        for measure in ("bytes_read", "elapsed_ms"):
            if (
                not row["net_error"]
                and (row["http_status"] or 400) < 400
                and row[measure] is not None
            ):
                values_by_group[row["source"], measure].append(row[measure])
    actual = downloads.approx_download_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, pct) for key in values_by_group for pct in (50, 90, 99)
    )
    for source, measure, percentile, n, estimate in actual:
        values = values_by_group[source, measure]
        assert n == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.005) * n + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.005) * n - 1
        )


def test_approx_frequent_keywords_are_within_tolerance(spark, data_dir):
    counts = Counter(
        row["keyword"].strip().lower()
        for row in read_table_rows(data_dir, KEYWORDS)
        if row["keyword"].strip()
    )
    actual = reports.approx_frequent_keywords(spark, data_dir).collect()
    assert {row.keyword for row in actual} >= {
        keyword for keyword in counts if counts[keyword] >= 0.005 * counts.total()
    }
    for keyword, estimate, total in actual:
        assert total == counts.total() and counts[keyword] >= 0.004 * total
        assert abs(estimate - counts[keyword]) <= 0.001 * total
