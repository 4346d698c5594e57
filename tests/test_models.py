"""Tests for model accuracy on held-out data, model persistence and handling of edge-case input."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from gleanery.models.analysis_projects import score_projects, train_analysis_model
from gleanery.models.authors import resolve_persons
from gleanery.models.download_failures import score_requests, train_failure_model
from gleanery.models.keyword_suggestions import suggest_keywords
from gleanery.models.subject_areas import predict_subject_areas, subject_examples
from gleanery.models.topics import project_topics
from gleanery.queries import QUERIES, models
from gleanery.queries.reports_sql import PROJECT_CONTENT_FLAGS
from gleanery.queries.search_sql import SEARCH_PROJECT_NORMALIZE
from gleanery.schemas import FETCH_LOG, FILES, KEYWORDS, PERSONS, PROJECTS, SEARCH_PAGES
from gleanery.sources.tables import TableFolder
from tests.support import (
    frame,
    collect_rows,
    run_duckdb_query,
    create_table_df,
    read_table_rows,
)


@pytest.fixture
def tables(spark, tables_dir):
    return TableFolder(spark, tables_dir("sf0.1"))


def assign_split(label, split_key) -> str:
    return "unlabelled" if label is None else "train" if split_key % 5 else "test"


def compute_auc(rows) -> float:
    neg_scores = sorted(row.score for row in rows if not row.label)
    ranks = (
        bisect_left(neg_scores, row.score) + bisect_right(neg_scores, row.score)
        for row in rows
        if row.label
    )
    return mean(ranks) / 2 / len(neg_scores)


def test_analysis_model_meets_auc_threshold_and_reproduces_scores_after_reload(
    archive, tables
):
    scored = train_analysis_model(
        archive, tables[PROJECTS], tables[FILES], tables[KEYWORDS]
    ).collect()
    labels = {
        row["project_id"]: (
            row["has_analysis_file"]
            if any(row[name] for name in row if "_files" in name)
            else None
        )
        for row in run_duckdb_query(tables.folder.path, PROJECT_CONTENT_FLAGS)
    }
    assert sorted(row[:3] for row in scored) == sorted(
        (key, assign_split(labels[key], key), labels[key]) for key in labels
    )

    auc = compute_auc([row for row in scored if row.split == "test"])
    assert auc >= 0.8
    assert archive.result(
        "analysis_projects_quality"
    ).read().first().auc == pytest.approx(auc, abs=0.001)
    rescored = dict(
        score_projects(archive, tables[PROJECTS], tables[KEYWORDS]).collect()
    )
    assert rescored == pytest.approx({row.project_id: row.score for row in scored})


def test_failure_model_meets_auc_threshold_and_is_calibrated(archive, tables):
    scored = train_failure_model(archive, tables[FETCH_LOG]).collect()
    first_attempts = (
        row
        for row in read_table_rows(tables.folder.path, FETCH_LOG)
        if row["attempt"] == 1
    )
    labels = {
        row["download_id"]: row["net_error"] or (row["http_status"] or 400) >= 400
        for row in first_attempts
    }
    assert sorted(row[:3] for row in scored) == sorted(
        (key, assign_split(labels[key], key), labels[key]) for key in labels
    )

    held_out = [row for row in scored if row.split == "test"]
    assert compute_auc(held_out) >= 0.65
    assert mean(row.score for row in held_out) == pytest.approx(
        mean(row.label for row in held_out), abs=0.05
    )
    assert archive.result("download_failures_quality").read().first().converged
    requests_df = (
        tables[FETCH_LOG]
        .select("source", "method", "file_name", "file_url", "started_at")
        .limit(5)
    )
    assert [
        0 < row.score < 1 for row in score_requests(archive, requests_df).collect()
    ] == [True] * 5


@pytest.mark.parametrize("status, score", [(200, 0.0), (503, 1.0)])
def test_model_trained_on_single_class_predicts_that_class(
    spark, archive, status, score
):
    attempts_df = create_table_df(
        spark, FETCH_LOG, [{"download_id": i, "http_status": status} for i in range(6)]
    )
    assert {
        row.score for row in train_failure_model(archive, attempts_df).collect()
    } == {score}


def test_subject_areas_are_predicted_from_text(archive, tables):
    predictions = predict_subject_areas(
        archive, subject_examples(tables[SEARCH_PAGES])
    ).collect()
    hits = run_duckdb_query(
        tables.folder.path,
        f"{SEARCH_PROJECT_NORMALIZE} ORDER BY search_id DESC, page DESC, position DESC",
    )
    labels = {
        hit["doi"]: (hit["subject_area"].split(";")[0].strip() or None, hit["position"])
        for hit in hits
    }
    expected = [
        (doi, assign_split(label, position), label)
        for doi, (label, position) in labels.items()
        if doi
    ]
    assert sorted(row[:3] for row in predictions) == sorted(expected)
    assert {row.predicted for row in predictions} <= {
        row.label for row in predictions if row.split == "train"
    }

    accuracy = mean(
        row.predicted == row.label for row in predictions if row.split == "test"
    )
    assert accuracy >= 0.6
    assert archive.result(
        "subject_areas_quality"
    ).read().first().accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize("name, least_gain", [("sf0.1", 0.05), ("awkward", -1)])
def test_suggestions_exclude_known_keywords_and_beat_popularity_baseline(
    spark, archive, tables_dir, name, least_gain
):
    by_project = defaultdict(dict)
    for row in sorted(
        read_table_rows(tables_dir(name), KEYWORDS), key=lambda row: row["id"]
    ):
        if keyword := row["keyword"].strip().lower():
            by_project[row["project_id"]][keyword] = None
    held_out = {
        project: next(iter(by_project[project]))
        for project in by_project
        if project % 5 == 0 and len(by_project[project]) > 1
    }
    training = {
        project: keywords.keys() - {held_out.get(project)}
        for project, keywords in by_project.items()
    }
    keyword_counts = Counter(
        keyword for keywords in training.values() for keyword in keywords
    )

    actual = suggest_keywords(
        archive, TableFolder(spark, tables_dir(name))[KEYWORDS]
    ).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (project, held_out.get(project)) for project in by_project
    )
    for project, _, suggestions in actual:
        assert len(set(suggestions)) == len(suggestions) <= 5
        assert all(
            keyword in keyword_counts and keyword not in training[project]
            for keyword in suggestions
        )

    ranked = sorted(
        keyword_counts, key=lambda keyword: (-keyword_counts[keyword], keyword)
    )
    popular = {
        project: [keyword for keyword in ranked if keyword not in training[project]][:5]
        for project in held_out
    }
    baseline = mean(held_out[project] in popular[project] for project in held_out)
    hit_rate = mean(
        row.hidden_keyword in row.suggestions for row in actual if row.hidden_keyword
    )
    assert hit_rate >= baseline + least_gain
    metrics = archive.result("keyword_suggestions_quality").read().first()
    assert tuple(metrics) == pytest.approx((len(held_out), hit_rate, baseline))


def test_subject_model_handles_high_cardinality_labels(spark, archive):
    rows = [
        (f"{n}{split}", split, f"s{n}", ["the", f"w{n}"])
        for n in range(300)
        for split in ("train", "test")
    ]
    rows += [
        ("again", "train", "s7", ["w7"]),
        ("blank", "test", "s7", []),
        ("unseen", "test", "s7", ["new"]),
    ]
    examples_df = frame(
        spark, "doi string, split string, label string, terms array<string>", rows
    )
    assert predict_subject_areas(archive, examples_df).filter(
        "predicted = label"
    ).count() == len(rows)


def test_non_convergence_at_max_iterations_is_reported(archive, tables, caplog):
    train_failure_model(archive, tables[FETCH_LOG], max_iterations=1)
    assert archive.result("download_failures_quality").read().first().converged is False
    assert "limit of 1 iterations" in caplog.text


def test_large_projects_contribute_all_keyword_pairs_and_get_five_suggestions(
    spark, archive
):
    common = [f"k{i:02}" for i in range(33)]
    by_project = {
        1: common,
        2: common,
        3: common[:30],
        4: ["f", "e", "d", "c", "b", "a"],
        6: ["f"],
    }
    keywords = [
        {"project_id": project, "keyword": keyword}
        for project in by_project
        for keyword in by_project[project]
    ]
    actual_df = suggest_keywords(
        archive,
        create_table_df(
            spark, KEYWORDS, [row | {"id": i} for i, row in enumerate(keywords)]
        ),
    )
    assert archive.result("keyword_companions").read().count() == 2 * 528
    assert {row.project_id: row.suggestions for row in actual_df.collect()} == {
        1: ["f", "a", "b", "c", "d"],
        2: ["f", "a", "b", "c", "d"],
        3: ["k30", "k31", "k32", "f", "a"],
        4: common[:5],
        6: common[:5],
    }


def test_theme_with_only_rare_terms_gets_separate_topic(spark):
    """Two themes have 21,000 terms in total, each more frequent than any term in the third theme."""
    long_titles = [
        " ".join(f"{theme}{i}" for i in range(10_500)) for theme in ("soil", "care")
    ]
    titles = [*long_titles * 6, *[" ".join(f"rare{i}" for i in range(300))] * 4]
    projects_df = create_table_df(
        spark, PROJECTS, [{"id": i, "title": title} for i, title in enumerate(titles)]
    )
    actual = (
        project_topics(projects_df, create_table_df(spark, KEYWORDS, []), topics=3)
        .orderBy("project_id")
        .collect()
    )
    assert [row.topic_id for row in actual] == [1, 2] * 6 + [3] * 4
    assert actual[-1].topic_words[0] == "rare0"


def test_ambiguous_name_in_large_team_is_resolved_by_single_shared_coauthor(spark):
    # All person names are fictional.
    teams = {
        project: [f"Member{project}x{i}, Given" for i in range(200)]
        for project in range(1, 22)
    }
    teams[1] += ["Virta, Anna"]
    teams[2] += ["Virta, Aleksi"]
    for project in range(3, 22):
        teams[project] += ["Virta, A.", teams[1 + project % 2][project]]
    persons = [
        {"project_id": project, "name": name}
        for project in teams
        for name in teams[project]
    ]
    persons = create_table_df(
        spark, PERSONS, [row | {"id": i} for i, row in enumerate(persons)]
    )
    actual = (
        resolve_persons(persons, create_table_df(spark, KEYWORDS, []))
        .filter("name = 'Virta, A.'")
        .collect()
    )
    expected = {
        project: ("Virta, Anna", "Virta, Aleksi")[project % 2]
        for project in range(3, 22)
    }
    assert {row.project_id: row.person_name for row in actual} == expected


def test_topics_recover_synthetic_themes(spark):
    rng = Random(8)
    themes = [[f"{theme}{i}" for i in range(12)] for theme in ("soil", "care", "media")]
    projects = [
        {"id": i, "title": "the " + " ".join(rng.sample(themes[i % 3], 4))}
        for i in range(90)
    ]
    projects += [{"id": 100, "title": "the"}, {"id": 101}, {"id": 102}]
    keywords = [
        {"project_id": 102, "keyword": " SOIL1"},
        {"project_id": 999, "keyword": "care1"},
    ]
    topics_df = project_topics(
        create_table_df(spark, PROJECTS, projects),
        create_table_df(spark, KEYWORDS, keywords),
        topics=3,
    )
    topics = {row.project_id: row for row in topics_df.collect()}

    assert [tuple(topics.pop(project_id))[1:] for project_id in (100, 101)] == [
        (0, 2, [])
    ] * 2
    theme_topics = {
        (project_id % 3, row.topic_id, row.topic_projects)
        for project_id, row in topics.items()
    }
    assert theme_topics == {(0, 1, 31), (1, 2, 30), (2, 3, 30)}
    for project_id, row in topics.items():
        assert len(row.topic_words) == 8 and set(row.topic_words) <= set(
            themes[project_id % 3]
        )


def test_topics_meet_purity_threshold_against_unseen_subject_labels(tables):
    subjects_df = subject_examples(tables[SEARCH_PAGES]).filter("label IS NOT NULL")
    labelled_df = (
        tables[PROJECTS].selectExpr("id AS project_id", "doi").join(subjects_df, "doi")
    )
    by_topic = defaultdict(Counter)
    for row in (
        project_topics(tables[PROJECTS], tables[KEYWORDS])
        .join(labelled_df, "project_id")
        .collect()
    ):
        by_topic[row.topic_id][row.label] += 1
    assert sum(max(counts.values()) for counts in by_topic.values()) >= 0.7 * sum(
        map(Counter.total, by_topic.values())
    )


def test_name_variants_resolve_to_best_matching_person(spark):
    # All person names are fictional. Each case is (project ID, name variant, expected person, expected basis).
    cases = [
        (1, "Virta, Anna", "Virta, Anna", "full name"),
        (1, "Koski, Ben", "Koski, Ben", "full name"),
        (2, "Virta, Aleksi", "Virta, Aleksi", "full name"),
        (3, "Virta, A.", "Virta, Anna", "evidence"),
        (3, " KOSKI,ben", "Koski, Ben", "full name"),
        (4, "Virta, A.", "Virta, Aleksi", "evidence"),
        (5, "Virta, A.", "Virta, A.", "unresolved"),
        (6, "Anna Virta", "Virta, Anna", "only candidate"),
        (7, "B. Koski", "Koski, Ben", "evidence"),
        (8, "Koski, C.", "Koski, C.", "unresolved"),
        (8, "Field Unit", "Field Unit", "unresolved"),
    ]
    persons = [
        {"id": i, "project_id": case[0], "name": case[1]}
        for i, case in enumerate(cases)
    ]
    keywords = [
        (2, "soil"),
        (4, "Soil "),
        (1, "interviews"),
        (2, "interviews"),
        (5, "interviews"),
        (7, "interviews"),
    ]
    actual_df = resolve_persons(
        create_table_df(spark, PERSONS, [*persons, {"id": 99, "name": " "}]),
        create_table_df(
            spark,
            KEYWORDS,
            [
                {"project_id": project, "keyword": keyword}
                for project, keyword in keywords
            ],
        ),
    )
    assert (
        actual_df.orderBy("id")
        .select("project_id", "name", "person_name", "basis")
        .collect()
        == cases
    )
    assert actual_df.select("person_id", "person_name").distinct().count() == len(
        {case[2] for case in cases}
    )


def test_held_out_given_names_are_recovered_from_initials(tables):
    """Family names are truncated to three letters so that many people share each one."""
    full_names_df = tables[PERSONS].filter(
        F.col("name").rlike(r"^\p{L}{3,}, \p{L}{2,}$")
    )
    truth_df = full_names_df.withColumn(
        "truth", F.lower(F.regexp_replace("name", "^(...).*,", "$1,"))
    )
    abbreviated_df = truth_df.withColumn(
        "name", F.expr("if(id % 5 = 0, left(truth, 6) || '.', truth)")
    )
    held_out = (
        resolve_persons(abbreviated_df, tables[KEYWORDS])
        .join(truth_df.filter("id % 5 = 0"), "id")
        .collect()
    )
    resolved = [row for row in held_out if row.basis != "unresolved"]
    assert len(resolved) >= 0.6 * len(held_out)
    assert mean(row.person_name == row.truth for row in resolved) >= 0.95


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ == models.__name__],
)
def test_models_handle_edge_case_and_empty_tables(spark, tables_dir, name):
    assert collect_rows(QUERIES[name](spark, tables_dir("empty"))) == []
    rows = collect_rows(QUERIES[name](spark, tables_dir("awkward")))
    assert 0 < len(rows) == len({next(iter(row.values())) for row in rows})
    assert {
        column for row in rows for column, value in row.items() if value is None
    } <= {"label", "hidden_keyword"}
