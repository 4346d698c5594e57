"""Download statuses across the catalogue and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.catalog.integrity import join_projects
from gleanery.functions.statuses import STATUS_COUNTERS, validate_status, status_counts
from gleanery.functions.text import or_empty
from gleanery.functions.times import utc_day
from gleanery.operators.sequences import with_previous_value
from gleanery.vocabulary import FAILED_LARGE, FAILED_LOGIN, SUCCEEDED

BACKLOG_CLASSES = ("succeeded", "refused", "no_status", "pending")


def transitions(files: DataFrame, updates: DataFrame) -> DataFrame:
    """Count status transitions and distinct files per ``from_status`` and ``to_status``."""
    status = validate_status(F.col("status"))
    distinct_updates = updates.select(
        "file_id", "seq", status.alias("to_status")
    ).distinct()
    with_previous = with_previous_value(
        distinct_updates, ["file_id"], "seq", "to_status", "previous"
    )
    grouped_transitions = with_previous.groupBy("file_id", "previous", "to_status")
    return (
        grouped_transitions.count()
        .join(
            files.select(F.col("id").alias("file_id"), status.alias("stored")),
            "file_id",
        )
        .groupBy(F.coalesce("previous", "stored").alias("from_status"), "to_status")
        .agg(
            F.sum("count").alias("transitions"),
            F.count_distinct("file_id").alias("files"),
        )
    )


def _backlog_class_index() -> Column:
    """Map the row's status to its index in ``BACKLOG_CLASSES``."""
    status = F.col("status")
    is_refused = status.isin(FAILED_LOGIN, FAILED_LARGE)
    return (
        F.when(status == SUCCEEDED, 0)
        .when(is_refused, 1)
        .when(status.isNull(), 2)
        .otherwise(3)
    )


def compute_daily_backlog(
    files: DataFrame, projects: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute end-of-day file counts per repository and backlog class for every day with a status update.

    To avoid a cross join of files and days, each file contributes only its deltas. Their running sum is
    added to the baseline counts from the stored statuses.
    """
    baseline = join_projects(files, projects, "repository_id").select(
        F.col("id").alias("file_id"),
        "repository_id",
        _backlog_class_index().alias("stored"),
    )
    dated_updates = updates.withColumn("day", utc_day("updated_at"))
    file_window = Window.partitionBy("file_id").orderBy("day")
    latest_class = F.max_by("written", "seq")
    daily_classes = (
        dated_updates.groupBy("file_id", "day")
        .agg(
            F.max_by(_backlog_class_index(), "seq").alias("written"),
            F.max("seq").alias("seq"),
        )
        .withColumn(
            "evening",
            latest_class.over(file_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn(
            "morning",
            latest_class.over(file_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .join(baseline, "file_id")
    )
    closing_class = F.col("evening")
    opening_class = F.coalesce("morning", "stored")
    deltas = daily_classes.groupBy("repository_id", "day").agg(
        *(
            (
                F.count_if(closing_class == index) - F.count_if(opening_class == index)
            ).alias(f"{name}_change")
            for index, name in enumerate(BACKLOG_CLASSES)
        )
    )
    baseline_counts = baseline.groupBy("repository_id").agg(
        *(
            F.count_if(F.col("stored") == index).alias(name)
            for index, name in enumerate(BACKLOG_CLASSES)
        )
    )
    date_spine = baseline_counts.withColumn(
        "days", dated_updates.agg(F.collect_set("day")).scalar()
    ).withColumn("day", F.explode("days"))
    running_window = Window.partitionBy("repository_id").orderBy("day")
    closing_counts = (
        (
            F.col(name) + F.sum(F.zeroifnull(f"{name}_change")).over(running_window)
        ).alias(name)
        for name in BACKLOG_CLASSES
    )
    return date_spine.join(deltas, ["repository_id", "day"], "left").select(
        "day", "repository_id", *closing_counts
    )


def rollup_download_results(files: DataFrame, projects: DataFrame) -> DataFrame:
    """Aggregate download results by repository and file type, with repository subtotals and a grand total."""
    per_project = files.groupBy(
        "project_id", or_empty("file_type").alias("file_type")
    ).agg(F.count("*").alias("files"), *status_counts(F.col("status")))
    level = F.when(F.grouping("repository_id") == 1, "all").when(
        F.grouping("file_type") == 1, "repository"
    )
    totals = (
        join_projects(per_project, projects, "repository_id")
        .rollup("repository_id", "file_type")
        .agg(
            level.otherwise("type").alias("level"),
            F.count_distinct("project_id").alias("projects"),
            *(F.sum(name).alias(name) for name in ("files", *STATUS_COUNTERS)),
        )
    )
    return totals.select(
        "level",
        "repository_id",
        "file_type",
        "files",
        "projects",
        *STATUS_COUNTERS,
        (F.col("files") - sum(map(F.col, STATUS_COUNTERS))).alias("other_status"),
        (F.col("succeeded") / F.col("files")).alias("success_rate"),
    )
