"""Database-style integrity constraints for the catalogue, implemented as queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import first_non_empty, case_when, is_blank
from gleanery.operators.joins import skew_join, union_all
from gleanery.schemas import CATALOG_TABLES, FILES, LICENSES, PROJECTS, Table
from gleanery.settings import DEFAULTS, Settings
from gleanery.sources.tables import TableProvider
from gleanery.vocabulary import STATUSES

ORPHAN = "orphan"


def project_key() -> Column:
    """Return a project's natural key within its repository: its DOI, falling back to its URL, then ''."""
    return first_non_empty("doi", "project_url")


def join_projects(
    children: DataFrame, projects: DataFrame, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Join the given project columns onto child rows. An inner join drops orphaned rows."""
    return skew_join(
        children,
        projects.select(F.col("id").alias("project_id"), *columns),
        ["project_id"],
        how,
    )


def _with_orphan_flag(children: DataFrame, projects: DataFrame) -> DataFrame:
    flagged = join_projects(
        children, projects, F.lit(False).alias("is_orphan"), how="left"
    )
    return flagged.fillna({"is_orphan": True})


def with_rejection_reason(
    df: DataFrame, table: Table, projects: DataFrame | None
) -> DataFrame:
    """Add a rejection ``reason`` column, null for valid rows. Child rows must reference an existing project."""
    columns = df.columns
    checks = [(F.col(name).isNull(), f"missing {name}") for name in table.required]
    if projects is not None:
        df = _with_orphan_flag(df, projects)
        checks.append((F.col("is_orphan"), ORPHAN))
    return df.select(*columns, case_when(checks).alias("reason"))


def find_violations(catalog: TableProvider, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per constraint violation. The result is empty for a valid catalogue."""
    return union_all(
        _table_violations(catalog, table, settings) for table in CATALOG_TABLES
    )


def _violation_when(column: str, rule: str, condition: Column) -> Column:
    return F.when(
        condition,
        F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")),
    )


def _row_level_violations(table: Table, settings: Settings) -> Column:
    """Return an array of a row's violations of the constraints that don't depend on other rows."""
    checks = [
        _violation_when(name, "required", is_blank(name))
        for name in table.required
        if name in table.text_columns
    ]
    if table == PROJECTS:
        is_known = F.col("repository_id").isin(
            [repository.id for repository in settings.repositories]
        )
        checks.append(_violation_when("repository_id", "unknown_repository", ~is_known))
    if table == FILES:
        checks.append(
            _violation_when(
                "status",
                "bad_status",
                F.col("status").isNull() | ~F.col("status").isin(*STATUSES),
            )
        )
    return F.array(*checks)


def _table_violations(
    catalog: TableProvider, table: Table, settings: Settings
) -> DataFrame:
    """Find one table's violations. Row-level checks run first so the joins only carry ids and check results."""
    id_columns = [name for name in ("id", "project_id") if name in table.columns]
    df = catalog[table].select(
        *id_columns, _row_level_violations(table, settings).alias("own")
    )
    violations = F.col("own")
    if table != PROJECTS:
        df = _with_orphan_flag(df, catalog[PROJECTS])
        violations = F.array_append(
            violations, _violation_when("project_id", ORPHAN, F.col("is_orphan"))
        )
    if table == LICENSES:
        df = skew_join(
            df,
            catalog[table].groupBy("project_id").agg(F.min("id").alias("first_id")),
            ["project_id"],
        )
        violations = F.array_append(
            violations,
            _violation_when(
                "project_id", "extra_license", F.col("id") > F.col("first_id")
            ),
        )
    return df.select(
        F.lit(table.name).alias("table_name"), "id", F.inline(violations)
    ).filter("rule IS NOT NULL")
