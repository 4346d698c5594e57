"""DuckDB reference SQL for the catalogue queries."""

from gleanery.queries.text_sql import VALID_STATUSES, blank, extension
from gleanery.schemas import CATALOG_TABLES, CHILD_TABLES, FILES, PROJECTS, Table
from gleanery.vocabulary import ANALYSIS_EXTENSIONS, PRIMARY_EXTENSIONS

_UNION_ALL = "\nUNION ALL\n"
_HAS_PROJECT = "project_id IN (SELECT id FROM catalog_projects)"

CATALOG_STATS_JOB = """
SELECT 'total_projects' AS metric, '' AS detail, count(*) AS value FROM catalog_projects
UNION ALL SELECT 'total_files', '', count(*) FROM catalog_files
UNION ALL SELECT 'total_keywords', '', count(*) FROM catalog_keywords
UNION ALL SELECT 'total_persons', '', count(*) FROM catalog_persons
UNION ALL SELECT 'total_licenses', '', count(*) FROM catalog_licenses
UNION ALL SELECT 'succeeded', '', count(*) FROM catalog_files WHERE status = 'SUCCEEDED'
UNION ALL SELECT 'failed_server', '', count(*) FROM catalog_files WHERE status = 'FAILED_SERVER_UNRESPONSIVE'
UNION ALL SELECT 'failed_login', '', count(*) FROM catalog_files WHERE status = 'FAILED_LOGIN_REQUIRED'
UNION ALL SELECT 'failed_large', '', count(*) FROM catalog_files WHERE status = 'FAILED_TOO_LARGE'
UNION ALL SELECT 'by_source', repository_url, count(*) FROM catalog_projects GROUP BY repository_url
"""

PENDING_FILES = """
SELECT f.id, file_name, file_type, status, project_id, repository_url, download_repository_folder,
       download_project_folder, project_url
FROM catalog_files f JOIN catalog_projects p ON p.id = project_id
WHERE status NOT IN ('SUCCEEDED', 'FAILED_LOGIN_REQUIRED', 'FAILED_TOO_LARGE')
"""

_CONSTRAINT_RULES = (
    *(
        (table.name, "project_id", "orphan", f"NOT {_HAS_PROJECT}")
        for table in CHILD_TABLES
    ),
    ("catalog_projects", "repository_url", "required", blank("repository_url")),
    ("catalog_files", "file_name", "required", blank("file_name")),
    ("catalog_keywords", "keyword", "required", blank("keyword")),
    ("catalog_persons", "name", "required", blank("name")),
    ("catalog_persons", "role", "required", blank("role")),
    ("catalog_licenses", "license", "required", blank("license")),
    (
        "catalog_files",
        "status",
        "bad_status",
        f"coalesce(status, '') NOT IN {VALID_STATUSES}",
    ),
    (
        "catalog_projects",
        "repository_id",
        "unknown_repository",
        "repository_id NOT IN (2, 11)",
    ),
    (
        "catalog_licenses",
        "project_id",
        "extra_license",
        "id NOT IN (SELECT min(id) FROM catalog_licenses GROUP BY project_id)",
    ),
)

CONSTRAINT_CHECK = _UNION_ALL.join(
    f"SELECT '{table}' AS table_name, id, '{column}' AS column_name, '{rule}' AS rule FROM {table} WHERE {predicate}"
    for table, column, rule, predicate in _CONSTRAINT_RULES
)

LICENSE_NORMALIZE = r"""
SELECT id, project_id, license,
       CASE WHEN starts_with(family, 'CC BY') THEN rtrim(family || ' ' || regexp_extract(license, '[0-9]+\.[0-9]+'))
            ELSE coalesce(family, license) END AS normalized,
       family IS NOT NULL AS recognized
FROM (
    SELECT *, CASE WHEN license ILIKE '%cc0%' OR license ILIKE '%public domain%' THEN 'CC0'
                   WHEN license ILIKE '%cc by-nc-nd%' THEN 'CC BY-NC-ND'
                   WHEN license ILIKE '%cc by-nc-sa%' THEN 'CC BY-NC-SA'
                   WHEN license ILIKE '%cc by-nc%' THEN 'CC BY-NC'
                   WHEN license ILIKE '%cc by-nd%' THEN 'CC BY-ND'
                   WHEN license ILIKE '%cc by-sa%' THEN 'CC BY-SA'
                   WHEN license ILIKE '%cc by%' OR license ILIKE '%cc-by%' THEN 'CC BY'
                   WHEN license ILIKE '%odbl%' THEN 'ODbL'
                   WHEN license ILIKE '%odc-by%' THEN 'ODC-By'
                   WHEN license ILIKE '%pddl%' THEN 'PDDL' END AS family
    FROM catalog_licenses
)
"""

CLASSIFY_FILES = f"""
SELECT *, CASE WHEN extension IN {ANALYSIS_EXTENSIONS} THEN 'analysis'
               WHEN extension IN {PRIMARY_EXTENSIONS} THEN 'primary' ELSE 'additional' END AS file_class
FROM (SELECT id, project_id, {extension("file_name")} AS extension FROM catalog_files)
"""

STATUS_UPSERT = """
SELECT id, project_id, file_name, file_type, if(seq IS NULL, f.status, u.status) AS status, seq AS last_seq,
       seq IS NOT NULL AND u.status IS DISTINCT FROM f.status AS changed
FROM catalog_files f
LEFT JOIN (SELECT * FROM status_updates QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY seq DESC) = 1) u
    ON file_id = id
"""

CATALOG_LOAD_JOB = _UNION_ALL.join(
    f"""
SELECT '{table.name}' AS table_name, count(*) AS rows_read, count(*) FILTER (accepted) AS rows_loaded,
       count(*) FILTER (NOT accepted) AS rows_rejected, coalesce(max(id) FILTER (accepted), 0) + 1 AS next_id
FROM (SELECT id, {"true" if table == PROJECTS else _HAS_PROJECT} AS accepted FROM {table.name})"""
    for table in CATALOG_TABLES
)

CATALOG_COMPACT = """
WITH survivors AS (
    SELECT id AS project_id, if(handle IS NULL, id, min(id) OVER (PARTITION BY repository_id, handle)) AS survivor
    FROM (SELECT *, coalesce(nullif(doi, ''), nullif(project_url, '')) AS handle FROM catalog_projects)
), children AS (
    SELECT project_id, file_name, status FROM catalog_files
    UNION ALL BY NAME SELECT project_id, keyword FROM catalog_keywords
    UNION ALL BY NAME SELECT project_id, [name, role] AS person FROM catalog_persons
    UNION ALL BY NAME SELECT project_id, license FROM catalog_licenses
)
SELECT survivor AS id, count(DISTINCT project_id) AS copies, count(DISTINCT file_name) AS files,
       count(DISTINCT file_name) FILTER (status = 'SUCCEEDED') AS succeeded, count(DISTINCT keyword) AS keywords,
       count(DISTINCT person) AS persons, count(DISTINCT license) AS licenses
FROM survivors LEFT JOIN children USING (project_id) GROUP BY survivor
"""

EXPORT_CSV_JOB = _UNION_ALL.join(f"""
SELECT '{table.name}' AS table_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       coalesce(sum(length(concat({", ".join(table.text_columns)}))), 0)::BIGINT AS text_chars
FROM {table.name}""" for table in CATALOG_TABLES)


def _fill_null_strings_sql(table: Table) -> str:
    replacements = ", ".join(
        f"coalesce({name}, '') AS {name}" for name in table.text_columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table.name}"


EXPORT_PROJECTS_CSV = _fill_null_strings_sql(PROJECTS)

EXPORT_FILES_CSV = _fill_null_strings_sql(FILES)
