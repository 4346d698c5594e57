"""DuckDB reference SQL for the exact (non-approximate) reports."""

from gleanery.queries.catalog_sql import CLASSIFY_FILES, LICENSE_NORMALIZE
from gleanery.queries.text_sql import VALID_STATUSES, blank, normalize_text, words

STATUS_TRANSITIONS = f"""
SELECT if(earlier IN {VALID_STATUSES}, earlier, 'INVALID') AS from_status,
       if(later IN {VALID_STATUSES}, later, 'INVALID') AS to_status,
       count(*) AS transitions, count(DISTINCT file_id) AS files
FROM (
    SELECT file_id, u.status AS later,
           if(row_number() OVER writes = 1, f.status, lag(u.status) OVER writes) AS earlier
    FROM (SELECT DISTINCT * FROM status_updates) u JOIN catalog_files f ON f.id = file_id
    WINDOW writes AS (PARTITION BY file_id ORDER BY seq)
) GROUP BY 1, 2
"""

DAILY_BACKLOG = """
WITH writes AS (
    SELECT *, make_timestamp(epoch_us(updated_at))::DATE AS written_on FROM status_updates
), file_days AS (
    SELECT f.id, f.status, repository_id, unnest((SELECT list(DISTINCT written_on) FROM writes)) AS day
    FROM catalog_files f JOIN catalog_projects p ON p.id = project_id
), standings AS (
    SELECT day, repository_id, if(seq IS NULL, f.status, w.status) AS status
    FROM file_days f LEFT JOIN writes w ON file_id = f.id AND written_on <= day
    QUALIFY row_number() OVER (PARTITION BY f.id, day ORDER BY seq DESC) = 1
)
SELECT day, repository_id, count(*) FILTER (status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (status IN ('FAILED_LOGIN_REQUIRED', 'FAILED_TOO_LARGE')) AS refused,
       count(*) FILTER (status IS NULL) AS no_status,
       count(*) FILTER (status NOT IN ('SUCCEEDED', 'FAILED_LOGIN_REQUIRED', 'FAILED_TOO_LARGE')) AS pending
FROM standings GROUP BY 1, 2
"""

REPOSITORY_STATUS_ROLLUP = f"""
SELECT CASE WHEN repository_id IS NULL THEN 'all' WHEN kind IS NULL THEN 'repository' ELSE 'type' END AS level,
       repository_id, kind AS file_type, count(*) AS files, count(DISTINCT project_id) AS projects,
       count(*) FILTER (status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (status = 'FAILED_SERVER_UNRESPONSIVE') AS failed_server,
       count(*) FILTER (status = 'FAILED_LOGIN_REQUIRED') AS failed_login,
       count(*) FILTER (status = 'FAILED_TOO_LARGE') AS failed_large,
       count(*) FILTER (coalesce(status, '') NOT IN {VALID_STATUSES}) AS other_status,
       count(*) FILTER (status = 'SUCCEEDED') / count(*) AS success_rate
FROM (
    SELECT repository_id, project_id, status, coalesce(file_type, '') AS kind
    FROM catalog_files JOIN catalog_projects p ON p.id = project_id
) GROUP BY ROLLUP (repository_id, kind) HAVING count(*) > 0
"""

PROJECT_CONTENT_FLAGS = f"""
SELECT p.id AS project_id, count(*) FILTER (file_class = 'analysis') AS analysis_files,
       count(*) FILTER (file_class = 'primary') AS primary_files,
       count(*) FILTER (file_class = 'additional') AS additional_files,
       analysis_files > 0 AS has_analysis_file, primary_files > 0 AS has_primary_data,
       count(DISTINCT file_class) FILTER (status = 'SUCCEEDED' AND file_class != 'additional') = 2 AS is_reusable,
       count(*) FILTER (status = 'SUCCEEDED') = count(*) AS is_complete
FROM catalog_projects p
LEFT JOIN catalog_files f ON f.project_id = p.id LEFT JOIN ({CLASSIFY_FILES}) c ON c.id = f.id
GROUP BY p.id
"""

PROJECT_HISTORY = """
WITH copies AS (
    SELECT repository_id, doi, id, download_date, coalesce(title, '') AS title, coalesce(project_url, '') AS project_url
    FROM catalog_projects WHERE doi != ''
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY repository_id, doi ORDER BY id)
              - row_number() OVER (PARTITION BY repository_id, doi, title, project_url ORDER BY id) AS run
    FROM copies
), versions AS (
    SELECT repository_id, doi, title, project_url, min(id) AS first_id, count(*) AS copies,
           first(download_date ORDER BY id) AS valid_from
    FROM runs GROUP BY repository_id, doi, title, project_url, run
)
SELECT repository_id, doi, (row_number() OVER later)::INT AS version_no, title, project_url, first_id, copies,
       valid_from, lead(valid_from) OVER later AS valid_to, lead(first_id) OVER later IS NULL AS is_current
FROM versions WINDOW later AS (PARTITION BY repository_id, doi ORDER BY first_id)
"""

_COMPLETENESS_CHECKS = {
    **{
        name: f"NOT {blank(name)}"
        for name in "title description language doi project_url upload_date".split()
    },
    "file_name": f"id IN (SELECT project_id FROM catalog_files WHERE NOT {blank('file_name')})",
    "keyword": f"id IN (SELECT project_id FROM catalog_keywords WHERE NOT {blank('keyword')})",
    "name": f"id IN (SELECT project_id FROM catalog_persons WHERE NOT {blank('name')})",
    "license": f"id IN (SELECT project_id FROM catalog_licenses WHERE NOT {blank('license')})",
}

METADATA_COMPLETENESS = "\nUNION ALL\n".join(
    f"""
SELECT repository_id, '{field}' AS field, count(*) AS projects, count(*) FILTER (is_filled) AS filled,
       count(*) FILTER (is_filled) / count(*) AS share
FROM (SELECT repository_id, {predicate} AS is_filled FROM catalog_projects) GROUP BY repository_id"""
    for field, predicate in _COMPLETENESS_CHECKS.items()
)

LICENSE_MIX_BY_YEAR = f"""
SELECT *, projects / sum(projects) OVER (PARTITION BY repository_id, upload_year) AS share FROM (
    SELECT repository_id,
           coalesce(list_filter(regexp_extract_all(upload_date, '[0-9]+'), lambda run: len(run) = 4)[1]::INT, 0)
               AS upload_year,
           CASE WHEN recognized THEN normalized WHEN NOT recognized THEN 'OTHER' ELSE 'NONE' END AS license,
           count(*) AS projects
    FROM catalog_projects p LEFT JOIN (
        SELECT * FROM ({LICENSE_NORMALIZE}) QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY id) = 1
    ) ON project_id = p.id
    GROUP BY 1, 2, 3
)
"""

_PROJECT_KEYWORDS = f"""
SELECT DISTINCT project_id, {normalize_text("keyword")} AS keyword FROM catalog_keywords WHERE NOT {blank("keyword")}
"""

TOP_KEYWORDS = f"""
SELECT repository_id, (row_number() OVER (PARTITION BY repository_id ORDER BY count(*) DESC, keyword))::INT AS place,
       keyword, count(*) AS projects, count(*) / total AS share
FROM ({_PROJECT_KEYWORDS})
JOIN (SELECT id, repository_id, count(*) OVER (PARTITION BY repository_id) AS total FROM catalog_projects)
    ON id = project_id
GROUP BY repository_id, keyword, total QUALIFY place <= 20
"""

KEYWORD_COOCCURRENCE = f"""
WITH uses AS (SELECT *, count(*) OVER (PARTITION BY keyword) AS projects FROM ({_PROJECT_KEYWORDS}))
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS together,
       a.projects AS projects_a, b.projects AS projects_b,
       count(*) * (SELECT count(DISTINCT project_id) FROM uses) / (a.projects * b.projects) AS lift
FROM uses a JOIN uses b ON a.project_id = b.project_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.projects, b.projects HAVING count(*) >= 3
"""

AUTHOR_PROFILES = f"""
WITH works AS (
    SELECT DISTINCT {normalize_text("name")} AS author, project_id, repository_id,
           (SELECT count(*) FROM catalog_files f WHERE f.project_id = p.id AND status = 'SUCCEEDED') AS obtained
    FROM catalog_persons JOIN catalog_projects p ON p.id = project_id WHERE role = 'AUTHOR' AND NOT {blank("name")}
), partners AS (
    SELECT a.author, count(DISTINCT b.author) - 1 AS coauthors FROM works a JOIN works b USING (project_id) GROUP BY 1
)
SELECT author, count(*) AS projects, count(DISTINCT repository_id) AS repositories, coauthors,
       sum(obtained)::BIGINT AS files_succeeded, min(project_id) AS first_project_id
FROM works JOIN partners USING (author) GROUP BY author, coauthors
"""

CROSS_REPOSITORY_MATCHES = f"""
WITH title_words AS (
    SELECT id, repository_id, len(bag) AS size, unnest(bag) AS word
    FROM (SELECT id, repository_id, list_distinct({words("title")}) AS bag FROM catalog_projects) WHERE len(bag) >= 4
)
SELECT a.id AS search_project_id, b.id AS feed_project_id, count(*) / (a.size + b.size - count(*)) AS similarity
FROM title_words a JOIN title_words b USING (word) WHERE a.repository_id = 2 AND b.repository_id = 11
GROUP BY a.id, b.id, a.size, b.size HAVING similarity >= 0.8
"""
