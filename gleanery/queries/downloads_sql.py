"""DuckDB reference SQL for the download queries."""

from gleanery.queries.text_sql import extension
from gleanery.schemas import RESPONSE_TABLES

_MAX_FILE_BYTES = 524288000


def _starts(content: str, prefix: str) -> str:
    return f"starts_with(coalesce(hex({content}), ''), hex('{prefix}'))"


def _is_html(content: str) -> str:
    """Match hex-encoded HTML markers at byte boundaries, since DuckDB has no string functions for binary data."""
    pattern = "|".join(
        "".join(f"({ord(char.lower()):X}|{ord(char.upper()):X})" for char in marker)
        for marker in ("<html", "<!doctype")
    )
    return (
        f"regexp_matches(left(coalesce(hex({content}), ''), 1000), '^(..)*({pattern})')"
    )


def _is_web_page(content: str) -> str:
    return f"({_is_html(content)} OR (ends_with(file_name, '.xml') AND NOT {_starts(content, '<')}))"


def _sanitize_name(text: str) -> str:
    sanitized = f"regexp_replace({text}, '[^A-Za-z0-9 ._()-]', '_', 'g')"
    return rf"""CASE WHEN contains({text}, '.') THEN regexp_replace({sanitized}, '^(.{{95}}).*(\.[^.]*)$', '\1\2')
                ELSE left({sanitized}, 100) END"""


_DECLARED_SIZE = "CASE WHEN regexp_full_match(content_length, ' *[+-]?[0-9]+ *') THEN content_length::DOUBLE END"
_IS_INVALID_ZIP = f"(ends_with(file_name, '.zip') AND NOT {_starts('head', 'PK')})"

DISTINCT_ATTEMPTS = "SELECT DISTINCT * FROM fetch_log"

_CLASSIFIED_ATTEMPTS = f"""
WITH ruled AS (
    SELECT *, CASE WHEN coalesce(file_url, '') = '' THEN 1 WHEN net_error THEN 2
        WHEN method = 'POST' THEN CASE
            WHEN http_status IN (401, 403) THEN 3 WHEN http_status = 404 THEN 4
            WHEN http_status IS NULL OR http_status >= 400 THEN 5
            WHEN contains(lower(content_type), 'text/html') THEN 6
            WHEN {_DECLARED_SIZE} > {_MAX_FILE_BYTES} THEN 7 WHEN bytes_read > {_MAX_FILE_BYTES} THEN 8
            WHEN {_is_web_page("head")} OR {_IS_INVALID_ZIP} THEN 9 ELSE 10 END
        WHEN regexp_matches(lower(final_url), 'login|signin|auth') THEN 3
        WHEN http_status IN (401, 403) THEN 4 WHEN http_status = 404 THEN 5
        WHEN http_status IS NULL OR http_status >= 400 THEN 6
        WHEN contains(lower(content_type), 'text/html')
            AND (source = 'KSD' OR NOT (ends_with(file_name, '.html') OR ends_with(file_name, '.htm'))) THEN 7
        WHEN source = 'KSD' AND {_is_web_page("probe_head")} THEN 8
        WHEN {_DECLARED_SIZE} > {_MAX_FILE_BYTES} THEN 9 WHEN {_is_web_page("head")} THEN 10
        WHEN bytes_read > {_MAX_FILE_BYTES} THEN 11 WHEN {_IS_INVALID_ZIP} THEN 12 ELSE 13 END AS rule
    FROM ({DISTINCT_ATTEMPTS})
)
SELECT *, CASE WHEN method = 'POST' THEN CASE
        WHEN rule IN (1, 4) THEN 'FAILED_SERVER_UNRESPONSIVE' WHEN rule IN (2, 5) THEN 'RETRY'
        WHEN rule IN (7, 8) THEN 'FAILED_TOO_LARGE' WHEN rule = 10 THEN 'SUCCEEDED' ELSE 'FAILED_LOGIN_REQUIRED' END
    WHEN rule IN (1, 5) THEN 'FAILED_SERVER_UNRESPONSIVE' WHEN rule IN (2, 6) THEN 'RETRY'
    WHEN rule IN (9, 11) THEN 'FAILED_TOO_LARGE' WHEN rule = 13 THEN 'SUCCEEDED' ELSE 'FAILED_LOGIN_REQUIRED'
    END AS verdict
FROM ruled
"""

GET_ATTEMPT_VERDICTS = f"SELECT download_id, attempt, rule, verdict FROM ({_CLASSIFIED_ATTEMPTS}) WHERE method != 'POST'"

POST_ATTEMPT_VERDICTS = f"SELECT download_id, attempt, rule, verdict FROM ({_CLASSIFIED_ATTEMPTS}) WHERE method = 'POST'"

_DECIDING_ATTEMPTS = f"""
SELECT * FROM ({_CLASSIFIED_ATTEMPTS}) WHERE attempt BETWEEN 1 AND 3 AND verdict != 'RETRY'
QUALIFY row_number() OVER (PARTITION BY download_id ORDER BY attempt) = 1
"""

DOWNLOAD_OUTCOMES = f"""
SELECT download_id, lowest.file_id, lowest.source, lowest.file_url, lowest.referrer_url,
       coalesce(verdict, 'FAILED_SERVER_UNRESPONSIVE') AS status, deciding.attempt AS deciding_attempt, attempts
FROM (
    SELECT *, count(*) OVER (PARTITION BY download_id) AS attempts FROM ({DISTINCT_ATTEMPTS})
    QUALIFY row_number() OVER (PARTITION BY download_id ORDER BY attempt) = 1
) lowest LEFT JOIN ({_DECIDING_ATTEMPTS}) deciding USING (download_id)
"""

RETRY_WAIT_BUDGET = f"""
WITH waits AS (
    SELECT download_id,
           CASE WHEN verdict != 'RETRY' OR attempt NOT BETWEEN 1 AND 3 OR attempt > deciding_attempt THEN NULL
                WHEN method = 'POST' THEN 2 * attempt WHEN net_error THEN 0
                WHEN http_status = 429 AND regexp_full_match(retry_after, ' *[0-9]{{1,9}} *')
                    AND try_cast(retry_after AS BIGINT) > 0 THEN try_cast(retry_after AS BIGINT) + 5
                WHEN http_status = 429 THEN least(30 * attempt, 300) WHEN http_status = 503 THEN 15 * attempt
                ELSE 0 END AS seconds
    FROM ({_CLASSIFIED_ATTEMPTS}) JOIN (SELECT download_id, deciding_attempt FROM ({DOWNLOAD_OUTCOMES})) USING (download_id)
)
SELECT download_id, count(seconds) AS retries, coalesce(sum(seconds), 0)::BIGINT AS retry_seconds,
       coalesce(sum(seconds), 0)::BIGINT + 3 AS total_seconds
FROM waits GROUP BY download_id
"""

_METADATA_ATTEMPTS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, fetched_at, attempt, http_status FROM (SELECT DISTINCT * FROM {table.name})"
    for table in RESPONSE_TABLES
)

METADATA_WAIT_BUDGET = f"""
SELECT table_name, make_timestamp(epoch_us(fetched_at))::DATE AS day, count(*) AS tries,
       count(*) FILTER (http_status IN (404, 410)) AS gone, count(*) FILTER (is_retryable) AS retryable,
       sum(CASE WHEN table_name IN ('search_pages', 'api_responses') THEN 1.0 ELSE 1.5 END)::DOUBLE AS pause_seconds,
       coalesce(sum(2 * attempt) FILTER (is_retryable), 0)::BIGINT AS backoff_seconds
FROM (
    SELECT *, http_status IS NULL OR (http_status >= 400 AND http_status NOT IN (404, 410)) AS is_retryable
    FROM ({_METADATA_ATTEMPTS})
) GROUP BY 1, 2
"""

_PROJECT_FOLDERS = f"""
SELECT id AS project_id, concat_ws('/', 'files', source, {_sanitize_name("label")}) AS folder FROM (
    SELECT id, CASE repository_id WHEN 2 THEN 'Grove' WHEN 11 THEN 'KSD' ELSE 'Annex' END AS source,
           coalesce(nullif(download_project_folder, ''), id::VARCHAR) AS label
    FROM catalog_projects
)
"""

_FILES_WITH_PATHS = f"""
SELECT id AS file_id, project_id, file_name, status, coalesce(nullif({_sanitize_name("file_name")}, ''), 'file') AS safe_name,
       folder || '/' || safe_name AS path
FROM catalog_files JOIN ({_PROJECT_FOLDERS}) USING (project_id)
"""

LANDING_PATHS = (
    f"SELECT file_id, project_id, safe_name, path FROM ({_FILES_WITH_PATHS})"
)

PATH_COLLISIONS = f"""
SELECT path, count(*) AS files, count(DISTINCT project_id) AS projects, count(DISTINCT file_name) AS names,
       min(file_id) AS first_file_id
FROM ({_FILES_WITH_PATHS}) GROUP BY path HAVING count(*) > 1
"""

_DISK_STATES = f"""
SELECT file_id, project_id, status, path, length,
       CASE WHEN length IS NULL THEN 'absent' WHEN length <= 0 THEN 'empty' WHEN {_is_web_page("content")} THEN 'html'
            ELSE 'landed' END AS state
FROM ({_FILES_WITH_PATHS}) LEFT JOIN landed_files USING (path)
"""

ALREADY_LANDED = f"SELECT file_id, path, state, length FROM ({_DISK_STATES})"

LANDED_FILE_VALIDATE = f"""
SELECT path, length,
       CASE WHEN {_is_html("content")} THEN 'html'
            WHEN ends_with(path, '.xml') AND NOT {_starts("content", "<")} THEN 'bad_xml'
            WHEN ends_with(path, '.zip') AND NOT {_starts("content", "PK")} THEN 'bad_zip'
            WHEN length > {_MAX_FILE_BYTES} THEN 'too_large' WHEN length = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM landed_files
"""

STATUS_DISK_RECONCILE = f"""
WITH states AS ({_DISK_STATES})
SELECT path, file_id, status, if(state = 'absent', 'missing', 'bad_content') AS finding, length
FROM states WHERE status = 'SUCCEEDED' AND state != 'landed'
UNION ALL
SELECT path, file_id, status, 'unrecorded', length
FROM states WHERE status IS DISTINCT FROM 'SUCCEEDED' AND state = 'landed'
UNION ALL
SELECT path, NULL, NULL, 'stray', length FROM landed_files WHERE path NOT IN (SELECT path FROM states)
"""

REGISTER_FILES_JOB = f"""
WITH strays AS (
    SELECT regexp_extract(path, '(?s)(.*)/', 1) AS folder, regexp_extract(path, '[^/]*$') AS file_name
    FROM ({LANDED_FILE_VALIDATE})
    WHERE verdict IN ('ok', 'too_large') AND path NOT IN (SELECT path FROM ({_FILES_WITH_PATHS}))
)
SELECT (SELECT coalesce(max(id), 0) FROM catalog_files) + row_number() OVER (ORDER BY min(project_id), file_name) AS id,
       min(project_id) AS project_id, file_name, {extension("file_name")} AS file_type, 'SUCCEEDED' AS status
FROM strays JOIN ({_PROJECT_FOLDERS}) USING (folder)
WHERE file_name != '' AND file_name = {_sanitize_name("file_name")}
    AND {extension("file_name")} NOT IN ('tmp', 'part', 'partial', 'crdownload')
GROUP BY folder, file_name
"""

SETTLE_MANUAL_DOWNLOADS_JOB = f"""
SELECT file_id, project_id, path, length, verdict, status AS old_status,
       if(verdict IN ('ok', 'too_large'), 'SUCCEEDED', status) AS new_status
FROM ({_FILES_WITH_PATHS}) JOIN ({LANDED_FILE_VALIDATE}) USING (path)
WHERE status IN ('FAILED_LOGIN_REQUIRED', 'FAILED_TOO_LARGE')
"""

RESUME_DOWNLOADS_JOB = f"""
WITH latest AS (
    SELECT file_id, max(download_id) AS latest_id, arg_max(status, download_id) AS outcome
    FROM ({DOWNLOAD_OUTCOMES}) GROUP BY file_id
)
SELECT file_id, project_id, path, status AS old_status,
       if(state = 'landed', 'SUCCEEDED', coalesce(outcome, status)) AS new_status,
       CASE WHEN state = 'landed' THEN 'disk' WHEN latest_id IS NULL THEN 'none' ELSE 'download' END AS decided_by,
       if(state = 'landed', NULL, latest_id) AS download_id
FROM ({_DISK_STATES}) LEFT JOIN latest USING (file_id)
WHERE status NOT IN ('SUCCEEDED', 'FAILED_LOGIN_REQUIRED', 'FAILED_TOO_LARGE')
"""

LOGIN_REDIRECT_AUDIT = f"""
SELECT source, regexp_extract(url, '://([^/:?#]*)', 1) AS host, count(*) AS attempts,
       count(*) FILTER (final_url IS DISTINCT FROM file_url) AS redirected,
       count(*) FILTER (regexp_matches(url, 'login|signin|auth')) AS flagged,
       count(*) FILTER (regexp_matches(url, 'login|signin|auth')
           AND NOT list_has_any(regexp_extract_all(url, '[a-z]+'), ['login', 'signin', 'auth'])) AS doubtful
FROM (SELECT *, lower(final_url) AS url FROM ({DISTINCT_ATTEMPTS}) WHERE method != 'POST' AND final_url IS NOT NULL)
GROUP BY 1, 2
"""

TOKEN_OUTAGES = f"""
WITH tries AS (
    SELECT source, download_id, http_status, epoch_us(started_at) // 3600000000 AS slot FROM ({DISTINCT_ATTEMPTS})
), bad_hours AS (
    SELECT source, slot, slot - row_number() OVER (PARTITION BY source ORDER BY slot) AS outage
    FROM tries GROUP BY source, slot
    HAVING count(*) FILTER (http_status = 401) >= greatest(3, count(*) / 2)
)
SELECT source, to_timestamp(min(slot) * 3600) AS outage_start, to_timestamp((max(slot) + 1) * 3600) AS outage_end,
       count(*) AS attempts, count(*) FILTER (http_status = 401) AS refused,
       count(DISTINCT download_id) FILTER (http_status = 401) AS downloads
FROM tries JOIN bad_hours USING (source, slot) GROUP BY source, outage
"""

TOKEN_OUTAGE_RECOVERY = f"""
WITH requests AS (
    SELECT download_id, project_folder, file_name FROM fetch_log
    QUALIFY row_number() OVER (PARTITION BY download_id ORDER BY attempt) = 1
), never_obtained AS (
    SELECT project_folder, file_name, max(download_id) AS download_id
    FROM ({DOWNLOAD_OUTCOMES}) JOIN requests USING (download_id)
    GROUP BY source, project_folder, file_name HAVING NOT bool_or(status = 'SUCCEEDED')
), refusals AS (
    SELECT download_id, epoch_us(started_at) AS moment FROM ({_DECIDING_ATTEMPTS})
    WHERE verdict = 'FAILED_LOGIN_REQUIRED' AND http_status = 401
)
SELECT source, project_folder, file_name, download_id, file_id, file_url, referrer_url, outage_start
FROM never_obtained JOIN ({DOWNLOAD_OUTCOMES}) USING (download_id) JOIN refusals USING (download_id)
JOIN ({TOKEN_OUTAGES}) USING (source) WHERE moment >= epoch_us(outage_start) AND moment < epoch_us(outage_end)
"""

OVERSIZE_FILES = f"""
SELECT source, project_folder, file_name, count(*) AS downloads, max(download_id) AS last_download_id,
       max(try_cast(content_length AS BIGINT)) FILTER ({_DECLARED_SIZE} > {_MAX_FILE_BYTES}) AS declared_bytes,
       coalesce(sum(bytes_read), 0)::BIGINT AS wasted_bytes
FROM ({_DECIDING_ATTEMPTS}) WHERE verdict = 'FAILED_TOO_LARGE' GROUP BY 1, 2, 3
"""

STORAGE_USAGE = """
SELECT array_to_string(parts[1:depth], '/') AS folder, depth::INT AS depth, count(*) AS files,
       sum(length)::BIGINT AS total_bytes, first(path ORDER BY length DESC, path) AS largest_path,
       max(modified_at) AS last_modified_at
FROM (SELECT *, unnest(range(1, len(parts))) AS depth FROM (SELECT *, split(path, '/') AS parts FROM landed_files))
GROUP BY 1, 2
"""
