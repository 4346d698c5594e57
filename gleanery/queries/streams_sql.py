"""DuckDB reference SQL for the streaming query results after all input has been processed."""

from gleanery.queries.catalog_sql import STATUS_UPSERT
from gleanery.queries.downloads_sql import DISTINCT_ATTEMPTS, DOWNLOAD_OUTCOMES
from gleanery.queries.text_sql import VALID_STATUSES

STREAM_DOWNLOAD_OUTCOMES = (
    f"SELECT download_id, status, deciding_attempt, attempts FROM ({DOWNLOAD_OUTCOMES})"
)

STREAM_STATUS_COUNTS = f"""
SELECT repository_id, if(status IN {VALID_STATUSES}, status, 'INVALID') AS status, count(*) AS files,
       count(last_seq) AS updated_files
FROM ({STATUS_UPSERT}) JOIN catalog_projects p ON p.id = project_id GROUP BY 1, 2
"""

STREAM_RATE_LIMIT_WINDOWS = f"""
SELECT source, to_timestamp((epoch_us(started_at) // 900000000 - back) * 900) AS window_start, count(*) AS attempts,
       count(*) FILTER (http_status = 429) AS rate_limited, count(*) FILTER (http_status = 503) AS unavailable,
       count(*) FILTER (net_error) AS net_errors, coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read,
       count(*) FILTER (http_status = 429) / count(*) AS limited_share
FROM (SELECT *, unnest(range(4)) AS back FROM ({DISTINCT_ATTEMPTS})) GROUP BY 1, 2
"""

STREAM_DOWNLOAD_SESSIONS = f"""
WITH gaps AS (
    SELECT *, epoch_us(started_at) - lag(epoch_us(started_at))
                  OVER (PARTITION BY source, project_folder ORDER BY started_at) AS gap
    FROM ({DISTINCT_ATTEMPTS})
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > 600000000) OVER (PARTITION BY source, project_folder ORDER BY started_at) AS sitting
    FROM gaps
)
SELECT source, project_folder, min(started_at) AS session_start, max(started_at) AS session_end, count(*) AS attempts,
       count(*) FILTER (net_error OR coalesce(http_status, 400) >= 400) AS failures,
       coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read
FROM numbered GROUP BY source, project_folder, sitting
"""

STREAM_UNRECORDED_DOWNLOADS = """
SELECT DISTINCT download_id, file_id, source, started_at FROM fetch_log a
WHERE attempt = 1 AND file_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM status_updates u
    WHERE u.file_id = a.file_id AND epoch_us(updated_at) - epoch_us(started_at) BETWEEN 0 AND 900000000
)
"""
