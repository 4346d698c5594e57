"""DuckDB reference SQL for the search queries."""

from gleanery.queries.text_sql import to_absolute_url, extension, words
from gleanery.vocabulary import OPEN_LICENSE_TOKENS, SEARCH_TERMS


def _text(json_expr: str, path: str) -> str:
    return f"coalesce(json_extract_string({json_expr}, '{path}'), '')"


def _link(json_expr: str, relation: str, parent_path: str = "$") -> str:
    return to_absolute_url(_text(json_expr, f'{parent_path}._links."{relation}".href'))


def _first_non_empty(*exprs: str) -> str:
    return "coalesce(" + "".join(f"nullif({expr}, ''), " for expr in exprs) + "'')"


def _join_if_array(path: str, element_expr: str) -> str:
    array_expr = f"list_transform(json_extract(dataset, '{path}[*]'), lambda item: {element_expr})"
    return f"""CASE json_type(dataset, '{path}') WHEN 'ARRAY' THEN coalesce(array_to_string({array_expr}, '; '), '')
               ELSE {_text("dataset", path)} END"""


_JSON_BODY = "CASE WHEN json_valid(body) THEN body END"
_AUTHOR = f"trim({_text('item', '$.lastName')} || ', ' || {_text('item', '$.firstName')}, ', ')"
_LATEST_VERSION_PATH = '$._embedded."stash:versions"[0]'

_HITS = f"""
WITH answers AS (
    SELECT *, json_extract({_JSON_BODY}, '$._embedded."stash:datasets"[*]') AS datasets
    FROM search_pages WHERE http_status < 400
    QUALIFY row_number() OVER (PARTITION BY search_id, page ORDER BY attempt) = 1
), elements AS (
    SELECT search_id, page, query_string, fetched_at,
           unnest(datasets) AS dataset, generate_subscripts(datasets, 1)::INT AS position
    FROM answers
)
SELECT *, {_text("dataset", "$.identifier")} AS identifier, {_text("dataset", "$.title")} AS title,
       CASE json_type(dataset, '$.license')
           WHEN 'OBJECT' THEN {_first_non_empty(_text("dataset", "$.license.uri"), _text("dataset", "$.license.name"))}
           ELSE {_text("dataset", "$.license")} END AS license
FROM elements WHERE json_type(dataset) = 'OBJECT'
"""

SEARCH_PAGE_INGEST = f"""
SELECT search_id, page, position, query_string, fetched_at, identifier, title, license FROM ({_HITS})
"""

_RECORDS = f"""
SELECT *,
       CASE WHEN starts_with(identifier, 'http')
           THEN replace(replace(identifier, 'https://doi.example/', ''), 'http://doi.example/', '')
           ELSE identifier END AS doi,
       coalesce({_link("dataset", "self")}, {to_absolute_url("identifier", "https://doi.example/")}, '') AS source_url,
       {_first_non_empty(_text("dataset", "$.abstract"), _text("dataset", "$.description"))} AS description,
       {_first_non_empty(_text("dataset", "$.publicationDate"), _text("dataset", "$.lastModificationDate"))} AS publication_date,
       {_join_if_array("$.authors", _AUTHOR)} AS authors,
       {_join_if_array("$.keywords", _text("item", "$"))} AS keywords,
       {_join_if_array("$.fieldOfScience", _text("item", "$"))} AS subject_area,
       CASE WHEN starts_with(license, 'http') THEN license ELSE '' END AS license_url,
       list_filter({list(OPEN_LICENSE_TOKENS)}, lambda part: contains(lower(license), part))[1] AS token
FROM ({_HITS})
"""

SEARCH_PROJECT_NORMALIZE = f"""
SELECT search_id, page, position, doi, source_url, title, description, publication_date, authors, keywords,
       subject_area, license, license_url
FROM ({_RECORDS})
"""

OPEN_LICENSE_FILTER = f"""
SELECT search_id, page, position, identifier, license, token FROM ({_RECORDS}) WHERE token IS NOT NULL
"""

SEARCH_PAGE_CUTOFF = f"""
WITH counts AS (
    SELECT search_id, page, count(*) AS hits, count(token) AS accepted FROM ({_RECORDS}) GROUP BY ALL
), pages AS (
    SELECT search_id, page, count(*) FILTER (http_status < 400) AS successes FROM search_pages GROUP BY ALL
), grid AS (
    SELECT search_id, unnest(range(1, 52)) AS page FROM (SELECT DISTINCT search_id FROM search_pages)
), faults AS (
    SELECT search_id, page,
           CASE WHEN page = 51 THEN 'page_limit' WHEN successes IS NULL THEN 'missing' WHEN successes = 0 THEN 'failed'
                WHEN hits IS NULL THEN 'empty' WHEN accepted = 0 THEN 'closed' END AS fault
    FROM grid LEFT JOIN pages USING (search_id, page) LEFT JOIN counts USING (search_id, page)
), stops AS (
    SELECT search_id, (min(page) - 1)::INT AS pages_kept, arg_min(fault, page) AS stop_reason
    FROM faults WHERE fault IS NOT NULL GROUP BY search_id
)
SELECT search_id, pages_kept,
       coalesce(sum(accepted) FILTER (page BETWEEN 1 AND pages_kept), 0)::BIGINT AS hits_kept,
       coalesce(sum(accepted) FILTER (page NOT BETWEEN 1 AND pages_kept), 0)::BIGINT AS hits_discarded,
       stop_reason
FROM stops LEFT JOIN counts USING (search_id) GROUP BY search_id, pages_kept, stop_reason
"""

NEXT_SEARCH_REQUESTS = f"""
WITH tried AS (
    SELECT search_id, page, bool_or(http_status IN (404, 410)) AS is_gone,
           arg_min({_JSON_BODY} IS NULL, attempt) FILTER (http_status < 400) AS is_damaged
    FROM search_pages GROUP BY ALL
), stops AS (
    SELECT search_id, query_string, page,
           CASE WHEN stop_reason = 'empty' AND is_damaged THEN 'restart'
                WHEN stop_reason = 'failed' AND is_gone THEN 'gone'
                WHEN stop_reason IN ('missing', 'failed') THEN stop_reason ELSE 'complete' END AS reason
    FROM (SELECT *, pages_kept + 1 AS page FROM ({SEARCH_PAGE_CUTOFF}))
    JOIN (SELECT DISTINCT search_id, query_string FROM search_pages) USING (search_id)
    LEFT JOIN tried USING (search_id, page)
), due AS (
    SELECT * FROM stops own WHERE reason IN ('missing', 'failed') AND NOT EXISTS (
        SELECT 1 FROM stops WHERE query_string = own.query_string AND search_id > own.search_id AND reason = 'complete'
    )
    UNION ALL
    SELECT NULL, query_string, 1, 'restart' FROM stops
    GROUP BY query_string HAVING arg_max(reason, search_id) = 'restart'
    UNION ALL
    SELECT NULL, term, 1, 'never searched' FROM (SELECT unnest({list(SEARCH_TERMS)}) AS term)
    WHERE term NOT IN (SELECT query_string FROM search_pages)
)
SELECT *,
       concat('https://grove.example/api/v2/search?q=', url_encode(query_string), '&page=', page, '&per_page=20') AS url
FROM due
"""

_KEPT_HITS = f"""
SELECT hit.* FROM ({_RECORDS}) hit JOIN ({SEARCH_PAGE_CUTOFF}) USING (search_id)
WHERE token IS NOT NULL AND page BETWEEN 1 AND pages_kept
"""

_DEDUPLICATED_HITS = f"""
SELECT *, CASE WHEN dataset_key = '' THEN 1 ELSE count(*) OVER (PARTITION BY dataset_key) END AS sightings
FROM (SELECT *, {_first_non_empty("doi", "source_url")} AS dataset_key FROM ({_KEPT_HITS}))
QUALIFY dataset_key = '' OR row_number() OVER (PARTITION BY dataset_key ORDER BY search_id, page, position) = 1
"""

FIRST_SEEN_DEDUP = f"""
SELECT search_id, page, position, query_string, doi, source_url, title, sightings FROM ({_DEDUPLICATED_HITS})
"""

_LATEST_API_RESPONSES = f"""
SELECT url, {_JSON_BODY} AS document FROM api_responses WHERE http_status < 400
QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id DESC) = 1
"""

FILE_LIST_INGEST = f"""
WITH elements AS (
    SELECT url AS list_url, unnest(files) AS file, generate_subscripts(files, 1)::INT AS position
    FROM (SELECT url, json_extract(document, '$._embedded."stash:files"[*]') AS files FROM ({_LATEST_API_RESPONSES}))
), titled AS (
    SELECT *, {_first_non_empty(_text("file", "$.path"), _text("file", "$.name"))} AS file_name FROM elements
)
SELECT list_url, position, file_name, {extension("file_name")} AS file_type,
       coalesce({_link("file", "stash:file-download")}, {_link("file", "stash:download")}, {_link("file", "self")}, '')
           AS file_url
FROM titled WHERE file_name != ''
"""

_DATASETS_AND_POINTERS = f"""
answers AS ({_LATEST_API_RESPONSES}), datasets AS (
    SELECT search_id, page, position, doi,
           {_link("dataset", "stash:files")} AS files_url, {_link("dataset", "stash:version")} AS version_url,
           'https://grove.example/api/v2/datasets/' || url_encode(doi) AS endpoint
    FROM ({_DEDUPLICATED_HITS})
), pointers AS (
    SELECT url, {_link("document", "stash:files")} AS own, {_link("document", "stash:files", _LATEST_VERSION_PATH)} AS newest
    FROM answers
)"""

FILE_LIST_RESOLVE = f"""
WITH {_DATASETS_AND_POINTERS}, resolved AS (
    SELECT search_id, page, position, doi,
           CASE WHEN doi = '' THEN 'none' WHEN by_files.url IS NOT NULL THEN 'files_link'
                WHEN by_version.url IS NOT NULL THEN 'version_link' WHEN by_list.url IS NOT NULL THEN 'version_list'
                WHEN direct.url IS NOT NULL THEN 'direct' ELSE 'none' END AS route,
           CASE WHEN doi != '' THEN coalesce(by_files.url, by_version.url, by_list.url, direct.url) END AS list_url
    FROM datasets
    LEFT JOIN answers by_files ON by_files.url = files_url
    LEFT JOIN pointers one_version ON one_version.url = version_url
    LEFT JOIN answers by_version ON by_version.url = one_version.own
    LEFT JOIN pointers all_versions ON all_versions.url = endpoint || '/versions'
    LEFT JOIN answers by_list ON by_list.url = all_versions.newest
    LEFT JOIN answers direct ON direct.url = endpoint || '/files'
)
SELECT resolved.*, coalesce(files, 0) AS files
FROM resolved LEFT JOIN (SELECT list_url, count(*) AS files FROM ({FILE_LIST_INGEST}) GROUP BY ALL) USING (list_url)
"""

NEXT_FILE_LIST_REQUESTS = f"""
WITH {_DATASETS_AND_POINTERS}, steps AS (
    SELECT search_id, page, position, doi, unnest(range(6)) AS step,
           unnest(['files_link', 'version_link', 'version_link', 'version_list', 'version_list', 'direct']) AS route,
           unnest([files_url, version_url, one_version.own, endpoint || '/versions', all_versions.newest,
                   endpoint || '/files']) AS url
    FROM datasets
    SEMI JOIN (SELECT * FROM ({FILE_LIST_RESOLVE}) WHERE route = 'none') USING (search_id, page, position)
    LEFT JOIN pointers one_version ON one_version.url = version_url
    LEFT JOIN pointers all_versions ON all_versions.url = endpoint || '/versions'
    WHERE doi != ''
), asked AS (
    SELECT *, if(url IN (SELECT url FROM api_responses), 'failed', 'missing') AS reason FROM steps
    WHERE url IS NOT NULL
        AND url NOT IN (SELECT url FROM api_responses WHERE http_status < 400 OR http_status IN (404, 410))
    QUALIFY row_number() OVER (PARTITION BY search_id, page, position ORDER BY reason DESC, step) = 1
)
SELECT url, route, reason, doi, count(*) OVER (PARTITION BY url) AS datasets FROM asked
QUALIFY row_number() OVER (PARTITION BY url ORDER BY search_id, page, position) = 1
"""

FILE_LIST_ALL_PAGES = f"""
WITH RECURSIVE list_pages AS (
    SELECT url, json_type(document) IS NOT DISTINCT FROM 'OBJECT' AS readable, {_link("document", "next")} AS next_url,
           coalesce(files, 0) AS files
    FROM ({_LATEST_API_RESPONSES})
    LEFT JOIN (SELECT list_url AS url, count(*) AS files FROM ({FILE_LIST_INGEST}) GROUP BY ALL) USING (url)
), walk AS (
    SELECT url AS list_url, [url] AS seen, readable, next_url, files, 0::BIGINT AS files_missed
    FROM list_pages WHERE ends_with(url, '/files')
    UNION ALL
    SELECT list_url, list_append(seen, ahead.url), ahead.readable, ahead.next_url, walk.files + ahead.files,
           files_missed + ahead.files
    FROM walk JOIN list_pages ahead ON ahead.url = walk.next_url WHERE NOT list_contains(seen, ahead.url)
)
SELECT list_url,
       CASE WHEN NOT readable THEN 'unreadable' WHEN next_url IS NULL THEN 'complete'
            WHEN list_contains(seen, next_url) THEN 'loop' ELSE 'broken' END AS ending,
       len(seen) AS pages, files, files_missed
FROM walk QUALIFY row_number() OVER (PARTITION BY list_url ORDER BY len(seen) DESC) = 1
"""

SEARCH_TERM_YIELD = f"""
SELECT query_string, searches, requests, coalesce(hits, 0) AS hits, coalesce(open_hits, 0) AS open_hits,
       coalesce(kept, 0) AS kept_hits, coalesce(fresh, 0) AS new_projects, coalesce(fresh, 0) / hit.hits AS new_share
FROM (
    SELECT query_string, count(DISTINCT search_id) AS searches, count(DISTINCT (search_id, page, attempt)) AS requests
    FROM search_pages GROUP BY ALL
)
LEFT JOIN (SELECT query_string, count(*) AS hits, count(token) AS open_hits FROM ({_RECORDS}) GROUP BY ALL) hit
    USING (query_string)
LEFT JOIN (SELECT query_string, count(*) AS kept FROM ({_KEPT_HITS}) GROUP BY ALL) USING (query_string)
LEFT JOIN (SELECT query_string, count(*) AS fresh FROM ({_DEDUPLICATED_HITS}) GROUP BY ALL) USING (query_string)
"""

SEARCH_TERM_OVERLAP = f"""
WITH finds AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS datasets
    FROM (SELECT DISTINCT query_string AS term, identifier FROM ({_HITS}) WHERE identifier != '')
)
SELECT a.term AS term_a, b.term AS term_b, a.datasets AS datasets_a, b.datasets AS datasets_b, count(*) AS shared,
       count(*) / (a.datasets + b.datasets - count(*)) AS jaccard
FROM finds a JOIN finds b ON a.identifier = b.identifier AND a.term < b.term
GROUP BY a.term, b.term, a.datasets, b.datasets
"""

CATALOG_TERM_SEARCH = f"""
WITH terms AS (
    SELECT DISTINCT query_string AS term, array_to_string({words("query_string")}, ' ') AS phrase FROM search_pages
), texts AS (
    SELECT project_id, field, ' ' || array_to_string({words("text")}, ' ') || ' ' AS spaced FROM (
        SELECT id AS project_id, 'title' AS field, title AS text FROM catalog_projects
        UNION ALL SELECT id, 'description', description FROM catalog_projects
        UNION ALL SELECT project_id, 'keyword', keyword FROM catalog_keywords
        WHERE project_id IN (SELECT id FROM catalog_projects)
    )
)
SELECT term, project_id, bool_or(field = 'title') AS in_title, bool_or(field = 'description') AS in_description,
       bool_or(field = 'keyword') AS in_keywords
FROM terms JOIN texts ON phrase != '' AND contains(spaced, ' ' || phrase || ' ') GROUP BY ALL
"""
