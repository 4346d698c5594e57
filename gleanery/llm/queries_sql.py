"""Reference implementations of the training-data queries that can be expressed in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE starts AS (
    SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS place
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents)
    WHERE len(words) > 0
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles
    FROM (
        SELECT DISTINCT doc_id, concat_ws(' ', words[place], words[place + 1], words[place + 2]) AS shingle FROM starts
    )
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, n_shingles FROM shingles) USING (doc_id) GROUP BY 1, 2
"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS} FROM documents
), items AS (
    SELECT *, least(len(words), 10) AS width, unnest(range(1, greatest(len(words) - 8, 2))) AS opening
    FROM (SELECT item_id::VARCHAR AS item_id, {_WORDS} FROM benchmark) WHERE len(words) > 0
), runs AS (
    SELECT doc_id, place, word, string_agg(word || ' ', '') OVER ten_words AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ten_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM (SELECT item_id, width, array_to_string(words[opening:opening + 9], ' ') AS phrase FROM items)
    JOIN runs ON word = split_part(phrase, ' ', 1) AND starts_with(ahead, phrase || ' ')
), summaries AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, summaries.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN summaries USING (doc_id)
"""
