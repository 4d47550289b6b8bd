"""Brute-force DuckDB SQL reference queries for the exact corpus reports. Assumes small tables with unique ids."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(table: str, key: str, n: int) -> str:
    """Build SQL returning each word's position (``place``) and the n-gram of up to ``n`` words it starts (``run``)."""
    return f"""
    SELECT {key}, n_words, place,
           list(word) OVER (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING) AS run
    FROM (SELECT {key}, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM {table})
    """


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM ({_ngrams_sql("texts", "doc_id", 5)})
    WHERE len(run) = least(n_words, 5)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
intersections AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM intersections JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words FROM benchmark),
item_windows AS (
    SELECT DISTINCT item_id, len(run) AS width, array_to_string(run, ' ') AS phrase
    FROM ({_ngrams_sql("items", "item_id", 10)})
    WHERE len(run) = least(n_words, 10)
),
text_windows AS (
    SELECT doc_id, place, width, array_to_string(run[:width], ' ') AS phrase
    FROM ({_ngrams_sql("texts", "doc_id", 10)}) JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(run)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no
    FROM text_windows JOIN item_windows USING (width, phrase)
),
leaks AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, leaks.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN leaks USING (doc_id)
"""
