"""Brute-force DuckDB reference SQL giving the exact expected results for ``queries.py``."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS n FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item, n,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
            AS w
    FROM items WHERE n > 0),
texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM texts),
ahead AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM places),
candidates AS (
    SELECT doc_id, i, n, array_to_string(words[1:n], ' ') AS w
    FROM ahead, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, item, unnest(range(i, i + n)) AS i FROM candidates JOIN windows USING (n, w)),
totals AS (
    SELECT doc_id, count(DISTINCT i) AS hit, list_sort(list_distinct(list(item))) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

NEAR_COPY_LINK_COUNTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words, least(len(words), 5) AS n FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2) IF n > 0
    ]) AS shingles
    FROM texts),
postings AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

NEAR_COPY_GROUPS = f"SELECT * EXCLUDE (n_links) FROM ({NEAR_COPY_LINK_COUNTS})"
