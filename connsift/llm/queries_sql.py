"""Brute-force DuckDB reference queries for the corpus jobs that produce exact results."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

SHINGLE_CLASSES = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
starts AS (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 2, 2))) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM starts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY 1, 2
"""

BENCHMARK_OVERLAP = f"""
WITH
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
item_starts AS (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items WHERE width > 0),
windows AS (SELECT item_id, words[place:place + width - 1] AS spelled FROM item_starts),
split AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
widths AS (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_starts)) AS width FROM split),
starts AS (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM widths),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM starts JOIN windows ON spelled = words[place:place + width - 1]),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS ids FROM hits GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
"""
