"""DuckDB reference SQL for some corpus queries. Expects a `documents` view with unique ids."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

COMMON_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS position FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
common AS (
    SELECT line_key, true AS is_common FROM keyed WHERE line_key != ''
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(is_common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (is_common IS NULL), ''))
        AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key) GROUP BY doc_id"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS parts FROM documents),
words AS (
    SELECT doc_id, unnest(parts) AS word, unnest(range(len(parts))) AS position, len(parts) AS n
    FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY position
        ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM words),
judged AS (
    SELECT *, position + 50 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows),
covered AS (
    SELECT doc_id, word, position, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY position
        ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS is_removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
