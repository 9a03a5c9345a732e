"""Independent DuckDB SQL reference implementations that the tests compare job output against."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
      FROM documents)
WINDOW copies AS (PARTITION BY content)"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
), places AS (
    SELECT row_no, coalesce(doc_id, 9223372036854775807) AS owner, unnest(words) AS word,
           unnest(range(len(words))) AS place,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS run
    FROM docs
), starts AS (
    SELECT row_no, place, word,
           run IS NOT NULL AND min(owner) OVER (PARTITION BY run) < owner AS repeats
    FROM places
), judged AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM (SELECT row_no, doc_id FROM docs) LEFT JOIN judged USING (row_no) GROUP BY row_no, doc_id"""
