"""Independent DuckDB reference queries for the word jobs, run over the input tables."""

_STOP_WORDS = """('a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'in', 'is', 'it', 'of',
    'on', 'that', 'the', 'this', 'to', 'was', 'with')"""

_SINGULAR = """CASE
    WHEN word = 'men' THEN 'man' WHEN word = 'women' THEN 'woman'
    WHEN word = 'children' THEN 'child' WHEN word = 'feet' THEN 'foot'
    WHEN word = 'mice' THEN 'mouse'
    WHEN length(word) <= 3 OR regexp_matches(word, '(ss|us|is)$') THEN word
    WHEN word LIKE '%ies' THEN word[:-4] || 'y'
    WHEN regexp_matches(word, '(ss|sh|ch|x)es$') THEN word[:-3]
    WHEN word LIKE '%s' THEN word[:-2] ELSE word END"""


def _split_words_sql(text: str) -> str:
    without_punctuation = rf"regexp_replace(coalesce({text}, ''), '[\pP\pS]', '', 'g')"
    return rf"regexp_extract_all({without_punctuation}, '[^\pZ\x09-\x0D\x85]+')"


def _rank_words_sql(occurrences: str) -> str:
    """Build a query that ranks distinct words by descending frequency, then first occurrence."""
    return f"""
        SELECT word, (row_number() OVER (ORDER BY count(*) DESC, min([doc_id, place])))::INT
               AS word_id, count(*) AS freq
        FROM {occurrences} GROUP BY word"""


def _spelling_corrections_sql(ranked_words: str) -> str:
    """Build a query that joins words on the prefix and suffix around a single-character edit."""
    return f"""
        WITH edits AS MATERIALIZED (
            SELECT word, word_id, left(word, cut) AS head, substr(word, cut + gap + 1) AS tail
            FROM (SELECT *, unnest([0, 1]) AS gap
                  FROM (SELECT *, unnest(range(length(word) + 1)) AS cut FROM {ranked_words})))
        SELECT u.word, count(DISTINCT k.word)::INT AS n_candidates,
               arg_min(k.word, k.word_id) AS correction
        FROM edits AS u JOIN edits AS k USING (head, tail)
        WHERE u.word_id > 10000 AND k.word_id <= 10000 GROUP BY u.word"""


DOCUMENT_WORD_TOKENS = f"""
SELECT doc_id, [lower(word) FOR word IN cased] AS tokens, cased AS cased_tokens,
       len(cased)::INT AS n_tokens
FROM (SELECT doc_id, {_split_words_sql("text")} AS cased FROM documents)"""

WORD_OCCURRENCES = f"""
SELECT doc_id, unnest(range(n_tokens)) AS place, unnest(tokens) AS word
FROM ({DOCUMENT_WORD_TOKENS})"""

STOP_WORD_REMOVAL = f"""
SELECT doc_id, kept AS tokens, (n_tokens - len(kept))::INT AS n_removed
FROM (SELECT *, [word FOR word IN tokens IF word NOT IN {_STOP_WORDS}] AS kept
      FROM ({DOCUMENT_WORD_TOKENS}))"""

SINGULAR_WORD_FORMS = f"""
SELECT *, (sum(freq) OVER (PARTITION BY singular))::BIGINT AS singular_freq
FROM (SELECT word, {_SINGULAR} AS singular, count(*) AS freq
      FROM ({WORD_OCCURRENCES}) GROUP BY word)"""

WORD_VOCABULARY = f"""
SELECT *, sum(freq) OVER (ORDER BY word_id) / sum(freq) OVER () AS coverage
FROM ({_rank_words_sql(f"({WORD_OCCURRENCES})")}) QUALIFY word_id <= 10000"""

SPELLING_CORRECTIONS = f"""
WITH ranked AS MATERIALIZED ({_rank_words_sql(f"({WORD_OCCURRENCES})")})
SELECT word, freq, coalesce(n_candidates, 0) AS n_candidates, correction
FROM ranked LEFT JOIN ({_spelling_corrections_sql("ranked")}) USING (word) WHERE word_id > 10000"""

WORD_SEQUENCES = f"""
WITH content AS MATERIALIZED (
    FROM (SELECT doc_id, place, {_SINGULAR} AS word FROM ({WORD_OCCURRENCES}))
    WHERE word NOT IN {_STOP_WORDS}
), ranked AS MATERIALIZED ({_rank_words_sql("content")}
), corrected AS MATERIALIZED (
    SELECT doc_id, place, coalesce(correction, word) AS word
    FROM content LEFT JOIN ({_spelling_corrections_sql("ranked")}) USING (word)
), encoded AS (
    SELECT doc_id, count(word_id)::INT AS n_ids, (count(word) - count(word_id))::INT AS n_unknown,
           coalesce(list(word_id ORDER BY place) FILTER (word_id IS NOT NULL), []) AS ids
    FROM documents LEFT JOIN corrected USING (doc_id)
    LEFT JOIN (FROM ({_rank_words_sql("corrected")}) WHERE word_id <= 10000) USING (word) GROUP BY doc_id
)
SELECT doc_id, n_ids, n_unknown, list_resize(ids[greatest(n_ids - 199, 1):], 200, 0) AS ids
FROM encoded"""

SOURCE_SENTENCE_WORDS = f"""
SELECT line_no, {_split_words_sql("lower(split_part(line_text, chr(9), 1))")} AS tokens
FROM corpus_lines WHERE contains(line_text, chr(9))"""

EMBEDDED_SENTENCES = f"""
WITH sentences AS ({SOURCE_SENTENCE_WORDS}), found AS (
    SELECT line_no, list(embedding ORDER BY place) AS vectors
    FROM (SELECT line_no, unnest(range(len(tokens))) AS place, unnest(tokens) AS word
          FROM sentences)
    JOIN word_vectors USING (word) GROUP BY line_no)
SELECT line_no, len(tokens)::INT AS n_tokens,
       (len(tokens) - coalesce(len(vectors), 0))::INT AS n_missing, coalesce(vectors, []) AS vectors
FROM sentences LEFT JOIN found USING (line_no)"""
