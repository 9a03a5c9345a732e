"""Independent DuckDB reference queries for the corpus jobs, run over the input tables."""


def _clean_text_sql(text: str) -> str:
    ascii_only = rf"regexp_replace(strip_accents({text}), '[^\x00-\x7F]', '', 'g')"
    raw_tokens = rf"regexp_split_to_array(lower({ascii_only}), '[\x09-\x0D\x1C-\x20]+')"
    tokens = f"[regexp_replace(piece, '[^a-z0-9]', '', 'g') FOR piece IN {raw_tokens}]"
    alpha_tokens = (
        f"[token FOR token IN {tokens} IF regexp_full_match(token, '[a-z]+')]"
    )
    return f"coalesce(array_to_string({alpha_tokens}, ' '), '')"


def _split_chars_sql(text: str) -> str:
    return f"regexp_extract_all({text}, '(?s).')"


def _split_words_sql(text: str) -> str:
    return rf"regexp_extract_all({text}, '[^ \t\n]+')"


SENTENCE_PAIRS = """
SELECT line_no, corpus, split_part(line_text, chr(9), 1) AS source,
       split_part(line_text, chr(9), 2) AS target
FROM corpus_lines WHERE contains(line_text, chr(9))"""

CLEAN_SENTENCE_PAIRS = f"""
SELECT line_no, corpus, {_clean_text_sql("source")} AS source, {_clean_text_sql("target")} AS target
FROM ({SENTENCE_PAIRS})"""

ALIGNED_CORPORA = f"""
WITH firsts AS (
    SELECT *, count(*) OVER copies AS lines FROM ({SENTENCE_PAIRS})
    WINDOW copies AS (PARTITION BY corpus, source) QUALIFY line_no = min(line_no) OVER copies)
SELECT source, a.line_no AS line_no_a, a.target AS target_a, a.lines AS lines_a,
       b.line_no AS line_no_b, b.target AS target_b, b.lines AS lines_b
FROM firsts AS a JOIN firsts AS b USING (source) WHERE a.corpus = 'a' AND b.corpus = 'b'"""

FIRST_TRANSLATIONS = f"SELECT * EXCLUDE (lines_a, lines_b) FROM ({ALIGNED_CORPORA})"

NUMBERED_SENTENCES = f"""
SELECT row_number() OVER (ORDER BY raw.source) - 1 AS row_no,
       if(row_no < 4 * count(*) OVER () // 5, 'train', 'valid') AS split,
       raw.source AS raw_source, line_no_a, line_no_b, {_clean_text_sql("raw.source")} AS source,
       {_clean_text_sql("raw.target_a")} AS target_a, {_clean_text_sql("raw.target_b")} AS target_b
FROM ({ALIGNED_CORPORA}) AS raw"""

FIRST_ALIGNED_PAIRS = f"""
SELECT row_no, raw_source, source, target_a, target_b
FROM ({NUMBERED_SENTENCES}) WHERE row_no < 40000"""

_TOKENIZED_TEXTS = f"""
SELECT row_no, split, side, {_split_chars_sql("text")} AS tokens
FROM (SELECT row_no, split, unnest(['source', 'a', 'b']) AS side,
             unnest([source, chr(9) || target_a || chr(10), chr(9) || target_b || chr(10)]) AS text
      FROM ({NUMBERED_SENTENCES}))"""

CHAR_VOCABULARIES = f"""
SELECT side, token,
       (row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, min([row_no, place])))::INT
       AS token_id, count(*) AS freq
FROM (SELECT *, unnest(range(len(tokens))) AS place, unnest(tokens) AS token FROM ({_TOKENIZED_TEXTS}))
GROUP BY side, token"""

CORPUS_SHAPE_PROFILE = f"""
SELECT side, count(*) AS n_texts, max(len(tokens))::INT AS max_length,
       sum(len(tokens))::BIGINT AS total_chars,
       list_unique(flatten(list(tokens)))::INT + 1 AS vocab_size,
       n_texts * max_length - total_chars AS padding_cells,
       n_texts * max_length * vocab_size AS one_hot_cells
FROM ({_TOKENIZED_TEXTS}) GROUP BY side"""

_ALPHABETS = f"""
SELECT side, max_length, vocab_size, list(token ORDER BY token_id) AS symbols
FROM ({CORPUS_SHAPE_PROFILE}) LEFT JOIN ({CHAR_VOCABULARIES}) USING (side) GROUP BY ALL"""

_ENCODED = f"""
SELECT row_no, split, side, vocab_size,
       list_resize([list_position(symbols, token) FOR token IN tokens], max_length, 0) AS ids
FROM ({_TOKENIZED_TEXTS}) JOIN ({_ALPHABETS}) USING (side)"""

TRANSLATION_DATASET = f"""
WITH encoded AS MATERIALIZED ({_ENCODED})
SELECT row_no, s.split, s.ids AS enc_in, a.ids AS dec_in_a, a.ids[2:] || [0] AS dec_out_a,
       b.ids AS dec_in_b, b.ids[2:] || [0] AS dec_out_b
FROM encoded AS s JOIN encoded AS a USING (row_no) JOIN encoded AS b USING (row_no)
WHERE s.side = 'source' AND a.side = 'a' AND b.side = 'b'"""

ONE_HOT_SEQUENCES = f"""
SELECT row_no, [[(id = hot)::TINYINT FOR hot IN range(vocab_size)] FOR id IN ids] AS enc_one_hot
FROM ({_ENCODED}) WHERE side = 'source'"""

ENCODED_REQUESTS = f"""
SELECT request_id,
       list_resize([list_position(symbols, c) FOR c IN known[n_cut + 1:]], max_length, 0) AS ids,
       (len(tokens) - len(known))::INT AS n_unknown, n_cut,
       coalesce(array_to_string(known[n_cut + 1:], ''), '') AS decoded
FROM (SELECT *, [c FOR c IN tokens IF list_contains(symbols, c)] AS known,
             greatest(len(known) - max_length, 0)::INT AS n_cut
      FROM (SELECT DISTINCT request_id, 'source' AS side,
                   {_split_chars_sql("lower(coalesce(source_text, ''))")} AS tokens FROM translation_log)
      JOIN ({_ALPHABETS}) USING (side))"""

CLEAN_REQUESTS = f"""
SELECT DISTINCT request_id, {_clean_text_sql("source_text")} AS source
FROM translation_log WHERE source_text IS NOT NULL"""

_MATCHED_REPLIES = f"""
SELECT request_id, system_name, corpus, if(corpus = 'a', line_no_a, line_no_b) AS line_no,
       if(corpus = 'a', target_a, target_b) AS reference, hypothesis
FROM (SELECT DISTINCT * FROM translation_log WHERE hypothesis IS NOT NULL AND corpus IN ('a', 'b'))
JOIN ({NUMBERED_SENTENCES}) ON source = source_text"""


def _bleu_sql(reference: str, hypothesis: str) -> str:
    """Build a query for the BLEU of each ``matched`` row by exploding token lists into n-grams."""
    return f"""
        WITH orders AS (
            SELECT request_id, line_no, {reference} AS r, {hypothesis} AS h,
                   unnest([1, 2, 3, 4]) AS n FROM matched
        ), grams AS (
            SELECT request_id, line_no, n, true AS wanted,
                   unnest([h[i:i + n - 1] FOR i IN range(1, len(h) - n + 2)]) AS gram FROM orders
            UNION ALL
            SELECT request_id, line_no, n, false,
                   unnest([r[i:i + n - 1] FOR i IN range(1, len(r) - n + 2)]) FROM orders
        ), found AS (
            SELECT request_id, line_no, n, sum(clipped) AS matches
            FROM (SELECT request_id, line_no, n, gram,
                         least(count(*) FILTER (wanted), count(*) FILTER (NOT wanted)) AS clipped
                  FROM grams GROUP BY ALL)
            GROUP BY ALL
        )
        SELECT request_id, line_no,
               pow(product(coalesce(matches, 0) / greatest(len(h) - n + 1, 1)), 0.25)
               * any_value(least(1, exp(1 - len(r) / greatest(len(h), 1)))) AS bleu
        FROM orders LEFT JOIN found USING (request_id, line_no, n) GROUP BY request_id, line_no"""


_CHAR_BLEU = _bleu_sql(_split_chars_sql("reference"), _split_chars_sql("hypothesis"))
_WORD_BLEU = _bleu_sql(_split_words_sql("reference"), _split_words_sql("hypothesis"))

SENTENCE_BLEU_SCORES = f"""
WITH matched AS MATERIALIZED ({_MATCHED_REPLIES})
SELECT request_id, line_no, reference, bleu
FROM matched JOIN ({_CHAR_BLEU}) USING (request_id, line_no)"""

TRANSLATION_SYSTEM_SCORES = f"""
WITH matched AS MATERIALIZED ({_MATCHED_REPLIES})
SELECT system_name, corpus, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (line_no IS NOT NULL) AS scored_requests,
       count(line_no) AS scored_pairs,
       count(*) FILTER ({_split_words_sql("reference")} = {_split_words_sql("hypothesis")}) AS exact_pairs,
       avg(chars.bleu) AS char_bleu, avg(words.bleu) AS word_bleu
FROM (SELECT DISTINCT request_id, system_name, corpus FROM translation_log
      WHERE corpus IN ('a', 'b'))
LEFT JOIN matched USING (request_id, system_name, corpus)
LEFT JOIN ({_CHAR_BLEU}) AS chars USING (request_id, line_no)
LEFT JOIN ({_WORD_BLEU}) AS words USING (request_id, line_no)
GROUP BY system_name, corpus"""
