"""Threshold-based text quality rules, compiled into one projection of built-in functions."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import WORD_CHAR


class QualityRule(NamedTuple):
    """A document fails if the measure is below `low` or above `high`. A null measure passes."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    QualityRule("length", low=50),
    QualityRule("word_length", low=3, high=10),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("exclamation_ratio", high=0.25),
    QualityRule("stop_word_ratio", low=0.05),
    QualityRule("repeat_ratio", high=0.5),
    QualityRule("duplicate_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.3),
)

# Maps supported language codes to the names of MLlib's built-in stop word lists.
STOP_WORD_LISTS = {"en": "english", "fr": "french", "de": "german", "es": "spanish"}

# Stripped from both ends of a word before the stop word lookup.
_EDGE_PUNCTUATION = ".,;:!?¿¡()[]\"'“”‘’„«»…"

# SQL for the measures that rules can reference. A ratio is null when its denominator is zero.
MEASURES = {
    "length": "n_words",
    "word_length": "try_divide(word_chars, n_words)",
    "symbol_ratio": "try_divide(n_symbols, n_words)",
    "exclamation_ratio": "try_divide(n_exclamations, n_words)",
    "stop_word_ratio": "try_divide(n_stop_words, n_words)",
    "repeat_ratio": "try_divide(n_repeat_words, n_words)",
    "duplicate_line_ratio": "try_divide(n_dup_lines, n_lines)",
    "bullet_line_ratio": "try_divide(n_bullet_lines, n_lines)",
    "ellipsis_line_ratio": "try_divide(n_ellipsis_lines, n_lines)",
}

# Sort each text's word trigrams so duplicates are adjacent, which avoids quadratic comparisons.
_SORTED_TRIGRAMS_SQL = """sort_array(CAST(arrays_zip(
    slice(words, 1, n_windows), slice(words, 2, n_windows), slice(words, 3, n_windows),
    slice(sequence(0, n_windows), 1, n_windows)
) AS array<struct<a string, b string, c string, start int>>))"""

_REPEATED_WORDS_SQL = """array_distinct(flatten(transform(
    filter(
        slice(sequence(0, size(windows)), 2, greatest(size(windows) - 1, 0)),
        i -> windows[i].c = windows[i - 1].c
            AND windows[i].b = windows[i - 1].b
            AND windows[i].a = windows[i - 1].a),
    i -> concat(
        sequence(windows[i].start, windows[i].start + 2),
        sequence(windows[i - 1].start, windows[i - 1].start + 2)))))"""


def _sql_in_list(values: Sequence[str]) -> str:
    quoted = [
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    ]
    return f"({', '.join(quoted) or 'NULL'})"


def _counts(stop_word_lists: Mapping[str, str]) -> dict[str, str]:
    word_lists = map(StopWordsRemover.loadDefaultStopWords, stop_word_lists.values())
    stop_words = _sql_in_list(sorted(set().union(*word_lists)))
    punctuation = _sql_in_list([_EDGE_PUNCTUATION])
    return {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "octet_length(text) - octet_length(regexp_replace(text, '[#*$%&|<>]+', ''))",
        "n_exclamations": "octet_length(text) - octet_length(replace(text, '!'))",
        "n_stop_words": f"""IF(lang NOT IN {_sql_in_list(list(stop_word_lists))}, NULL,
            size(filter(words, word -> btrim(lower(word), {punctuation}) IN {stop_words})))""",
        "n_repeat_words": f"size({_REPEATED_WORDS_SQL})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 1) IN ('-', '*', '•')))",
        "n_ellipsis_lines": """size(filter(lines,
            line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))""",
    }


def _rule_violation(rule: QualityRule) -> Column:
    if rule.measure not in MEASURES:
        raise ValueError(
            f"no such measure: {rule.measure}; there are {', '.join(MEASURES)}"
        )
    value = F.expr(MEASURES[rule.measure])
    return F.when((value < F.lit(rule.low)) | (value > F.lit(rule.high)), rule.measure)


def _apply_quality_rules(
    docs: DataFrame,
    passthrough_col: Column,
    rules: Sequence[QualityRule],
    stop_word_lists: Mapping[str, str],
) -> DataFrame:
    """Return `passthrough_col`, all counts and measures, ``failed_rules`` and ``kept``."""
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parsed = (
        docs.select(
            passthrough_col, lang.cast("string").alias("lang"), text.alias("text")
        )
        .withColumn("words", F.regexp_extract_all("text", F.lit(f"{WORD_CHAR}+"), 0))
        .withColumn("n_windows", F.expr("greatest(size(words) - 2, 0)"))
        .withColumn("windows", F.expr(_SORTED_TRIGRAMS_SQL))
        .withColumn(
            "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_CHAR))
        )
    )
    # Predicate pushdown duplicates a column's expression at every reference. The inline() generator
    # blocks pushdown, so each count is computed once regardless of downstream filters.
    counts_sql = ", ".join(
        f"bigint({sql}) AS {name}" for name, sql in _counts(stop_word_lists).items()
    )
    with_counts = parsed.selectExpr(
        parsed.columns[0], f"inline(array(struct({counts_sql})))"
    )
    failed_rules = F.array_compact(F.array(*map(_rule_violation, rules))).cast(
        "array<string>"
    )
    measures = [F.expr(sql).alias(name) for name, sql in MEASURES.items()]
    result_cols = [
        failed_rules.alias("failed_rules"),
        (F.size(failed_rules) == 0).alias("kept"),
    ]
    return with_counts.select("*", *measures, *result_cols)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_word_lists: Mapping[str, str] = STOP_WORD_LISTS,
) -> DataFrame:
    """Compute quality measures for each full ``text`` and evaluate the rules, without a shuffle.

    Returns each row's ``doc_id``, counts, `MEASURES`, ``failed_rules`` and ``kept``. Only lines
    containing a word are counted, and a line is a duplicate if it equals an earlier one. Repeated
    words are those in a trigram that occurs more than once. Stop word matching ignores case and
    surrounding punctuation, and is skipped if the optional ``lang`` has no stop word list.

    A null text is treated as empty: its counts are 0 and its ratios null. Thresholds are inclusive.
    Rows are evaluated independently, regardless of ids or duplicates. A very long text requires an
    in-memory sort of its trigrams. Other columns are ignored. Empty input gives empty output.
    """
    return _apply_quality_rules(docs, F.col("doc_id"), rules, stop_word_lists)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_word_lists: Mapping[str, str] = STOP_WORD_LISTS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    evaluated = _apply_quality_rules(
        docs, F.struct("*").alias("row"), rules, stop_word_lists
    )
    return evaluated.filter("kept").select("row.*")
