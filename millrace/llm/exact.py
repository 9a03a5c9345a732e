"""Exact deduplication: group by a 128-bit hash, then verify matches byte by byte."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.survivors import mark_survivors, identity, filter_survivors
from millrace.llm.words import WHITESPACE_CHAR
from millrace.operators.joins import broadcast_if_small
from millrace.sources.workspace import materialize

Transform = Callable[[Column], Column]


def squeeze_blanks(text: Column) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips existing single spaces."""
    return F.regexp_replace(
        text, f"{WHITESPACE_CHAR}(?:{WHITESPACE_CHAR}+|(?<! ))", " "
    )


def _md5(content: Column) -> Column:
    return F.unhex(F.md5(content))


def _mark_duplicates(
    docs: DataFrame, normalise: Transform, content_hash: Transform
) -> DataFrame:
    content = normalise(F.coalesce(F.col("text").cast("string"), F.lit("")))
    hashed_docs = docs.select(identity(), content.alias("content")).withColumns(
        {
            "hash": content_hash(F.col("content")),
            "sha256": F.unhex(F.sha2("content", 256)),
        }
    )
    marked_by_hash = materialize(mark_survivors(hashed_docs.drop("content"), "hash"))

    # Only texts that share a hash are compared, and each task deduplicates its own copies first.
    candidate_ids = marked_by_hash.filter("group_size > 1").select("identity")
    candidates = hashed_docs.join(
        broadcast_if_small(candidate_ids), "identity", "left_semi"
    )
    distinct_counts = (
        candidates.select("hash", "content").distinct().groupBy("hash").count()
    )
    collisions = materialize(distinct_counts.filter("count > 1").select("hash"))
    if collisions.isEmpty():
        return marked_by_hash
    collisions = broadcast_if_small(collisions)
    marked_by_content = mark_survivors(
        candidates.join(collisions, "hash", "left_semi"), "content", narrow=False
    )
    return marked_by_hash.join(collisions, "hash", "left_anti").unionByName(
        marked_by_content.drop("content")
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Transform = squeeze_blanks,
    content_hash: Transform = _md5,
) -> DataFrame:
    """Group rows whose ``text`` is identical after `normalise`, using only built-in functions.

    Returns each row's ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``,
    ``kept`` and the ``text_sha256`` of the normalised text. Hash collisions never merge different
    texts.

    Exactly one row per group is kept, even if the smallest id is duplicated. Null ids sort last,
    and a null text is treated as empty. Very long texts are hashed in full and shuffled only if
    another text has the same hash. Other columns are ignored, and empty input gives empty output.
    """
    return _mark_duplicates(docs, normalise, content_hash).selectExpr(
        "identity.doc_id",
        "keep_id",
        "group_size",
        "kept",
        "lower(hex(sha256)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Transform = squeeze_blanks,
    content_hash: Transform = _md5,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns."""
    return filter_survivors(docs, _mark_duplicates(docs, normalise, content_hash))
