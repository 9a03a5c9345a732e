"""Infer each host's wrappers from all of its pages and apply them to extract the main text."""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow import ddl_to_arrow_schema
from millrace.llm.html.article import select_article_blocks
from millrace.llm.html.pooling import pool_wrapper_stats
from millrace.llm.html.tokens import tokenize_page
from millrace.llm.html.wrappers import (
    Term,
    SlotUsage,
    from_json,
    generalise,
    outline,
    to_json,
)
from millrace.llm.words import slice_by_bytes
from millrace.operators.joins import HotKeys
from millrace.sources.workspace import materialize

# When a wrapper would exceed this size, a new one is started for the same host.
MAX_WRAPPER_TERMS = 2_000

# Wrappers are broadcast up to this total size. Above it, a shuffle join is used.
MAX_BROADCAST_BYTES = 32 * 2**20

# Number of groups per host at each level of the tree aggregation that merges outlines.
_MERGE_GROUP_COUNTS = (1_024, 32, 1)

_OUTLINE_CACHE_SIZE = 512
_WRAPPERS_PER_BATCH = 256

_OUTLINE_SCHEMA = (
    "host string, content bigint, outline string,"
    " blocks array<struct<slot int, hash bigint, chars int>>"
)
_WRAPPER_SCHEMA = (
    "host string, rank bigint, wrapper string, outlines array<bigint>, is_full boolean"
)


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    html = F.col("html").cast("string")
    return pages.select(
        "page_id", "url", F.coalesce(host, F.lit("")).alias("host"), html
    )


def _build_slot_table(
    tokens: tuple[str, ...],
) -> tuple[str, list[tuple[int, int, int]]]:
    """Return a page's outline as JSON, and each block's index, slot and label-path hash."""
    root, block_slots = outline(tokens), []
    for slot, path in enumerate(root.slots()):
        seed = xxhash.xxh3_64_intdigest("/".join(term.label for term in path).encode())
        block_slots += [(block, slot, seed) for block in path[-1].blocks]
    return to_json(root), block_slots


def _extract_outlines(pages: DataFrame) -> DataFrame:
    """Reduce each page to its outline (a single-page wrapper) and a hash and length per block."""
    schema = ddl_to_arrow_schema(_OUTLINE_SCHEMA)

    def outline_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_slot_table = lru_cache(_OUTLINE_CACHE_SIZE)(_build_slot_table)

        def outline_page(html: str | None) -> tuple[str, list]:
            tokens, texts = tokenize_page(html)
            outline_json, block_slots = get_slot_table(tokens)
            return outline_json, [
                (
                    slot,
                    xxhash.xxh3_64_intdigest(texts[block].encode(), seed) >> 1,
                    len(texts[block]),
                )
                for block, slot, seed in block_slots
            ]

        for batch in batches:
            for rows in (batch[span] for span in slice_by_bytes(batch["html"])):
                outline_columns = zip(*map(outline_page, rows["html"].to_pylist()))
                yield pa.record_batch(
                    [*rows.columns[:2], *map(list, outline_columns)], schema=schema
                )

    content_hash = F.xxhash64("html").alias("content")
    outlines = pages.select("host", content_hash, "html").mapInArrow(
        outline_batches, _OUTLINE_SCHEMA
    )
    return outlines.withColumn("rank", F.xxhash64("outline"))


def _aggregate_outline_samples(outlines: DataFrame) -> DataFrame:
    """Return each host's distinct outlines, with slot usage aggregated over all of its pages.

    Text repeated at the same label path adds to the distinct and character counts only once.
    """
    blocks = outlines.select("host", "rank", F.inline("blocks"))
    first_occurrences = blocks.groupBy("host", "hash").agg(
        F.expr("min(struct(rank, slot, chars)) AS at")
    )
    distinct_counts = first_occurrences.selectExpr(
        "host", "at.rank", "at.slot", "0 texts", "1 fresh", "at.chars"
    )
    counts = distinct_counts.union(
        blocks.selectExpr("host", "rank", "slot", "1", "0", "0")
    )
    sums = F.struct(*[F.sum(name).alias(name) for name in ("texts", "fresh", "chars")])
    slot_totals = counts.groupBy("host", "rank", "slot").agg(sums.alias("sums"))
    ordered_sums = F.sort_array(F.collect_list(F.struct("slot", "sums")))["sums"]
    usage = slot_totals.groupBy("host", "rank").agg(ordered_sums.alias("usage"))
    outline_counts = outlines.groupBy(
        "host", "rank", F.col("outline").alias("wrapper")
    ).count()
    samples = outline_counts.join(usage.hint("merge"), ["host", "rank"])
    return samples.withColumns({"outlines": F.array("rank"), "is_full": F.lit(False)})


def _wrapper_from_row(row: dict) -> Term:
    wrapper = from_json(row["wrapper"])
    if "usage" not in row:
        return wrapper
    return wrapper.with_usage(
        SlotUsage(row["count"], *sums.values()) for sums in row["usage"]
    )


def _build_wrappers(
    rows: Iterable[dict], max_terms: int
) -> Iterator[tuple[Term, list[int], bool]]:
    """Merge the rows into wrappers, yielding ``(wrapper, outline hashes, is_full)`` for each."""
    wrapper, outlines = None, []
    for row in rows:
        sample = _wrapper_from_row(row)
        merged = generalise(wrapper, sample) if wrapper else sample
        if wrapper and merged.size > max(max_terms, wrapper.size, sample.size):
            yield wrapper, outlines, True
            merged, outlines = sample, []
        wrapper = merged
        outlines += row["outlines"]
    yield wrapper, outlines, False


def _merge_samples(samples: DataFrame, groups: int) -> DataFrame:
    """Merge each host's samples sequentially into at most `groups` wrappers, plus any full ones.

    A full wrapper forms its own group in later rounds, so a host's full wrappers stay distributed
    across tasks.
    """
    schema = ddl_to_arrow_schema(_WRAPPER_SCHEMA)
    max_terms = MAX_WRAPPER_TERMS
    key = "host", "group", "is_full"

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in slice_by_bytes(batch["wrapper"])
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        merged_rows = (
            (
                host,
                outlines[0] if is_full else group,
                to_json(wrapper),
                outlines,
                is_full,
            )
            for (host, group, was_full), group_rows in groupby(rows, itemgetter(*key))
            for wrapper, outlines, became_full in _build_wrappers(group_rows, max_terms)
            for is_full in [was_full or became_full]
        )
        for output_rows in batched(merged_rows, _WRAPPERS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*output_rows))), schema=schema)

    group = F.when(F.col("is_full"), F.col("rank")).otherwise(
        F.pmod("rank", F.lit(groups))
    )
    grouped = samples.withColumn("group", group)
    ordered = grouped.repartition("host", "group").sortWithinPartitions(*key, "rank")
    return ordered.mapInArrow(merge_batches, _WRAPPER_SCHEMA)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a JSON ``wrapper`` for each ``host`` from all its pages, in deterministic hash order.

    Pages with identical outlines form one sample, and a host's samples are merged by tree
    aggregation. A host that exceeds `MAX_WRAPPER_TERMS` has multiple rows, and each of its outline
    hashes appears in the JSON ``outlines`` column of exactly one of them.
    """
    samples = _aggregate_outline_samples(
        materialize(_extract_outlines(_with_host(pages)).drop("content"))
    )
    merged = reduce(_merge_samples, _MERGE_GROUP_COUNTS, samples)
    return materialize(
        merged.select("host", "wrapper", F.to_json("outlines").alias("outlines"))
    )


def _route_pages_to_wrappers(
    pages: DataFrame, wrappers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``content``-to-``part`` mapping and all parts, for hosts with multiple wrappers.

    An outline not covered by any wrapper, e.g. from a later crawl, becomes a new part with no
    usage statistics yet.
    """
    join_key = ["host", "rank"]
    outlines = materialize(
        _extract_outlines(pages).drop("blocks").dropDuplicates(["host", "content"])
    )
    ranks = F.from_json("outlines", "array<bigint>")
    parts = wrappers.withColumn("part", ranks[0])
    known_outlines = parts.select("host", "part", F.explode(ranks).alias("rank"))
    joined = HotKeys.of(outlines, *join_key, salt_by="content").join(
        outlines, known_outlines, join_key
    )
    fallback_expr = "IF(part IS NULL, outline, NULL) wrapper"
    routes = materialize(
        joined.selectExpr("host", "content", fallback_expr, "coalesce(part, rank) part")
    )
    new_parts = (
        routes.filter("wrapper IS NOT NULL")
        .select("host", "part", "wrapper")
        .distinct()
    )
    return routes.drop("wrapper"), pool_wrapper_stats(
        parts.select(*new_parts.columns).union(new_parts)
    )


def _left_join_pages(
    pages: DataFrame, table: DataFrame, key: list[str], broadcast_bytes: int
) -> DataFrame:
    """Left-join `table` to the pages, shuffling them only if it is too large to broadcast."""
    byte_lengths = [
        F.octet_length(F.col(name).cast("string")) for name in table.columns
    ]
    if (table.agg(F.sum(sum(byte_lengths))).first()[0] or 0) <= broadcast_bytes:
        return pages.join(F.broadcast(table), key, "left")
    return HotKeys.of(pages, *key, salt_by="page_id, url").join(pages, table, key)


def _with_wrapper(
    pages: DataFrame, wrappers: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Join each page to its host's ``wrapper``, matching by outline if the host has several."""
    split_hosts = wrappers.groupBy("host").count().filter("count > 1")
    if split_hosts.isEmpty():
        return _left_join_pages(
            pages, wrappers.select("host", "wrapper"), ["host"], broadcast_bytes
        )
    split_hosts = materialize(split_hosts.select("host"))
    routes, parts = _route_pages_to_wrappers(
        *(df.join(split_hosts, "host", "semi") for df in (pages, wrappers))
    )
    unsplit_wrappers = wrappers.join(split_hosts, "host", "anti").selectExpr(
        "host", "0L part", "wrapper"
    )
    hashed = pages.withColumn("content", F.xxhash64("html"))
    routed = _left_join_pages(
        hashed, routes, ["host", "content"], broadcast_bytes
    ).fillna(0, "part")
    return _left_join_pages(
        routed, unsplit_wrappers.union(parts), ["host", "part"], broadcast_bytes
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` from its full ``html``.

    Wrappers are inferred from `pages`, unless `wrappers` from an earlier crawl are provided.
    Blocks keep their order and are joined with newlines; ``<br>`` ends a block.

    Hidden elements, controls and elements named as boilerplate are removed at any depth. Where
    nesting exceeds 60 levels, the middle levels retain only landmark and boilerplate elements; the
    content of other elements there is attributed to their parent.

    Headings, lists and tables inside the article are kept regardless of the host's page count. A
    paragraph in the article is dropped as a static notice if it mostly repeats on the host's other
    pages, which takes at least three pages to detect.

    Null or empty HTML, or a page with only boilerplate, produces empty text. Pages with a null URL
    are treated as one host. A page whose host has no wrapper uses its own outline instead.
    Duplicate rows and null ids are preserved. Other columns are ignored, and empty input produces
    empty output.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    joined = _with_wrapper(_with_host(pages), wrappers, broadcast_bytes)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memoize = lru_cache(_OUTLINE_CACHE_SIZE)
        parse_wrapper = memoize(from_json)
        get_outline = memoize(outline)

        @memoize
        def align_wrapper(wrapper: str | None, tokens: tuple[str, ...]) -> Term:
            return (
                generalise(parse_wrapper(wrapper), get_outline(tokens))
                if wrapper
                else get_outline(tokens)
            )

        def extract_text(wrapper: pa.Scalar, html: pa.Scalar) -> str:
            tokens, texts = tokenize_page(html.as_py())
            blocks = select_article_blocks(
                align_wrapper(wrapper.as_py(), tokens), texts
            )
            return "\n".join([texts[block] for block in blocks])

        for batch in batches:
            for rows in (batch[span] for span in slice_by_bytes(batch["html"])):
                texts = pa.array(
                    map(extract_text, rows["wrapper"], rows["html"]), pa.string()
                )
                yield rows.select(["page_id", "url"]).append_column("text", texts)

    typed = joined.selectExpr(
        "bigint(page_id) page_id", "string(url) url", "wrapper", "html"
    )
    return typed.mapInArrow(extract_batches, "page_id bigint, url string, text string")
