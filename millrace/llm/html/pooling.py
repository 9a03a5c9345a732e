"""Pool the structure and usage statistics that a host's wrappers learned from their own pages.

Terms are grouped by a hash of their location, so no task has to hold all of a host's wrappers.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow import ddl_to_arrow_schema
from millrace.llm.html.article import is_record
from millrace.llm.html.tokens import LINK, TEXT
from millrace.llm.html.wrappers import (
    GROUP,
    BODY_TEXT_LABELS,
    Term,
    SlotUsage,
    from_json,
    refolded,
    to_json,
)
from millrace.llm.words import slice_by_bytes
from millrace.operators.joins import HotKeys
from millrace.sources.workspace import materialize

_BODY_TEXT_LABELS = BODY_TEXT_LABELS | {"ul", "ol", "dl"}


def _hash_location(*components) -> int:
    return xxhash.xxh3_64_intdigest(repr(components).encode()) >> 1


def _iter_term_locations(wrapper: Term) -> Iterator[tuple[Term, int, int]]:
    """Yield each term, the hash of its label path, and its ordinal among terms with that path."""
    path_counts = Counter()

    def walk(term: Term, above: int) -> Iterator[tuple[Term, int, int]]:
        path_hash = _hash_location(above, term.label)
        path_counts[path_hash] += 1
        yield term, path_hash, path_counts[path_hash]
        for child in term.children:
            yield from walk(child, path_hash)

    return walk(wrapper, 0)


def _iter_body_text_paths(wrapper: Term) -> Iterator[tuple]:
    """Yield each container's location and the paths of its body text (paragraphs, lists, etc.)."""
    for term, path_hash, ordinal in _iter_term_locations(wrapper):
        if term.label not in _BODY_TEXT_LABELS:
            paths = (path.split("/")[:-1] for path in term.paths)
            yield _hash_location(path_hash, ordinal), sorted(
                filter(_BODY_TEXT_LABELS.issuperset, paths)
            )


def _insert_path(term: Term, path: list[str]) -> Term:
    """Return the term with a slot at `path`, adding any missing terms as optional."""
    if not path:
        return term
    body = list(term.body)
    for index, child in enumerate(body):
        if child.label == GROUP and any(
            member.label == path[0] for member in child.body
        ):
            body[index] = _insert_path(child, path)
            break
        if child.label == path[0]:
            body[index] = _insert_path(child, path[1:])
            break
    else:
        body.append(_insert_path(Term(path[0], optional=True), path[1:]))
    return replace(term, body=tuple(body))


def _with_body_text_paths(term: Term, paths: Iterator[list[list[str]]]) -> Term:
    term_paths = (
        [] if term.label == GROUP or term.label in _BODY_TEXT_LABELS else next(paths)
    )
    body = tuple(_with_body_text_paths(child, paths) for child in term.body)
    return reduce(_insert_path, term_paths, replace(term, body=body))


def _iter_repeat_stats(term: Term, above: int = 0) -> Iterator[tuple]:
    """Yield each term's location, repeat flag, and sibling counts by label and by shape."""
    label_counts = Counter(child.label for child in term.children)
    shape_counts = Counter((child.label, child.paths) for child in term.children)
    for child in term.children:
        path_hash = _hash_location(above, child.label)
        counts = label_counts[child.label], shape_counts[child.label, child.paths]
        yield _hash_location(path_hash, sorted(child.paths)), child.repeated, *counts
        yield from _iter_repeat_stats(child, path_hash)


def _with_repeat_flags(wrapper: Term, flags: Iterator[list[bool]]) -> Term:
    def apply_flags(term: Term) -> Term:
        repeated, count_varies = (True, False) if term.label == GROUP else next(flags)
        body = tuple(map(apply_flags, term.body))
        return replace(
            term, body=body, optional=term.optional or count_varies, repeated=repeated
        )

    return refolded(replace(wrapper, body=tuple(map(apply_flags, wrapper.body))))


def _iter_slot_usages(wrapper: Term) -> Iterator[tuple]:
    """Yield each slot's location and usage counts."""
    for term, path_hash, ordinal in _iter_term_locations(wrapper):
        if term.label in (TEXT, LINK):
            yield _hash_location(path_hash, ordinal), *term.usage


def _with_slot_usages(wrapper: Term, sums: Iterator[list[int]]) -> Term:
    return wrapper.with_usage(SlotUsage(*usage) for usage in sums)


def _find_record_list(term: Term) -> Term | None:
    """Return the first record list under a term, nested in its intermediate ancestors."""
    for child in term.children:
        if is_record(child) or child.repeated and child.tag == "div":
            return replace(child, optional=True)
        if nested := _find_record_list(child):
            return Term(child.label, (nested,), optional=True)
    return None


def _iter_record_lists(wrapper: Term) -> Iterator[tuple]:
    """Yield each term's location and its first record list as JSON, or None if it has none."""
    for term, path_hash, ordinal in _iter_term_locations(wrapper):
        record_list = _find_record_list(term)
        yield _hash_location(path_hash, ordinal), record_list and to_json(record_list)


def _with_record_lists(term: Term, examples: Iterator[str | None]) -> Term:
    """Add an example record list to each term that only has one in other wrappers.

    This keeps a comment section recognisable in a wrapper whose own pages have no comments.
    """
    example = None if term.label == GROUP else next(examples)
    term = replace(
        term, body=tuple(_with_record_lists(child, examples) for child in term.body)
    )
    if example and not _find_record_list(term):
        return replace(term, body=(*term.body, from_json(example)))
    return term


def _aggregate_and_apply(
    wrappers: DataFrame,
    extract_fn: Callable[[Term], Iterator[tuple]],
    fields_ddl: str,
    agg_expr: str,
    update_fn: Callable[[Term, Iterator], Term],
) -> DataFrame:
    """Aggregate per-location statistics across each host's wrappers and apply the results.

    `extract_fn` yields a location hash followed by values matching `fields_ddl`. These are
    aggregated by host and location with `agg_expr`, and passed to `update_fn` in the same order.
    """
    stats_ddl = (
        f"host string, part bigint, places array<struct<place bigint, {fields_ddl}>>"
    )
    schema = ddl_to_arrow_schema(stats_ddl)

    def extract_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[span]
            for batch in batches
            for span in slice_by_bytes(batch["wrapper"])
        ):
            stats = [
                list(extract_fn(from_json(wrapper_json)))
                for wrapper_json in rows["wrapper"].to_pylist()
            ]
            yield pa.record_batch([rows["host"], rows["part"], stats], schema=schema)

    def update_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[span]
            for batch in batches
            for span in slice_by_bytes(batch["wrapper"])
        ):
            pairs = zip(rows["wrapper"].to_pylist(), rows["shared"].to_pylist())
            updated = [
                to_json(update_fn(from_json(wrapper_json), iter(stats)))
                for wrapper_json, stats in pairs
            ]
            yield rows.select(["host", "part"]).append_column(
                "wrapper", pa.array(updated)
            )

    key = ["host", "place"]
    wrapper_stats = wrappers.mapInArrow(extract_stats, stats_ddl)
    exploded = wrapper_stats.select("host", "part", F.posexplode("places"))
    location_stats = materialize(exploded.select("host", "part", "pos", "col.*"))
    totals = location_stats.groupBy(*key).agg(F.expr(agg_expr).alias("total"))
    joined = HotKeys.of(location_stats, *key, salt_by="part").join(
        location_stats, totals, key
    )
    ordered_totals = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    pooled_stats = joined.groupBy("host", "part").agg(ordered_totals.alias("shared"))
    wrappers_with_stats = wrappers.join(pooled_stats.hint("merge"), ["host", "part"])
    return materialize(
        wrappers_with_stats.mapInArrow(
            update_wrappers, "host string, part bigint, wrapper string"
        )
    )


def pool_wrapper_stats(wrappers: DataFrame) -> DataFrame:
    """Update the ``wrapper`` of each ``host`` and ``part`` with host-wide statistics.

    Each container gets the union of its body text paths across wrappers, and an example of its
    records. A term is marked as repeated if it repeats in any wrapper, or if its instance count
    varies between them. Usage is summed per slot. Wrappers with no slots are dropped.
    """
    paths_expr = "array_sort(array_distinct(flatten(collect_set(paths))))"
    fields_ddl = "paths array<array<string>>"
    wrappers = _aggregate_and_apply(
        wrappers, _iter_body_text_paths, fields_ddl, paths_expr, _with_body_text_paths
    )

    flags_expr = (
        "array(any(repeated), max(twins) > 1 AND min(namesakes) < max(namesakes))"
    )
    fields_ddl = "repeated boolean, namesakes int, twins int"
    wrappers = _aggregate_and_apply(
        wrappers, _iter_repeat_stats, fields_ddl, flags_expr, _with_repeat_flags
    )

    sums_expr = ", ".join(f"sum(`{name}`)" for name in SlotUsage._fields)
    fields_ddl = ", ".join(f"`{name}` bigint" for name in SlotUsage._fields)
    wrappers = _aggregate_and_apply(
        wrappers,
        _iter_slot_usages,
        fields_ddl,
        f"array({sums_expr})",
        _with_slot_usages,
    )

    shortest_example_expr = (
        "min_by(example, struct(example IS NULL, length(example), example))"
    )
    return _aggregate_and_apply(
        wrappers,
        _iter_record_lists,
        "example string",
        shortest_example_expr,
        _with_record_lists,
    )
