"""Wrappers: union-free regular expressions over tokens (Crescenzi, Mecca and Merialdo, 2001).

Each page starts as its own wrapper. Aligning two wrappers produces one that matches the pages of
both: a term found in only one becomes optional, or repeated if it is another instance of a nearby
term.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count
from typing import NamedTuple

from millrace.llm.html.tokens import CLOSE, HEADING_TAGS, LINK, TEXT

PAGE, GROUP = "#page", "#group"

# Labels that are inherently repeatable, so they are folded without needing an alignment mismatch.
BODY_TEXT_LABELS = HEADING_TAGS - {"h1"} | {
    TEXT,
    LINK,
    "p",
    "pre",
    "blockquote",
    "li",
    "dt",
    "dd",
}

# Minimum number of similar terms that is also treated as a repeated list.
_LIST_LENGTH = 8

# Base alignment score for a pair of terms with the same label, added to their similarity.
_PAIR_SCORE = 0.1

# Above this many comparisons, use sparse alignment instead of a full dynamic programming table.
_MAX_COMPARISONS = 100_000
# Sparse alignment compares a term with this many candidates on each side of its relative position.
_ALIGNMENT_BAND = 8


class SlotUsage(NamedTuple):
    """Counts of pages, texts, distinct texts and characters for a slot."""

    pages: int = 0
    texts: int = 0
    distinct: int = 0
    chars: int = 0


@dataclass(frozen=True, eq=False)
class Term:
    """An element, a repeated `GROUP` or a text slot. `blocks` indexes the page texts in the slot."""

    label: str
    body: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    usage: SlotUsage = SlotUsage()
    blocks: tuple[int, ...] = ()

    @cached_property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    @cached_property
    def children(self) -> tuple["Term", ...]:
        """The body with each group flattened into its members."""
        return tuple(member for term in self.body for member in _group_members(term))

    @cached_property
    def paths(self) -> frozenset[str]:
        """The label path to each descendant slot."""
        if self.label in (TEXT, LINK):
            return frozenset([""])
        return frozenset(
            f"{child.label}/{path}" for child in self.children for path in child.paths
        )

    @property
    def shape(self) -> tuple[str, frozenset[str]]:
        return self.label, self.paths

    @cached_property
    def size(self) -> int:
        return 1 + sum(term.size for term in self.body)

    def slots(self, ancestors: tuple["Term", ...] = ()) -> Iterator[tuple["Term", ...]]:
        """Yield the path of terms from this term to each descendant slot."""
        if self.label in (TEXT, LINK):
            yield *ancestors, self
        for child in self.children:
            yield from child.slots((*ancestors, self))

    def with_usage(self, usages: Iterator[SlotUsage]) -> "Term":
        """Return a copy with `usages` assigned to the slots, in `slots` order."""
        if self.label in (TEXT, LINK):
            return replace(self, usage=next(usages))
        return replace(self, body=tuple(term.with_usage(usages) for term in self.body))

    def __str__(self) -> str:
        inner = f"({' '.join(map(str, self.body))})" if self.body else ""
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"{'' if self.label == GROUP else self.label}{inner}{quantifier}"


def to_json(wrapper: Term) -> str:
    def encode_term(term: Term) -> list:
        return [
            term.label,
            term.body,
            int(term.optional),
            int(term.repeated),
            term.usage,
        ]

    return json.dumps(wrapper, default=encode_term, separators=(",", ":"))


def from_json(text: str) -> Term:
    def decode_term(
        label: str, body: list, optional: int, repeated: int, usage: list
    ) -> Term:
        terms = tuple(decode_term(*fields) for fields in body)
        return Term(label, terms, bool(optional), bool(repeated), SlotUsage(*usage))

    return decode_term(*json.loads(text))


def _group_members(term: Term) -> tuple[Term, ...]:
    return term.body if term.label == GROUP else (term,)


def _similarity(left: Term, right: Term) -> float:
    intersection_size = len(left.paths & right.paths)
    union_size = len(left.paths) + len(right.paths) - intersection_size
    return intersection_size / union_size if union_size else 1.0


def are_similar(left: Term, right: Term) -> bool:
    """Return whether two terms can be instances of the same repeated term."""
    return left.label == right.label and (
        left.tag in BODY_TEXT_LABELS or _similarity(left, right) > 0.5
    )


def _find_match_candidates(
    left: Sequence[Term], right: Sequence[Term]
) -> dict[int, list[int]]:
    """Map left indices to a band of right indices, matching by shape and falling back to label."""
    shared_shapes = {term.shape for term in left} & {term.shape for term in right}
    positions_by_key = defaultdict(lambda: ([], []))
    for side, terms in enumerate((left, right)):
        for pos, term in enumerate(terms):
            if term.label != GROUP:
                positions_by_key[
                    term.shape if term.shape in shared_shapes else term.label
                ][side].append(pos)
    return {
        pos: right_positions[
            max(center - _ALIGNMENT_BAND, 0) : center + _ALIGNMENT_BAND + 1
        ]
        for left_positions, right_positions in positions_by_key.values()
        for rank, pos in enumerate(left_positions)
        for center in [rank * len(right_positions) // len(left_positions)]
    }


def _align_sparse(
    left: Sequence[Term], right: Sequence[Term]
) -> Iterator[tuple[Term, ...]]:
    """Yield the best alignment restricted to `_find_match_candidates` (Jacobson and Vo, 1992).

    `tree` is a Fenwick tree over the suffixes of `right`. Each node holds a score and a linked list
    of its pairs. An unmatched term becomes optional and keeps all its texts.
    """
    candidates = _find_match_candidates(left, right)
    tree = [(0.0, None)] * (len(right) + 1)

    def query_suffix_max(j: int) -> tuple[float, tuple | None]:
        best, node = tree[0], len(right) - j
        while node:
            best = tree[node] if tree[node][0] > best[0] else best
            node -= node & -node
        return best

    for i in range(len(left) - 1, -1, -1):
        for j in candidates.get(i, ()):
            score, tail = query_suffix_max(j + 1)
            score = score + _PAIR_SCORE + _similarity(left[i], right[j])
            chain, node = (score, (i, j, tail)), len(right) - j
            while node < len(tree) and chain[0] >= tree[node][0]:
                tree[node] = chain
                node += node & -node

    pairs = query_suffix_max(0)[1]
    next_i = 0
    next_j = 0
    while pairs:
        i, j, pairs = pairs
        yield from zip([*left[next_i:i], *right[next_j:j]])
        yield left[i], right[j]
        next_i, next_j = i + 1, j + 1
    yield from zip([*left[next_i:], *right[next_j:]])


def _align_terms(
    left: Sequence[Term], right: Sequence[Term]
) -> Iterator[tuple[Term, ...]]:
    """Yield same-label pairs in order, maximizing similarity, and unmatched terms as 1-tuples."""
    if len(left) * len(right) > _MAX_COMPARISONS:
        yield from _align_sparse(left, right)
        return
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    matches = set()
    for i in range(len(left) - 1, -1, -1):
        for j in range(len(right) - 1, -1, -1):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if left[i].label == right[j].label != GROUP:
                score = (
                    scores[i + 1][j + 1] + _PAIR_SCORE + _similarity(left[i], right[j])
                )
                if score >= scores[i][j]:
                    scores[i][j] = score
                    matches.add((i, j))
    i = j = 0
    while i < len(left) or j < len(right):
        take_left = i < len(left) and (
            (i, j) in matches or scores[i][j] == scores[i + 1][j]
        )
        take_right = (i, j) in matches or not take_left
        yield *left[i : i + take_left], *right[j : j + take_right]
        i, j = i + take_left, j + take_right


def _group_similar_terms(terms: Sequence[Term]) -> list[list[tuple[int, Term]]]:
    """Cluster terms and group members by similarity into lists of (position, term).

    Similar terms share over half of their paths, so only the rarer half needs an index lookup.
    """
    clusters, inverted_index = [], defaultdict(list)
    for pos, term in enumerate(terms):
        for member in _group_members(term):
            paths = [None] if member.tag in BODY_TEXT_LABELS else member.paths or [None]
            posting_lists = sorted(
                (inverted_index[member.label, path] for path in paths), key=len
            )
            candidates = sorted(
                set().union(*posting_lists[: (len(posting_lists) + 1) // 2])
            )
            cluster_id = next(
                (i for i in candidates if are_similar(clusters[i][0][1], member)),
                len(clusters),
            )
            if cluster_id == len(clusters):
                clusters.append([])
                for posting_list in posting_lists:
                    posting_list.append(cluster_id)
            clusters[cluster_id].append((pos, member))
    return clusters


def _merge_instances(terms: Sequence[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return generalise(
        _merge_instances(terms[:mid]), _merge_instances(terms[mid:]), True
    )


def _build_repeated_term(terms: Sequence[Term]) -> Term:
    """Build ``a+`` from instances of one term, or ``(a? b?)+`` from instances of several."""
    members = [
        _merge_instances([member for _, member in cluster])
        for cluster in _group_similar_terms(terms)
    ]
    if len(members) == 1:
        return replace(
            members[0], optional=all(term.optional for term in terms), repeated=True
        )
    return Term(
        GROUP,
        tuple(replace(member, optional=True) for member in members),
        repeated=True,
    )


def _fold_repeats(terms: Sequence[Term]) -> tuple[Term, ...]:
    """Fold the span from a variable-count term's first to last instance into one repeated term."""
    if len(terms) < 2:
        return tuple(terms)
    span_ends = list(range(len(terms)))
    for cluster in _group_similar_terms(terms):
        (first, representative), (last, _) = cluster[0], cluster[-1]
        has_variable_count = any(
            member.optional or member.repeated for _, member in cluster
        )
        if (
            has_variable_count
            or representative.tag in BODY_TEXT_LABELS
            or len(cluster) >= _LIST_LENGTH
        ):
            span_ends[first] = max(span_ends[first], last)
    folded, start, end = [], 0, 0
    for pos, term in enumerate(terms):
        end = max(end, span_ends[pos])
        if pos == end:
            folded.append(
                _build_repeated_term(terms[start : end + 1]) if start < end else term
            )
            start = pos + 1
    return tuple(folded)


def refolded(term: Term) -> Term:
    """Merge the instances of terms that were found to repeat after the wrapper was built."""
    body = tuple(map(refolded, term.body))
    return replace(term, body=body if term.label == GROUP else _fold_repeats(body))


def generalise(left: Term, right: Term, same_pages: bool = False) -> Term:
    """Merge two same-label terms into one that matches both and combines their usage counts."""
    body = [
        (
            generalise(*pair, same_pages)
            if len(pair) == 2
            else replace(pair[0], optional=True)
        )
        for pair in _align_terms(left.body, right.body)
    ]
    usage = SlotUsage(*map(sum, zip(left.usage, right.usage)))
    if same_pages:
        usage = usage._replace(pages=max(left.usage.pages, right.usage.pages))
    optional = left.optional or right.optional
    repeated = left.repeated or right.repeated
    return Term(
        left.label,
        _fold_repeats(body),
        optional,
        repeated,
        usage,
        left.blocks + right.blocks,
    )


def outline(tokens: Sequence[str]) -> Term:
    """Build a single page's wrapper, with block indices in its slots. Empty elements are dropped."""
    stack, block_ids = [(PAGE, [])], count()
    for token in tokens:
        if token in (TEXT, LINK):
            stack[-1][1].append(Term(token, blocks=(next(block_ids),)))
        elif token != CLOSE:
            stack.append((token, []))
        else:
            label, body = stack.pop()
            stack[-1][1].extend([Term(label, _fold_repeats(body))] if body else [])
    return Term(PAGE, _fold_repeats(stack[0][1]))
