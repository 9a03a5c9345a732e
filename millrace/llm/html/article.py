"""Select the wrapper slots that contain a page's article.

A slot's weight is the amount of distinct text it contributes per page of the host, so repeated
template text has almost no weight. The article is the first high-weight container after the
headline. Its headings, lists and tables are kept even if they are identical on every page.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from millrace.llm.html.names import (
    BOILERPLATE_TAGS,
    find_boilerplate_names,
    is_boilerplate_label,
    extract_label_words,
)
from millrace.llm.html.tokens import HEADING_TAGS, LINK, TEXT
from millrace.llm.html.wrappers import BODY_TEXT_LABELS, Term, SlotUsage, are_similar

_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Elements that are part of the body text, and therefore never its container.
_PROSE_LABELS = BODY_TEXT_LABELS | {"h1", "ul", "ol", "dl", "figure", "table", "tr"}
# Elements that structure an article, and the subset that marks rich content such as lists or code.
_CONTENT_LABELS = _PROSE_LABELS | {
    "td",
    "th",
    "caption",
    "figcaption",
    "section",
    "details",
    "summary",
}
_RICH_CONTENT_TAGS = (
    "ul",
    "ol",
    "dl",
    "table",
    "pre",
    "figure",
    "blockquote",
    "summary",
)

# A container is an article candidate if it has at least this fraction of the maximum weight.
_HEAVY_WEIGHT_RATIO = 1 / 3
# Weight multiplier for lists of records, such as comments.
_RECORD_DISCOUNT = 0.2
# A slot is template text if its distinct-text ratio is below this fraction of the article's.
_TEMPLATE_DISTINCT_RATIO = 0.5


class _Slot(NamedTuple):
    """A slot filled by the page, spanning blocks `first` to `last`, at `path` from the root."""

    path: tuple[Term, ...]
    first: int
    last: int
    weight: float
    variety: float

    @classmethod
    def of(cls, path: tuple[Term, ...], texts: Sequence[str]) -> "_Slot":
        blocks, usage = path[-1].blocks, path[-1].usage
        if not usage.pages:
            usage = SlotUsage(1, 1, 1, sum(len(texts[block]) for block in blocks))
        weight = usage.chars / usage.pages
        distinct_ratio = usage.distinct / usage.texts
        return cls(path, min(blocks), max(blocks), weight, distinct_ratio)

    @property
    def is_text(self) -> bool:
        return self.path[-1].label == TEXT

    def within(self, *tags: str) -> bool:
        return any(term.tag in tags for term in self.path)


def _total_text_weight(slots: Sequence[_Slot]) -> float:
    return sum(slot.weight for slot in slots if slot.is_text)


def _is_article_like(element: Term, slots: Sequence[_Slot]) -> bool:
    """Return whether an element is a heading, or mostly distinct prose without any records."""
    if element.tag in HEADING_TAGS:
        return True
    body_slots = [slot for slot in slots if not slot.within(*HEADING_TAGS)] or slots
    varying_slots = [
        slot for slot in body_slots if slot.variety >= _TEMPLATE_DISTINCT_RATIO
    ]
    content_weight = _total_text_weight(
        [slot for slot in varying_slots if slot.path[-2].tag in _CONTENT_LABELS]
    )
    return content_weight > sum(
        slot.weight for slot in body_slots
    ) / 2 and not _contains_records(element)


def _has_boilerplate_name(
    element: Term, slots: Sequence[_Slot], has_article: bool
) -> bool:
    """Return whether an element's tag, class, id or role marks it as boilerplate.

    A keyword within a longer name only counts if the element is outside the article or its
    content is not article-like.
    """
    words = extract_label_words(element.label)
    names = find_boilerplate_names(element.label)
    in_article = slots[0].within("article", "main")
    if not (names - {"header"} if in_article or words & _ARTICLE_KEYWORDS else names):
        return False
    outside_article = has_article and not in_article
    return (
        is_boilerplate_label(element.label)
        or outside_article
        or not _is_article_like(element, slots)
    )


def _drop_boilerplate_slots(slots: list[_Slot]) -> list[_Slot]:
    """Drop elements named as boilerplate, unless they wrap the headline and most of the text."""
    slots_by_element = defaultdict(list)
    for slot in slots:
        for element in slot.path[1:-1]:
            if element.tag in BOILERPLATE_TAGS or element.tag != element.label:
                slots_by_element[element].append(slot)
    total_weight, boilerplate = _total_text_weight(slots), set()
    has_landmark = any(slot.within("h1", "main", "article") for slot in slots)
    has_article = any(slot.within("article") and slot.within("h1") for slot in slots)
    for element, element_slots in slots_by_element.items():
        if _has_boilerplate_name(element, element_slots, has_article):
            if has_landmark:
                wraps_article = (
                    any(s.within("h1", "main") for s in element_slots)
                    and _total_text_weight(element_slots) > total_weight / 2
                )
            else:
                wraps_article = (
                    len(element_slots) > 2
                    and _total_text_weight(element_slots) > 0.9 * total_weight
                )
            boilerplate |= set() if wraps_article else {element}
    return [slot for slot in slots if boilerplate.isdisjoint(slot.path)]


def _container_path(slot: _Slot) -> tuple[Term, ...]:
    """Return the path to the nearest non-prose ancestor that can hold multiple blocks."""
    is_multi_block = False
    for depth in range(len(slot.path) - 1, 0, -1):
        term = slot.path[depth]
        is_multi_block |= len(term.children) > 1
        if (
            is_multi_block
            and term.tag not in _PROSE_LABELS
            or term.tag in ("article", "main")
        ):
            return slot.path[: depth + 1]
        is_multi_block |= term.repeated
    return slot.path[:1]


def is_record(term: Term) -> bool:
    """Return whether a term is a repeated element with multiple fields and no heading.

    A comment with an author and a body is a record. A plain list item of plain paragraphs, code or
    figures is not, as it is treated as a step in the article.
    """
    fields = [child for child in term.children if child.tag not in ("ul", "ol", LINK)]
    labels = {field.label for field in fields}
    is_step = term.label == "li" and (
        _is_rich_content(term) or labels <= _PROSE_LABELS - {TEXT}
    )
    is_repeated_item = (
        term.repeated and term.tag in ("div", "li", "article") and not is_step
    )
    return (
        is_repeated_item
        and len(fields) > 1
        and not {"h1", "h2", "h3"} & {field.tag for field in fields}
    )


def _is_rich_content(term: Term) -> bool:
    """Return whether a term holds code, a table or a figure, directly or via single children."""
    wraps_rich_content = len(term.children) == 1 and _is_rich_content(term.children[0])
    return wraps_rich_content or any(
        child.tag in ("pre", "table", "figure") for child in term.children
    )


def _contains_records(branch: Term) -> bool:
    descendants = {term for path in branch.slots() for term in path[1:]}
    has_repeated_div = any(
        term.repeated and term.tag == "div" and not _is_rich_content(term)
        for term in descendants
    )
    return has_repeated_div or any(map(is_record, [branch, *descendants]))


def _is_mostly_links(branch: Term) -> bool:
    label_counts = [
        (path[-1].label, path[-1].usage.texts or 1) for path in branch.slots()
    ]
    return sum(count if label == LINK else -count for label, count in label_counts) > 0


def _find_core_slot(slots: list[_Slot], headline: _Slot | None) -> _Slot:
    """Return the highest-weight slot in the article's container."""
    slots_by_container = defaultdict(list)
    for slot in slots:
        slots_by_container[_container_path(slot)].append(slot)
    scored = [
        (
            max(members, key=lambda slot: slot.weight),
            _total_text_weight(members) * _RECORD_DISCOUNT**in_record,
        )
        for path, members in slots_by_container.items()
        for in_record in [any(map(is_record, path))]
    ]
    top_slot, max_weight = max(scored, key=lambda pair: pair[1])
    candidates = [
        slot for slot, weight in scored if weight >= _HEAVY_WEIGHT_RATIO * max_weight
    ]
    after_headline = [
        slot for slot in candidates if headline and slot.last >= headline.first
    ]
    return min(after_headline, key=lambda slot: slot.first, default=top_slot)


def _common_prefix_length(left: Sequence[Term], right: Sequence[Term]) -> int:
    return sum(left_term is right_term for left_term, right_term in zip(left, right))


def _is_flat_layout(slots: list[_Slot], core: _Slot, headline: _Slot | None) -> bool:
    """Return whether the core slot's container spans the whole page.

    This is the case if it is the root, or if it contains a menu before the headline.
    """
    container = _container_path(core)
    start = min(core.first, (headline or core).first)
    preceding = [
        slot for slot in slots if slot.last < start and container[-1] in slot.path
    ]
    return len(container) == 1 or not all(slot.is_text for slot in preceding)


def _is_near_core(
    slot: _Slot, core: _Slot, headline: _Slot | None, is_flat: bool
) -> bool:
    """Return whether a slot is in the core's article or container, a similar one, or the lead-in.

    In a flat layout the footer is a sibling of the paragraphs, so only body text may follow them.
    """
    container = _container_path(core)
    depth = _common_prefix_length(slot.path, container)
    if slot is headline or any(term.tag == "article" for term in container[:depth]):
        return True
    branch = slot.path[depth]
    if depth == len(container):
        is_body_text = branch.tag in _PROSE_LABELS or are_similar(
            branch, core.path[depth]
        )
        is_trailing = is_flat and slot.first > core.last and not is_body_text
        return not is_trailing and (
            not headline or slot.last > min(headline.first, core.first - 1)
        )
    core_branch = container[depth]
    if depth == len(container) - 1 and (
        are_similar(branch, core_branch) or branch.tag == core_branch.tag == "section"
    ):
        is_titled_section = (
            branch.tag == "section" and branch.children[0].tag in HEADING_TAGS
        )
        return (
            branch.label == core_branch.label
            or is_titled_section
            and core_branch.children[0].tag in HEADING_TAGS
        )
    follows_headline = headline and slot.last >= headline.first
    if not follows_headline or depth < _common_prefix_length(headline.path, container):
        return False
    is_lead_in = slot.last < core.first and (
        len(branch.paths) == 1 or branch in headline.path
    )
    return is_lead_in or branch.tag in _PROSE_LABELS - {"table", "tr"}


def _find_article_start(
    candidates: list[_Slot], core: _Slot, headline: _Slot | None
) -> int:
    """Return the index of the article's first block.

    This is the first heading in its ``<article>`` element or, without such an element, the
    headline. It is never later than the core slot's first block.
    """
    if core.within("article"):
        titles = [
            slot
            for slot in candidates
            if slot.within("article") and slot.within(*HEADING_TAGS)
        ]
    else:
        titles = [headline] if headline else []
    return min(slot.first for slot in (core, *titles))


def _path_from_common_ancestor(slot: _Slot, core: _Slot) -> tuple[Term, ...]:
    """Return the suffix of a slot's path from where it diverges from the core slot's path."""
    return slot.path[
        min(_common_prefix_length(slot.path, core.path), len(slot.path) - 1) :
    ]


def _is_comment_or_link_list(
    slot: _Slot, core: _Slot, is_enclosed: bool, *predicates: Callable[[Term], bool]
) -> bool:
    """Return whether a slot is in a comment list, or in a link list that is not article content."""
    (contains_records, is_mostly_links), subpath = (
        predicates,
        _path_from_common_ancestor(slot, core),
    )
    if slot.first > core.last and contains_records(subpath[0]):
        return True
    is_content = is_enclosed and all(term.label in _CONTENT_LABELS for term in subpath)
    if slot.is_text or is_content or slot.within("h1"):
        return False
    return is_mostly_links(subpath[0] if len(subpath) > 1 else slot.path[-2])


def _drop_template_slots(
    candidates: list[_Slot], core: _Slot, start: int, is_flat: bool
) -> list[_Slot]:
    """Drop comments, menus and static notices, and any heading followed only by those.

    The article starts at block `start` and, in a flat layout, ends with the core slot. A static
    heading, list or table in that range is kept, unless its own container has no varying text.
    """
    predicates = (cache(_contains_records), cache(_is_mostly_links))
    has_article_tag = core.within("article")

    def is_enclosed(slot: _Slot) -> bool:
        return slot.last >= start and (
            has_article_tag or not is_flat or slot.first <= core.last
        )

    def has_varying_text(slot: _Slot) -> bool:
        return slot.variety >= core.variety * _TEMPLATE_DISTINCT_RATIO

    def is_article_structure(slot: _Slot) -> bool:
        subpath = _path_from_common_ancestor(slot, core)
        is_structural = any(
            term.tag in HEADING_TAGS or term.tag in _RICH_CONTENT_TAGS
            for term in subpath
        )
        is_structural |= subpath[0].tag in ("tr", "td", "th", "li", "dt", "dd")
        is_direct_content = (
            all(term.tag in _CONTENT_LABELS for term in subpath)
            or slot.within("h1")
            and has_article_tag
        )
        return (
            is_structural
            and is_enclosed(slot)
            and (is_direct_content or subpath[0] in varying_branches)
        )

    filtered = [
        slot
        for slot in candidates
        if not _is_comment_or_link_list(slot, core, is_enclosed(slot), *predicates)
    ]
    varying_branches = {
        _path_from_common_ancestor(slot, core)[0]
        for slot in filtered
        if has_varying_text(slot)
    }
    content_slots = [
        slot
        for slot in filtered
        if has_varying_text(slot) or is_article_structure(slot)
    ]
    content_end = max(
        slot.last
        for slot in content_slots
        if slot is core or not slot.within(*HEADING_TAGS - {"h1"})
    )
    candidates_end = max(slot.last for slot in candidates)
    return [
        slot
        for slot in content_slots
        if slot.first <= content_end or slot.last == candidates_end
    ]


def select_article_blocks(aligned_wrapper: Term, texts: Sequence[str]) -> list[int]:
    """Return the indices of the article's text blocks, given a wrapper aligned with the page."""
    filled_slots = [
        _Slot.of(path, texts) for path in aligned_wrapper.slots() if path[-1].blocks
    ]
    slots = _drop_boilerplate_slots(filled_slots)
    text_slots = [slot for slot in slots if slot.is_text]
    if not text_slots:
        return []
    titles = [slot for slot in slots if slot.within("h1")]
    headline = max(titles, key=lambda slot: slot.weight, default=None)
    articles = (
        [term for term in headline.path if term.tag == "article"] if headline else []
    )
    article_slots = [
        slot for slot in text_slots if articles and articles[-1] in slot.path
    ]
    core = _find_core_slot(article_slots or text_slots, headline)
    is_flat = _is_flat_layout(slots, core, headline)
    candidates = [
        slot for slot in slots if _is_near_core(slot, core, headline, is_flat)
    ]
    selected = _drop_template_slots(
        candidates, core, _find_article_start(candidates, core, headline), is_flat
    )
    return sorted(block for slot in selected for block in slot.path[-1].blocks)
