"""Tokenize HTML into a balanced stream of block start tokens, end tokens and text runs."""

import html
import re
from collections import defaultdict
from typing import NamedTuple

from millrace.llm.html.names import find_boilerplate_names

# Any other token opens an element: the tag name, followed by ".name" for each class, id and role.
CLOSE, TEXT, LINK = "/", "#text", "#link"

# Wrappers are traversed recursively, so deeper nesting is flattened by removing its middle levels.
MAX_DEPTH = 60

# HTML element categories. Unlisted elements are treated as inline and emit no token.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_BREAK_TAGS = frozenset("body br head hr html tbody tfoot thead".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_WIDGET_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_LANDMARK_TAGS = frozenset("article h1 main".split())
_RAW_TEXT_TAGS = "iframe|noscript|script|style|textarea|title"

# Start tag -> (open elements it implicitly closes, ancestors that limit the search scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
      | ({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
      | [!?][^>]*>?
      | (/?)([a-z][^\s/>]*) ((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >? )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PATTERN = re.compile(r"[\w-]+")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+\b")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SELF_CLOSING_SUFFIXES = ('"/', " /", "/")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class TokenizedPage(NamedTuple):
    """A page's tokens and the text content of each `TEXT` and `LINK` token."""

    tokens: tuple[str, ...]
    texts: list[str]


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(source.lower())
    }


def _build_label(tag: str, attributes: dict[str, str]) -> str:
    """Build an element's label, stripping serial numbers so posts or comments share one label."""
    if not attributes:
        return tag
    classes = _SERIAL_NUMBER_PATTERN.sub("", attributes.get("class", ""))
    element_id = re.sub(r"\d+", "", attributes.get("id", ""))
    names = _NAME_PATTERN.findall(
        f"{classes} {element_id} {attributes.get('role', '')}"
    )
    return ".".join([tag, *sorted(set(names))])


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        has_hidden_attr
        or "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )


class _PageParser:
    """Lenient HTML parser that infers omitted end tags and ignores unmatched ones."""

    def __init__(self):
        self.tokens, self.texts, self.open = [], [], []
        self._run, self._linked = [], 0
        self._link_depth = self._hidden_depth = None
        self._depths = defaultdict(list)
        self.deepest = 0

    def text(self, source: str) -> None:
        if self._hidden_depth is None:
            if "&" in source:
                source = html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", source))
            self._run.append(source)
            self._linked += 0 if self._link_depth is None else len(source.strip())

    def end_block(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self.tokens.append(LINK if 3 * self._linked > 2 * len(text) else TEXT)
            self.texts.append(text)
        self._run, self._linked = [], 0

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self._depths[self.open.pop()].pop()
            if self._hidden_depth is None:
                self.end_block()
                self.tokens.append(CLOSE)
            elif self._hidden_depth == len(self.open):
                self._hidden_depth = None
        if self._link_depth is not None and self._link_depth > depth:
            self._link_depth = None

    def _nearest(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or -1 if there is none."""
        max_depth = -1
        for tag in tags:
            if depths := self._depths.get(tag):
                max_depth = max(max_depth, depths[-1])
        return max_depth

    def _close_nearest(
        self, tags: set[str], scope_tags: set[str] = frozenset()
    ) -> None:
        depth = self._nearest(tags)
        if depth >= 0 and depth > self._nearest(scope_tags):
            self.close_to(depth)

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._close_nearest({"p"}, _WIDGET_TAGS)
            if tag in _IMPLIED_END_TAGS:
                self._close_nearest(*_IMPLIED_END_TAGS[tag])
        hidden = (
            self._hidden_depth is not None
            or tag in _WIDGET_TAGS
            or _is_hidden(attributes)
        )
        if not hidden and tag not in _BLOCK_TAGS:
            if tag == "a":
                self._link_depth = len(self.open) if "href" in attributes else None
        else:
            if not hidden:
                self.end_block()
                self.tokens.append(_build_label(tag, attributes))
            elif self._hidden_depth is None:
                self._hidden_depth = len(self.open)
            self._depths[tag].append(len(self.open))
            self.open.append(tag)
            self.deepest = max(self.deepest, len(self.open))

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if tag in _BLOCK_TAGS and self._hidden_depth is None:
            self.end_block()
        self._close_nearest(HEADING_TAGS if tag in HEADING_TAGS else {tag})


def _find_mid_depth_elements(tokens: list[str]) -> dict[int, int]:
    """Map start to end index for elements whose depth and height are at least `MAX_DEPTH` / 2.

    A chain of elements that only wrap or repeat each other is included down to its second-to-last
    element, so pages from the same template stay similar regardless of their content's depth.
    """
    half_depth = MAX_DEPTH // 2
    stack = []
    heights = defaultdict(int)
    start_by_end = {}
    mid_elements = {}
    for pos, token in enumerate(tokens):
        if token == CLOSE:
            start = start_by_end[pos] = stack.pop()
            if len(stack) >= half_depth and heights[start] >= half_depth:
                mid_elements[start] = pos
            if stack:
                heights[stack[-1]] = max(heights[stack[-1]], heights[start] + 1)
        elif token not in (TEXT, LINK):
            stack.append(pos)

    def continues_chain(end: int) -> bool:
        parent = start_by_end[end]
        last_child = start_by_end.get(end - 1)
        return last_child is not None and (
            last_child == parent + 1 or tokens[last_child] == tokens[parent]
        )

    for end in list(mid_elements.values()):
        while (
            continues_chain(end)
            and continues_chain(end - 1)
            and start_by_end[end - 1] not in mid_elements
        ):
            end -= 1
            mid_elements[start_by_end[end]] = end
    return mid_elements


def _flatten_deep_nesting(tokens: list[str]) -> list[str]:
    """Unwrap the mid-depth elements of a deeply nested page.

    Landmarks and elements with boilerplate names are kept, unless each of their names also appears
    on both a mid-depth ancestor and a mid-depth descendant. There are few such names, which bounds
    the remaining depth.
    """
    end_by_start = _find_mid_depth_elements(tokens)
    stack, dropped_positions = [(None, set(), set(), set())], set()
    for pos in sorted([*end_by_start, *end_by_start.values()]):
        if pos in end_by_start:
            names = (
                find_boilerplate_names(tokens[pos])
                | {tokens[pos].partition(".")[0]} & _LANDMARK_TAGS
            )
            _, _, ancestor_names, _ = stack[-1]
            stack.append((pos, names, ancestor_names | names, set()))
        else:
            start, names, _, descendant_names = stack.pop()
            _, _, ancestor_names, parent_descendant_names = stack[-1]
            parent_descendant_names |= names | descendant_names
            if names <= ancestor_names & descendant_names:
                dropped_positions |= {start, pos}
    return [token for pos, token in enumerate(tokens) if pos not in dropped_positions]


def tokenize_page(source: str | None) -> TokenizedPage:
    """Tokenize a page, skipping comments, scripts, styles, controls and hidden elements.

    Character references are decoded, and whitespace is collapsed and trimmed in each text run.
    """
    parser = _PageParser()
    leading_text, *parts = _MARKUP_PATTERN.split((source or "").removeprefix("\ufeff"))
    parser.text(leading_text)
    for closing, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        tag = tag and tag.lower()
        if tag in _BREAK_TAGS:
            parser.end_block()
        elif closing:
            parser.end_tag(tag)
        elif (
            tag in _BLOCK_TAGS
            or tag
            and tag not in _VOID_TAGS
            and attributes[-2:] not in _SELF_CLOSING_SUFFIXES
        ):
            parser.start_tag(tag, _parse_attributes(attributes) if attributes else {})
        if text:
            parser.text(text)
    parser.close_to(0)
    parser.end_block()
    tokens = (
        _flatten_deep_nesting(parser.tokens)
        if parser.deepest > MAX_DEPTH
        else parser.tokens
    )
    return TokenizedPage(tuple(tokens), parser.texts)
