"""Tests for wrapper induction and main text extraction. All pages, hosts and comments are synthetic."""

import html
import random
import re
from functools import reduce
from itertools import product, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.html import extraction
from millrace.llm.html.article import select_article_blocks
from millrace.llm.html.extraction import extract_main_text, infer_wrappers
from millrace.llm.html.tokens import CLOSE, LINK, TEXT, tokenize_page
from millrace.llm.html.wrappers import (
    GROUP,
    PAGE,
    SlotUsage,
    _similarity,
    from_json,
    generalise,
    outline,
    to_json,
)
from millrace.operators import joins
from tests.llm.samples import as_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Page templates, ranging from semantic HTML to markup with no meaningful tags or class names.
TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>
        <h1>{title}</h1></header>{body}<aside>{blurb}</aside><footer>{blurb}</footer></article>
        <section id="comments">{comments}</section></main><footer><p>{blurb}</p></footer>""",
    "named": """<div class="cookie-notice"><p>{blurb}</div><div class="page has-sidebar">
        <div class="post post-{no}"><div class="entry-header"><h1>{title}</h1></div>
        <div class="entry-content">{first}<div class="ad-slot">{blurb}</div>{rest}
        <form><label>{blurb}</label><button>Go</button></form></div></div>
        <div id="sidebar"><p>{blurb}</p>{menu}</div></div>""",
    "opaque": """<div class="k1">{menu}</div><div class="k2"><p>We use cookies here.</p></div>
        <div class="k3"><div class="k4"><h3>About</h3><p>{blurb}</p></div><div class="k5">
        <h1 class="k6">{title}</h1><div class="k7">{first}<div class="k8">Advertisement</div>{rest}
        </div><div class="k9"><h3>{no} replies</h3>{comments}</div></div></div>
        <div>{blurb}</div>""",
    "nested": """<div class="k1">{menu}</div><article><h1>{title}</h1>{first}
        <div class="k2">{advert}</div>{rest}<div class="k3"><h3>More</h3>{menu}</div>
        <div class="k4"><h3>{no} replies</h3>{comments}</div></article><p>{blurb}</p>""",
    "bare": """<div>{menu}</div><div>{blurb}</div><div><h1>{title}</h1>{body}</div>
        <div>{blurb}</div>""",
    "table": """<table><tr><td colspan=3>Site<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{blurb}
        <tr><td colspan=3>{blurb}</table>""",
    "sections": """<div class="k1">{menu}</div><div class="k2"><h1>{title}</h1>
        <section>{first}</section><section>{rest}</section></div><div class="k3">{blurb}</div>""",
    "untitled": """<div class="k1"><h1>Site</h1>{menu}</div><div class="k2"><h2>{title}</h2>{body}
        </div><div class="k3">{comments}</div><div class="k4">{blurb}</div>""",
    "flat": """<div class="k1">{menu}</div><div class="k2">{blurb}</div><h1>{title}</h1>{body}
        <div class="k3">{comments}</div><div class="k4">{blurb}</div>""",
    "wrapped": """<div class="k0"><div class="k1">{menu}</div><div class="k2">{advert}</div>
        <h1>{title}</h1>{body}<div class="k3">{comments}</div><div class="k4">{blurb}</div>""",
    "hashed": """<div class="x9f">{menu}</div><article><h1>{title}</h1><div class="c3ad7">{body}
        </div><div class="b2"><div class="e1"><p>{blurb}</div>{replies}</div></article>""",
    "split": """<div class="k1">{menu}</div><div class="k2"><h1>{title}</h1></div>
        <div class="k3">{first}</div><div class="k4"><p>{advert}</p></div>
        <div class="k3">{rest}</div><div class="k5"><p>{blurb}</p><p>{blurb}</p></div>""",
}


def make_page(rng, template, page_id):
    """Generate a page from a template and return its HTML and expected article text."""

    def make_line(max_words):
        return " ".join(
            f"w{rng.randrange(9_999)}" for _ in range(rng.randint(3, max_words))
        )

    def make_block(tag):
        if tag == "ul":
            items = [make_line(6) for _ in range(rng.randint(1, 3))]
            return f"<ul>{''.join(f'<li>{item}' for item in items)}</ul>", items
        prefix = make_line(4 if tag == "h2" else 50)
        suffix = make_line(4)
        markup = f"<{tag}>{prefix}\n &amp; <a href=x>l</a>ink {suffix}</{tag}>"
        return markup, [f"{prefix} & link {suffix}"]

    tags = rng.choices(
        ["p", "h2", "ul", "blockquote"], [6, 1, 1, 1], k=rng.randrange(7)
    )
    blocks = [make_block(tag) for tag in ("p", *tags, "p")]
    title = make_line(8)
    comments = [(make_line(3), make_line(60)) for _ in range(rng.randrange(9))]
    links = "".join(
        f"<li><a href=x>{make_line(4)}</a>" for _ in range(rng.randint(2, 6))
    )
    page = template.format(
        no=page_id,
        title=title,
        body="".join(markup for markup, _ in blocks),
        first="".join(markup for markup, _ in blocks[: len(blocks) // 2]),
        rest="".join(markup for markup, _ in blocks[len(blocks) // 2 :]),
        menu=f"<ul>{links}</ul>",
        blurb=make_line(20),
        replies="".join(f"<div class=e1><p>{comment}</div>" for _, comment in comments),
        advert=f"Buy product number {rng.randrange(3)} today",
        comments="".join(
            f"<div class=q><div class=u>{author}</div><p>{comment}</div>"
            for author, comment in comments
        ),
    )
    head = "<!DOCTYPE html><title>t</title><script>a='</p><p>x'</script><body>"
    return head + page, "\n".join(
        [title, *(text for _, texts in blocks for text in texts)]
    )


@pytest.fixture(scope="module")
def crawl(spark):
    rng = random.Random(0)
    hosts = enumerate([*TEMPLATES] * 25)
    samples = [
        (page_id, host, *make_page(rng, TEMPLATES[host], page_id))
        for page_id, host in hosts
    ]
    rows = [
        (page_id, f"https://{host}.example/{page_id}", page)
        for page_id, host, page, _ in samples
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA), [
        (host, text) for _, host, _, text in samples
    ]


def test_extracts_articles_from_all_templates(crawl):
    pages_df, expected = crawl
    actual = sorted(extract_main_text(pages_df).collect())
    assert not as_multiset(
        [host] for row, (host, text) in zip(actual, expected) if row.text != text
    )


def test_results_are_independent_of_partitioning_and_join_strategy(crawl, monkeypatch):
    pages_df, _ = crawl
    wrappers_df = infer_wrappers(pages_df)
    assert as_multiset(
        infer_wrappers(pages_df.repartition(7)).collect()
    ) == as_multiset(wrappers_df.collect())
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    shuffle_join_df = extract_main_text(pages_df, wrappers_df, broadcast_bytes=0)
    assert as_multiset(shuffle_join_df.collect()) == as_multiset(
        extract_main_text(pages_df, wrappers_df).collect()
    )


def test_extracts_pages_without_matching_wrapper(crawl, monkeypatch):
    pages_df, expected = crawl
    monkeypatch.setattr(extraction, "MAX_WRAPPER_TERMS", 1)
    actual = extract_main_text(pages_df.filter("url RLIKE 'semantic|named'")).collect()
    assert len(actual) == 50 and all(
        row.text == expected[row.page_id][1] for row in actual
    )


@pytest.mark.parametrize("limit", [1, 30])
def test_extracts_articles_from_all_templates_with_small_wrappers(
    crawl, monkeypatch, limit
):
    pages_df, expected = crawl
    monkeypatch.setattr(extraction, "MAX_WRAPPER_TERMS", limit)
    wrappers_df = infer_wrappers(pages_df)
    assert wrappers_df.count() > len(TEMPLATES)
    actual = sorted(extract_main_text(pages_df, wrappers_df).collect())
    assert not as_multiset(
        [host] for row, (host, text) in zip(actual, expected) if row.text != text
    )


def make_single_host_pages(spark, templates, seed=0):
    """Return a DataFrame with one page per template on a single host, and the expected output rows."""
    rng = random.Random(seed)
    url = "https://large.example/"
    samples = [
        make_page(rng, template, page_id) for page_id, template in enumerate(templates)
    ]
    pages_df = spark.createDataFrame(
        [(page_id, url, page) for page_id, (page, _) in enumerate(samples)],
        PAGES_SCHEMA,
    )
    return pages_df, as_multiset(
        (page_id, url, text) for page_id, (_, text) in enumerate(samples)
    )


def test_wrapper_induction_uses_all_pages_of_host_with_many_layouts(spark, monkeypatch):
    layouts = [TEMPLATES["opaque"].replace('"k', f'"v{i}k') for i in range(120)]
    pages_df, expected = make_single_host_pages(spark, layouts * 12)
    wrappers_df = infer_wrappers(pages_df)
    slots = [
        path[-1]
        for row in wrappers_df.collect()
        for path in from_json(row.wrapper).slots()
    ]
    block_count = sum(len(tokenize_page(row.html).texts) for row in pages_df.collect())
    assert sum(slot.usage.texts for slot in slots) == block_count
    assert as_multiset(extract_main_text(pages_df, wrappers_df).collect()) == expected

    unseen_df, expected = make_single_host_pages(spark, layouts, seed=1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    assert (
        as_multiset(
            extract_main_text(unseen_df, wrappers_df, broadcast_bytes=0).collect()
        )
        == expected
    )


def test_removes_notices_when_all_pages_exceed_wrapper_size_limit(spark):
    links = "".join(f"<div class=m{i}><a href=x>link</a></div>" for i in range(40))
    menu = "".join(f"<nav class=n{i}>{links}</nav>" for i in range(30))
    pages_df, expected = make_single_host_pages(
        spark, [menu + TEMPLATES["opaque"]] * 12
    )
    assert as_multiset(extract_main_text(pages_df).collect()) == expected


def test_job_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in jobs.read_input(spark, medium_dir, "pages").collect():
        fragments = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", page)[0])
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert as_multiset(
        jobs.page_main_texts(spark, medium_dir).collect()
    ) == as_multiset(expected)


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "no  markup &lt;at&gt; all < 3": "no markup <at> all < 3",
        "<nav><a href=x>only a menu</a></nav>": "",
        "<P title='a>b'>1<BR/>2<!-- <p>no --><span hidden>no</span></b></div><p>3": "1\n2\n3",
        "<article><p>ends in<h2>a heading</h2></article>": "ends in\na heading",
        "<p>kept<script>never closed": "kept",
        f"<p>&#{'9' * 5_000};&#x1F600;": "\ufffd😀",
        "<div>" * 5_000 + "deep": "deep",
        "<h2>a</h2><p>b" * 20_000: "\n".join("ab" * 20_000),
    }
    rows = [
        (page_id, f"http://host{page_id}", page, text)
        for page_id, (page, text) in enumerate(cases.items())
    ]
    rows += [(None, None, "<p>lost", "lost")] * 3 + [
        (1, "not a url", "<h1>a</h1>", "a")
    ]
    pages_df = spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA)
    pages_df = pages_df.withColumns(
        {name: F.lit(7) for name in ("host", "wrapper", "text", "rank")}
    )
    assert as_multiset(extract_main_text(pages_df).collect()) == as_multiset(
        (*row[:2], row[3]) for row in rows
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


@pytest.mark.parametrize("depth", [59, 60, 5_000])
def test_excludes_hidden_elements_and_boilerplate_at_any_depth(depth):
    nested_markup = "<div>" * 100 + "<p>no</p>" + "</div>" * 100
    page = f"""{"<div>" * depth}<nav>no</nav><article><h1>title</h1><p>one<span hidden>no</span>
        <button>no</button><select><option>no</select></p><form>no</form><aside>{nested_markup}</aside>
        <div style="display: none">{nested_markup}</div><p>two</p></article><footer>no</footer>"""
    tokens, texts = tokenize_page(page + "<div class=comment>no" * 2_000)
    article_blocks = select_article_blocks(outline(tokens), texts)
    assert [texts[block] for block in article_blocks] == ["title", "one", "two"]


def test_extracts_articles_from_all_templates_inside_unclosed_elements(crawl):
    pages_df, expected = crawl
    nested_df = pages_df.withColumn("html", F.concat(F.lit("<div>" * 200), "html"))
    actual = sorted(extract_main_text(nested_df).collect())
    assert not as_multiset(
        [host] for row, (host, text) in zip(actual, expected) if row.text != text
    )


def induce_wrapper(*pages):
    return reduce(generalise, [outline(tokenize_page(page).tokens) for page in pages])


def test_mismatches_become_optional_and_repeated_terms():
    first = "<h1>a</h1><div class=r>b</div><dl><dt>c<dd>d</dl>"
    second = "<h1>a</h1><aside>e</aside><div class=r>f</div><div class=r>g</div><dl><dt>h<dd>i<dt>j"
    expected = (
        "#page(h1(#text) aside(#text)? div.r(#text)+ dl((dt(#text)? dd(#text)?)+))"
    )
    assert str(from_json(to_json(induce_wrapper(first, second)))) == expected


def test_aligns_long_sibling_lists_by_position():
    cells = [f"<div class=c{i % 200}>x</div>" for i in range(400)]
    pages = "".join(cells), "".join([*cells[:150], "<aside>y</aside>", *cells[150:]])
    first, second = (
        induce_wrapper(page).with_usage(repeat(SlotUsage(1, 1, 1, 1))) for page in pages
    )
    merged = generalise(first, second)
    assert [term.label for term in merged.body if term.optional or term.repeated] == [
        "aside"
    ]
    assert [path[-1].usage.pages for path in merged.slots()] == [2] * 150 + [1] + [
        2
    ] * 250


def match_end_positions(term, tokens, starts):
    """Return all possible end positions for a match of `term` beginning at any of `starts`."""
    ends = set(starts) if term.optional else set()
    while starts:
        if term.label not in (GROUP, PAGE):
            starts = {
                pos + 1 for pos in starts if tokens[pos : pos + 1] == (term.label,)
            }
        for child in term.body:
            starts = match_end_positions(child, tokens, starts)
        if term.label not in (GROUP, PAGE, TEXT, LINK):
            starts = {pos + 1 for pos in starts if tokens[pos : pos + 1] == (CLOSE,)}
        starts, ends = starts - ends if term.repeated else set(), ends | starts
    return ends


MARKUP = st.recursive(
    st.sampled_from(["x<br>", "<a href=x>y</a><br>", "<p>z</p>"]),
    lambda child_strategy: st.builds(
        lambda tag, children: f"<{tag}>{''.join(children)}</{tag}>",
        st.sampled_from(["div", "section", "blockquote"]),
        st.lists(child_strategy, min_size=1, max_size=5),
    ),
    max_leaves=12,
)


@given(st.lists(st.lists(MARKUP, max_size=4).map("".join), min_size=1, max_size=4))
@settings(deadline=None, database=None)
def test_wrapper_matches_all_training_pages_and_preserves_blocks(pages):
    wrapper = induce_wrapper(*pages)
    tokenized_pages = [tokenize_page(page) for page in pages]
    assert all(
        len(tokens) in match_end_positions(wrapper, tokens, {0})
        for tokens, _ in tokenized_pages
    )
    assert 3 not in match_end_positions(wrapper, ("nav", TEXT, CLOSE), {0})
    assigned_blocks = sorted(
        block for path in wrapper.slots() for block in path[-1].blocks
    )
    assert assigned_blocks == sorted(
        block for _, texts in tokenized_pages for block in range(len(texts))
    )


ARTICLES = [
    '<p>{}</p><section id="related-work"><h2>{}</h2><p>{}</p></section><p>{}</p>',
    '<p>{}</p><p>{}</p><div class="section" id="social-life"><h2>{}</h2><p>{}</p></div>',
    '<p>{}</p><h2 id="binary-search">{}</h2><p>{}</p>',
    "<p>{}</p><p>{}</p><ol><li><p>{}</p><pre>{}</pre></li><li><p>{}</p><pre>{}</pre></li></ol>",
    "<p>{}</p><ul><li><a href=x>{}</a></li></ul><p>{}</p>",
    "<p>{}</p><h2>Sources</h2><ol><li><a href=x>{}</a><li><a href=x>{}</a></ol>",
    "<h2>Abstract</h2><p>{}</p><h2>Results</h2><p>{}</p>",
    '<div class="k"><h2>Abstract</h2><p>{}</p></div><p>{}</p><p>{}</p><p>{}</p><p>{}</p>',
    "<p>{}</p><table><tr><th>Name<th>Value<tr><td>{}<td>{}</table><p>{}</p>",
    '<p>{}</p><p>{}</p><div class="k"><table><tr><th>Name<tr><td>{}</table></div>',
]
BOILERPLATE = [
    '<div class="related-stories"><h3>More</h3><ul><li><a href=x>{}</a></ul></div>',
    '<div class="share-buttons"><p>{}</p></div>',
    '<div class="sponsor-message">{}</div>',
    '<ul class="k"><li><a href=x>{}</a></ul>',
]


def test_preserves_full_article_content_for_any_host_size(spark):
    rng, rows, expected = random.Random(0), [], []

    def fill_template(markup):
        lines = [
            " ".join(f"w{rng.randrange(9_999)}" for _ in range(12)) for _ in range(6)
        ]
        return markup.format(*lines)

    for (template_idx, markup), page_count in product(
        enumerate(ARTICLES), (1, 10, 200)
    ):
        for _ in range(page_count):
            article = fill_template(f"<h1>{fill_template('{}')}</h1>{markup}")
            boilerplate = fill_template(BOILERPLATE[template_idx % 4])
            page = f"<nav><a href=x>Home</a></nav><main><article>{article}{boilerplate}</article></main>"
            rows.append(
                (len(rows), f"https://h{template_idx}-{page_count}.example", page)
            )
            expected.append("\n".join(filter(None, re.split("<[^>]*>", article))))
    actual = sorted(
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    )
    assert not as_multiset(
        [row.url] for row, text in zip(actual, expected) if row.text != text
    )


@pytest.mark.parametrize("other", ["c", "d"])
def test_comparison_count_is_bounded_for_wide_pages(monkeypatch, other):
    calls = []

    def similarity_spy(*args):
        calls.append(args)
        return _similarity(*args)

    monkeypatch.setattr("millrace.llm.html.wrappers._similarity", similarity_spy)
    cell = "<div><h3>x</h3><div class={}{}>x</div></div>"
    merged = induce_wrapper(
        *[
            "".join(cell.format(prefix, i) for i in range(2_000))
            for prefix in ("c", other)
        ]
    )
    assert sum(len(path[-1].blocks) for path in merged.slots()) == 8_000
    assert len(calls) < 50_000
