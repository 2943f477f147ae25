"""Tests for HTML main-text extraction and wrapper induction. All pages are synthetic."""

import random
import re
from functools import reduce
from html import unescape
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from requited.llm import jobs
from requited.llm.articles import extract_main_text
from requited.llm.html_extraction import infer_wrappers, with_main_text
from requited.llm.html_tokens import TEXT, tokenize_html
from requited.llm.wrappers import from_json, generalise, page_expression, to_json
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    sample_dir,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Only the first template has semantic markup, so the others need a wrapper to identify the main text.
TEMPLATES = {
    "semantic": """<header><h1>Site</h1>{menu}</header><div class="cookie-notice">{fixed}</div>
        <div class="page with-sidebar"><main><article><header><h1>{title}</h1></header>{body}
        <div class="ad slot-{number}">{advert}</div><form>{advert}</form></article>
        <section id="comments">{thread}</section></main><aside>{advert}</aside></div><footer>{advert}</footer>""",
    "opaque": """<div class="xa">{menu}</div>{maybe}<div class="xb"><div class="xc"><h1>{title}</h1>
        <div class="xd post-{number}">{body}<div class="xe">{fixed}</div></div><div class="xf">{thread}</div></div>
        <div class="xg"><p>{advert}</p>{menu}</div></div><div class="xh"><p>{fixed}</p></div>""",
    "bare": """<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{body}<div>{thread}</div></div>
        <div><p>{fixed}</div>""",
    "table": "<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{advert}</table><center>{fixed}</center>",
}


def generate_page(template, seed):
    """Return a synthetic page's HTML and its expected main text."""
    rng = random.Random(seed)
    blocks = [
        ("p", generate_text(f"{seed} {i}", rng.randint(5, 60)))
        for i in range(rng.randint(1, 6))
    ]
    for i in range(rng.choice([0, 0, 1, 3])):
        blocks += [
            ("h3", generate_text(f"{seed} h{i}", 3)),
            ("p", generate_text(f"{seed} s{i}", 30)),
        ]
    comments = [
        f'<div class="xi"><b>{generate_text(rng.random(), 2)}</b><p>{generate_text(rng.random(), 50)}</p></div>'
        for _ in range(rng.choice([0, 1, 8]))
    ]
    title = generate_text(f"title {seed}", 5)
    html = TEMPLATES[template].format(
        number=seed,
        title=title,
        body="\n".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        menu="<ul>"
        + "".join(
            f'<li><a href="/">{word}</a>'
            for word in generate_text(seed, rng.randint(3, 7)).split()
        )
        + "</ul>",
        fixed=generate_text("the same on every page", 150),
        advert=generate_text(f"advert {seed}", 25),
        maybe=rng.choice(
            ["", f'<div class="xj">{generate_text(f"maybe {seed}", 12)}</div>']
        ),
        thread="".join(comments),
    )
    return html, "\n".join([title, *(text for _, text in blocks)])


def induce_page_wrapper(*pages):
    return from_json(to_json(reduce(generalise, map(page_expression, pages))))


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<p>a</p>", "<p>b</p>"], "<p>#</p>"),
        (
            ["<h1>a</h1><p>b", "<h1>c</h1><div id=x7>new</div><p>d"],
            "<h1>#</h1>(<div x>#</div>)?<p>#</p>",
        ),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul>(<li>#</li>)+</ul>"),
        (["<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d<dd>e", ""], "(<dt>#</dt>(<dd>#</dd>)+)*"),
        (
            ["<div><h3>a</h3></div><div><h3>b</h3><p>c</p></div>"],
            "(<div><h3>#</h3>(<p>#</p>)?</div>)+",
        ),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repetitions(pages, expression):
    assert (
        str(induce_page_wrapper(*pages))
        == str(induce_page_wrapper(*pages[::-1]))
        == f"<body>{expression}</body>"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>t</title><p>a &amp;lt; b&nbsp;\n c&#x1F600; <b>bo</b>ld<br>next<p>1 < 2",
            "a &lt; b c😀 bold\nnext\n1 < 2",
        ),
        (
            '<p title="a>b">x<script>"</p>"</script><!-- <p>no --><style>p{}</style>y</p><p hidden>z',
            "xy",
        ),
        (
            "<article><h1>T</h1><p><a href=x>all link</a></p><ul><li>a<li>b</ul><table><tr><td>1<td>2<tr><td>3",
            "T\nall link\na\nb\n1\n2\n3",
        ),
        (
            "<form><nav>menu</nav><main><P>inside a form</P></main></form>",
            "inside a form",
        ),
        (
            "<article><section><h2>A</h2><p>a</section><section><h2>B</h2><p>b</section></article>",
            "A\na\nB\nb",
        ),
        ("<nav>only</nav><footer>frame</footer>", ""),
        ("</div>plain text<p class='cut", "plain text"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<nav><a href=/>never closed</a><article><h1>T</h1><p>x", "T\nx"),
        ("<a href=/>Home</a> | <a href=/n>News</a><h1>T</h1><p>x", "T\nx"),
        (
            '<div class="post no-ads"><header><h1>T</h1>by me</header><div class=a>x</div><div class=b>yy',
            "T\nx\nyy",
        ),
    ],
    ids=range(11),
)
def test_extracts_main_text_without_wrapper(html, text):
    assert extract_main_text(html, None) == text


@pytest.mark.parametrize("depth", [64, 130, 5000])
@pytest.mark.parametrize("box", ["<div>", "<div class=xa>"])
def test_boilerplate_markers_apply_at_any_nesting_depth(depth, box):
    page = """<nav>menu</nav><div><a href=/>link</a></div><h1>T</h1><p>x</p><div class=ad>advert</div>
        <p hidden>unseen</p><p>y</p><aside>beside</aside><div id=comments>reply</div><footer>end</footer>"""
    assert extract_main_text(box * depth + page, None) == "T\nx\ny"
    nested = box * depth + "{}" + "</div>" * depth
    html = nested.format(
        f"<h1>T</h1><p>x</p><div class=ad>{nested.format('advert')}more of it</div><p>y</p>"
    )
    assert (
        extract_main_text(html, None)
        == extract_main_text(html, induce_page_wrapper(html, html))
        == "T\nx\ny"
    )


MARKUP_STRATEGY = st.lists(
    st.sampled_from(
        "<p> </p> <div> </div> <li> <h2> <td> <br> <dd> <nav> </nav> a b".split()
    )
).map("".join)


@given(st.lists(MARKUP_STRATEGY, min_size=1, max_size=4))
@settings(deadline=None, max_examples=300)
def test_wrapper_induction_preserves_all_text(pages):
    for html in pages:
        blocks = sorted(
            block for item in page_expression(html).walk() for block in item.blocks
        )
        assert [text for _, text, _ in blocks] == [
            text for kind, text, _ in tokenize_html(html) if kind == TEXT
        ]
        assert set(extract_main_text(html, induce_page_wrapper(*pages))) <= set("ab\n")
    char_count = sum(
        item.usage.chars for item in induce_page_wrapper(*pages).walk() if item.usage
    )
    assert char_count == sum(
        len(text)
        for html in pages
        for kind, text, _ in tokenize_html(html)
        if kind == TEXT
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_wrapper_separates_articles_from_boilerplate(template):
    pages = [generate_page(template, i) for i in range(25)]
    wrapper = induce_page_wrapper(*[html for html, _ in pages])
    for html, text in [*pages, generate_page(template, 99)]:
        assert extract_main_text(html, wrapper) == text


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div class=xa>{}</div>"])
@pytest.mark.parametrize(
    "block",
    ["<blockquote><p>shared</blockquote>", "<pre>shared</pre>", "<ul><li>shared</ul>"],
)
def test_block_shared_only_by_near_duplicates_is_not_boilerplate(frame, block):
    pages = [
        frame.format(
            f"<h1>title {i}</h1><p>body {i}</p>{block * (i < 3)}<div class=xe>fixed</div>"
        )
        for i in range(20)
    ]
    wrapper = induce_page_wrapper(*pages)
    for i, html in enumerate(pages):
        assert extract_main_text(
            html, wrapper
        ) == f"title {i}\nbody {i}" + "\nshared" * (i < 3)


@pytest.mark.parametrize(
    "article",
    [
        "<article><h1>{}</h1><p>one<p>two</p><div class=xe>a longer fixed notice</div></article>",
        "<div class=xa><div class=xb><h1>{}</h1></div><div class=xc><p>one<p>two</div></div>",
    ],
)
def test_preserves_body_when_pages_differ_only_in_headline(article):
    pages = [
        f"<nav>menu</nav>{article.format(i)}<div class=xh><p>a longer fixed notice</div>"
        for i in range(6)
    ]
    wrapper = induce_page_wrapper(*pages)
    assert [extract_main_text(html, wrapper) for html in pages] == [
        f"{i}\none\ntwo" for i in range(6)
    ]


def test_removes_boilerplate_from_rare_layout():
    pages = [f"<div class=xa><h1>{i}</h1><p>body {i}</div>" for i in range(20)]
    pages += [
        f"<div class=xb><h1>{i}</h1><p>body {i}</div><p>a long fixed notice"
        for i in range(3)
    ]
    assert extract_main_text(pages[-1], induce_page_wrapper(*pages)) == "2\nbody 2"


def test_missing_body_does_not_fall_back_to_boilerplate():
    pages = [
        f"<article><h1>{i}</h1>{f'<p>body {i}</p>' * i}<div class=xe><p>fixed</div>"
        for i in range(6)
    ]
    assert extract_main_text(pages[0], induce_page_wrapper(*pages)) == "0"


def test_handles_multiple_hosts_and_edge_case_rows(spark):
    pages = [
        (f"https://{name}.example/{i}", *generate_page(name, i))
        for name in TEMPLATES
        for i in range(25)
    ]
    paragraphs = [generate_text(i, 10) for i in range(5000)]
    pages += [
        ("http://copies.example/", "<h1>Same</h1><p>on all pages", "Same\non all pages")
    ] * 5
    pages += [
        (None, "<p>no address", "no address"),
        ("https://bare.example/", None, ""),
        ("junk", "", ""),
    ]
    pages += [
        ("http://long.example/", "<p>".join(["", *paragraphs]), "\n".join(paragraphs))
    ]
    rows = [(i, url, html) for i, (url, html, _) in enumerate(pages)]
    extracted_df = with_main_text(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, [*rows, rows[0]]))
    )
    assert [row.text for row in sorted(extracted_df.collect())] == [
        text for _, _, text in [pages[0], *pages]
    ]
    assert_conflicting_columns_preserved(extracted_df)
    wrappers, reordered_wrappers = (
        sorted(infer_wrappers(table(spark, PAGE_SCHEMA, *args)).collect())
        for args in ((rows, 1), (rows[::-1], 5))
    )
    assert wrappers == reordered_wrappers


def test_host_without_template_has_bounded_wrapper_and_preserves_text(spark):
    names = [
        generate_text(i, 2).lower().replace("é", "").replace(" ", "") for i in range(80)
    ]
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [
            (i, "http://a.example/", f'<div class="{name}"><p>{i}')
            for i, name in enumerate(names)
        ],
    )
    wrappers_df = infer_wrappers(pages_df, max_items=20)
    assert len(from_json(wrappers_df.first().wrapper).walk()) <= 20
    assert all(
        row.text == str(row.page_id)
        for row in with_main_text(pages_df, wrappers_df).collect()
    )


def test_extraction_for_host_with_many_layouts_is_independent_of_max_items(spark):
    layouts = map("".join, product("klmnopqr", repeat=2))
    samples = [generate_page("opaque", i) for i in range(25)]
    pages = [
        (html.replace('class="x', f'class="{name}x'), text)
        for name in layouts
        for html, text in samples
    ]
    rows = [(i, f"http://many.example/{i}", html) for i, (html, _) in enumerate(pages)]
    rows += [
        (-3, "http://many.example/", None),
        (-2, None, "<p>no address"),
        (-1, "http://b.example/", "<p>other"),
    ]
    pages_df = with_conflicting_columns(table(spark, PAGE_SCHEMA, rows))
    unbounded_df = infer_wrappers(pages_df, max_items=10**9)
    assert (
        len(
            from_json(
                unbounded_df.filter("host = 'many.example'").first().wrapper
            ).walk()
        )
        > 2000
    )
    for wrappers_df in (unbounded_df, None, infer_wrappers(pages_df, max_items=50)):
        extracted_df = with_main_text(pages_df, wrappers_df)
        assert extracted_df.columns == [*pages_df.columns, "text"]
        texts = [row.text for row in sorted(extracted_df.collect())]
        assert texts == ["", "no address", "other", *(text for _, text in pages)]
    assert_conflicting_columns_preserved(extracted_df)


def test_empty_table(spark):
    assert with_main_text(table(spark, PAGE_SCHEMA, [])).collect() == []


def test_job_extracts_text_blocks_from_each_article(spark):
    pages_df = jobs.read_table(spark, sample_dir(), "pages")
    rows = jobs.page_texts(spark, sample_dir()).join(pages_df, "page_id").collect()
    assert len(rows) == pages_df.count()
    for row in rows:
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", row.html)[0]
        )
        assert row.text == "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)
