"""Test main text extraction on synthetic pages with semantic, non-semantic and malformed HTML."""

import html
import math
import random
import re

import pytest

from tabtrail.llm import html_text
from tabtrail.llm.html_text import (
    DensityTree,
    composite_density,
    extract_main_text,
    with_main_text,
)
from tabtrail.llm.html_tree import parse
from tabtrail.llm.queries import page_main_texts
from tests.llm.corpora import make_corpus, random_text, untouched, with_clashing_columns
from tests.support.compare import assert_same_rows, read_table_rows

FIRST = random_text(1, 80)
SECOND = random_text(2, 60)
THIRD = random_text(3, 70)
NOISE = random_text(4, 200)
LINKS_HTML = "".join(f'<li><a href="/{n}">Link number {n}</a>' for n in range(12))
BODY_HTML = f"<h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}"
EXPECTED_TEXT = f"Title\n{FIRST}\nYes.\n{SECOND}"


def test_density_matches_manual_calculation():
    base = math.log(100 / 80 * 20 + 0.5 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.5) == pytest.approx(
        25 * math.log(10, base)
    )
    assert (
        composite_density(100, 4, 100, 4, 0.5)
        == composite_density(0, 4, 0, 0, 0.5)
        == 0
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS_HTML}</ul></div><div>We use cookies.</div><div>{BODY_HTML}</div><div>© Us</div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td><font>{BODY_HTML}</font><td>Buy now!</table>",
        f"<div><div>{BODY_HTML}<ul>{LINKS_HTML}</ul></div><div><div><a href=a>Ann</a><p>Nice.</div></div>",
    ],
    ids=["divs", "table", "link-list"],
)
def test_extracts_article_by_density_alone(page):
    assert extract_main_text(page) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><p>{}</p></aside>",
        "<form><label>{}</label><input></form>",
        '<div class="cookie-notice">{}</div>',
        "<div id=adSlot>{}</div>",
        '<section id="comments"><article><h1>Re</h1><p>{}</p></article></section>',
        '<div style="display: none">{}</div>',
        '<SCRIPT>var a = "</p><p>{}";</SCRIPT>',
        "<!-- <p>{}</p> -->",
    ],
)
def test_removes_explicit_boilerplate_regardless_of_length(furniture):
    boilerplate = furniture.format(NOISE)
    page = f"<header>Site</header>{boilerplate}<article>{BODY_HTML}</p>{boilerplate}</article>{boilerplate}"
    assert extract_main_text(page) == EXPECTED_TEXT


def test_concatenates_multipart_article():
    part = f'<div class="text"><p>{FIRST}<p>{SECOND}<p>{THIRD}</div>'
    page = (
        f"<ul>{LINKS_HTML}</ul><div><h1>Title</h1>{part}<div>Buy now!</div>{part}</div>"
    )
    assert extract_main_text(page).split("\n") == ["Title", *2 * [FIRST, SECOND, THIRD]]
    sections = f"<header><h1>Title</h1></header><section><p>{FIRST}<p>Yes.</section><p>{SECOND}"
    assert extract_main_text(f"<article>{sections}</article>") == EXPECTED_TEXT


@pytest.mark.parametrize(
    "outer, inner", [("main", "section"), ("div", "section"), ("div", "div")]
)
def test_keeps_all_sections_with_distinct_ids(outer, inner):
    texts = [
        [random_text(10 * n + line, 60 - 9 * n) for line in range(3 - bool(n))]
        for n in range(3)
    ]
    parts = [
        f'<{inner} id="s{n}"><p>{"<p>".join(paragraphs)}</{inner}>'
        for n, paragraphs in enumerate(texts)
    ]
    assert extract_main_text(f"<{outer}>{''.join(parts)}</{outer}>").split("\n") == sum(
        texts, []
    )


def test_keeps_prose_and_inline_text_with_boilerplate_keyword_in_class_or_id():
    prose = f'<section id="related-work"><p>{THIRD}</section><div id="social-impact"><p>{NOISE}'
    inline = '</div><p>Its <span class="market-share">41%</span> won.'
    ads = f'<div class="ad-leaderboard">{NOISE}</div><div class="promo-summer"><p>Sale!</div>'
    page = f"<article>{BODY_HTML}{prose}{inline}{ads}</article>"
    assert extract_main_text(page) == f"{EXPECTED_TEXT}\n{THIRD}\n{NOISE}\nIts 41% won."


@pytest.mark.parametrize(
    "page",
    [
        f"<article><h1>Next</h1><p>A<p>short<p>teaser.</article><div>{BODY_HTML}</div>",
        f'<article>{BODY_HTML}<div>Buy now!</div><div id="kommentare"><p>{NOISE}</div></article>',
        f'<article>{BODY_HTML}<div><p>Shoes at half price. <a href="/">Order today</a></div></article>',
    ],
)
def test_uses_density_even_with_article_tag(page, monkeypatch):
    assert extract_main_text(page) == EXPECTED_TEXT
    monkeypatch.setattr(html_text, "composite_density", lambda *_: 1.0)
    assert extract_main_text(page) != EXPECTED_TEXT


def test_keeps_short_headings_cells_and_div_paragraphs():
    page = f"<article>{BODY_HTML}<div><h2>Data</h2></div><table><tr><td><div>1</div><td>2</table>"
    assert extract_main_text(page) == f"{EXPECTED_TEXT}\nData\n1\n2"
    div_page = (
        f"<div><h1>Title</h1><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div></div>"
    )
    assert extract_main_text(div_page) == EXPECTED_TEXT


def test_densities_and_densest_container_match_recursive_reference():
    rng = random.Random(1)

    def build_tree(tag, depth):
        if tag in ("a", "p"):
            return tag, [random_text(rng.getrandbits(32), rng.randint(1, 30))]
        tags = rng.choices(
            ["a", "p", "p", "div", "div"][: 5 if depth else 3], k=rng.randint(1, 4)
        )
        return tag, [build_tree(child, depth - 1) for child in tags]

    def to_html(node):
        is_text = isinstance(node, str)
        return (
            node
            if is_text
            else f"<{node[0]} href>{''.join(map(to_html, node[1]))}</{node[0]}>"
        )

    def get_descendants(node):
        return (
            []
            if isinstance(node, str)
            else [n for child in node[1] for n in (child, *get_descendants(child))]
        )

    def count_chars(node):
        return sum(len(n) for n in (node, *get_descendants(node)) if isinstance(n, str))

    def filter_by_tag(nodes, *tags):
        return [n for n in nodes if not isinstance(n, str) and n[0] in tags]

    def count_link_chars(node):
        return sum(map(count_chars, filter_by_tag([node, *get_descendants(node)], "a")))

    def compute_density(node):
        num_tags, num_links = (
            len(filter_by_tag(get_descendants(node), *tags))
            for tags in (("a", "p", "div"), "a")
        )
        page_link_ratio = count_link_chars(body) / count_chars(body)
        return composite_density(
            count_chars(node),
            num_tags,
            count_link_chars(node),
            num_links,
            page_link_ratio,
        )

    for _ in range(60):
        body = build_tree("body", 3)
        nodes, density_tree = [body, "", *get_descendants(body)], DensityTree(
            parse(to_html(body))
        )
        density_sums = [
            0 if isinstance(node, str) else sum(map(compute_density, node[1]))
            for node in nodes
        ]
        assert density_tree.density == pytest.approx(
            [compute_density(node) for node in nodes]
        )
        assert density_tree.density_sum == pytest.approx(density_sums)
        densest = max(
            filter_by_tag(nodes, "body", "div"),
            key=lambda node: density_sums[nodes.index(node)],
        )
        assert all(
            text in extract_main_text(to_html(body))
            for _, (text,) in filter_by_tag(densest[1], "p")
        )


def test_page_wrapper_is_not_treated_as_boilerplate():
    assert (
        extract_main_text(
            f'<form><div class="has-sidebar"><div>{BODY_HTML}</div></div></form>'
        )
        == EXPECTED_TEXT
    )
    assert (
        extract_main_text(
            f'<article class="tag-social">{BODY_HTML}</article><nav>{NOISE}</nav>'
        )
        == EXPECTED_TEXT
    )


def test_large_comment_section_is_not_treated_as_page_wrapper():
    comments = f'<div id="comments"><article><h1>Re</h1><p>{NOISE}</article></div>'
    assert extract_main_text(f"<div>{BODY_HTML}</div>{comments}") == EXPECTED_TEXT


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain  text", "plain text"),
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;amp; &#x41;&lt;p&gt; 1 < 2</p>",
            "a bc &amp; A<p> 1 < 2",
        ),
        ("<p>a<br>b<ul><li>c<li>d</ul>e", "a\nb\nc\nd\ne"),
        ('<p title="a > b">c</p></div></b><p>d<a href="cut', "c\nd"),
        ("<head><title>T</title><style>p {}</style></head><nav>menu</nav>", ""),
        ("<p>a<!-- never closed <p>b", "a"),
        (
            f"<div><p>aa bb</p></div><div><p>cc dd</p></div><ul>{LINKS_HTML}",
            "aa bb\ncc dd",
        ),
    ],
)
def test_handles_block_elements_entities_and_malformed_html(page, text):
    assert extract_main_text(page) == text


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b><p>", "</p>", "<a ", "<!--", "<script ", "<p a='", "<li><ul>", "9"],
)
def test_pathological_html_takes_linear_time(piece):
    assert extract_main_text("<p>text</p>&#" + piece * 20_000).startswith(
        ("text", "&#")
    )


def test_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, BODY_HTML),
        (None, BODY_HTML),
        (3, f"<p>{FIRST}" * 3000),
    ]
    pages_df = with_clashing_columns(make_corpus(spark, rows, ("page_id", "html")))
    result = with_main_text(pages_df.selectExpr("*", "1 AS text")).collect()
    assert all(map(untouched, result))
    expected = ["", "", EXPECTED_TEXT, EXPECTED_TEXT, "\n".join([FIRST] * 3000)]
    assert sorted(row.text for row in result) == sorted(expected)
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_sample_data_with_and_without_semantic_tags(spark, sample_dir):
    expected, div_page_matches = [], []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
        div_page = re.sub(
            "<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page["html"]
        )
        div_page_matches.append(extract_main_text(div_page) == text)
    assert_same_rows(page_main_texts(spark, sample_dir), expected)
    assert sum(div_page_matches) >= 0.95 * len(expected)
