"""Tests for main text extraction, using synthetic sites and pages."""

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import generate_prose, table, with_clashing_columns
from tests.support import as_if_huge, assert_same_rows
from tillbook.llm import queries, style_tree
from tillbook.llm.page_branches import StyleTreePage
from tillbook.llm.style_tree import build_style_trees, extract_main_text

PAGE_SCHEMA = "page_id long, url string, html string"


def make_page_without_hints(paragraphs, visits=0):
    """Build a page whose boilerplate is detectable only by comparing pages of the same site."""
    return (
        "<body><div>The Daily Example, all the news that is fit to invent</div><div>"
        + "".join(
            f"<p>{paragraph}</p>"
            for paragraph in [*paragraphs, "Tell a friend about this"]
        )
        + "</div><div><p>Printed with care by the people of Example Street</p>"
        + f"<p>No part of this may be taken seriously by anyone</p><div>{visits}</div></div></body>"
    )


def test_query_returns_article_text(spark, corpus):
    def build_expected_row(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page.page_id, page.url, text, len(text)

    pages = spark.read.parquet(f"{corpus}/pages.parquet").collect()
    assert_same_rows(
        queries.page_main_texts(spark, corpus), map(build_expected_row, pages)
    )


def test_detects_boilerplate_per_site_from_entropy_alone(spark):
    rng = random.Random(0)
    articles = [
        [generate_prose(rng, 2) for _ in range(rng.randint(1, 4))] for _ in range(200)
    ]
    articles += [[]] + [
        [generate_prose(rng, 2), "A line that many articles quote"] for _ in range(99)
    ]
    hosts = ["http://daily.example", "HTTPS://me@Daily.Example:8080"]
    rows = [
        (n, f"{hosts[n % 2]}/{n}", make_page_without_hints(article, n))
        for n, article in enumerate(articles)
    ]
    rows[200] = (200, rows[200][1], make_page_without_hints([], ""))
    other_site_row = (300, "http://other.example", make_page_without_hints(["Alone"]))
    pages_df = table(spark, [*rows, other_site_row], PAGE_SCHEMA)
    with as_if_huge(spark):
        texts = dict(extract_main_text(pages_df).drop("url").collect())
    assert "Example Street" in texts.pop(300)
    assert texts == {
        page_id: "\n".join(article) for page_id, article in enumerate(articles)
    }


@pytest.mark.parametrize("is_crowded", [False, True])
def test_learns_layout_used_by_under_one_percent_of_hot_host_pages(
    spark, monkeypatch, is_crowded
):
    if is_crowded:
        monkeypatch.setattr(style_tree, "SHARED_NOISE_IDS", 1)
    rng = random.Random(3)
    articles = [generate_prose(rng, 2) for _ in range(1200)]
    layout = "<div>The Weekly Example</div><div><p>{}</p></div><div><p>Printed with care</p></div>"
    sources = [layout.format(article) for article in articles[:10]]
    sources += [f"<section><p>{article}</p></section>" for article in articles[10:]]
    pages_df = table(
        spark,
        [(n, "//a.example", source) for n, source in enumerate(sources)],
        PAGE_SCHEMA,
    )
    with as_if_huge(spark):
        texts = dict(extract_main_text(pages_df).drop("url").collect())
    assert [n for n, article in enumerate(articles) if texts[n] != article] == []


def test_removes_boilerplate_from_each_layout_of_a_host(spark):
    rng = random.Random(4)
    articles = [generate_prose(rng, 2) for _ in range(334)]
    layout = "<section><p>{}</p><p>Write to the editor</p></section>"
    sources = [
        make_page_without_hints([article], n)
        for n, article in enumerate(articles[:300])
    ]
    sources += [layout.format(article) for article in articles[300:]]
    pages_df = table(
        spark,
        [(n, "//a.example", source) for n, source in enumerate(sources)],
        PAGE_SCHEMA,
    )
    texts = dict(extract_main_text(pages_df).drop("url").collect())
    assert [n for n, article in enumerate(articles) if texts[n] != article] == []


def test_site_statistics_select_short_article_over_long_unmarked_comments(spark):
    rng = random.Random(2)
    layout = "<div class=a><h2>Title {}</h2><p>{}</p></div><div class=b><p>{}</p></div>"
    articles = [generate_prose(rng, 40) for _ in range(5)] + ["Brief."]
    sources = (
        layout.format(n, article, generate_prose(rng, 9))
        for n, article in enumerate(articles)
    )
    pages_df = table(
        spark,
        [(n, "//a.example", source) for n, source in enumerate(sources)],
        PAGE_SCHEMA,
    )
    expected = [(n, f"Title {n}\n{article}") for n, article in enumerate(articles)]
    assert_same_rows(extract_main_text(pages_df).drop("url"), expected)


def test_extracts_full_article_split_across_containers_in_main_element(spark):
    rng = random.Random(5)
    layout = (
        "<main><div class=lead><h1>{}</h1><p>{}</p></div><div class=more><p>{}</p></div>"
        "<div class=ad>{}</div><div>Printed with care</div></main><div class=b><p>{}</p></div>"
    )
    articles = [
        (f"Title {n}", generate_prose(rng, 20), generate_prose(rng, 5))
        for n in range(6)
    ]
    sources = (
        layout.format(*article, generate_prose(rng, 1), generate_prose(rng, 1))
        for article in articles
    )
    pages_df = table(
        spark,
        [(n, "//a.example", source) for n, source in enumerate(sources)],
        PAGE_SCHEMA,
    )
    texts = dict(extract_main_text(pages_df).drop("url").collect())
    assert [
        n for n, article in enumerate(articles) if texts[n] != "\n".join(article)
    ] == []


def test_importance_matches_hand_computed_values(spark):
    suffixes = ["<ul></ul>", "", ""]
    rows = [
        (n, "//a.example", f"<div>fixed</div><p>text{n}</p>{suffixes[n]}")
        for n in range(3)
    ]
    nodes = build_style_trees(table(spark, rows, PAGE_SCHEMA)).collect()
    fixed_importance = 1 - 1.0986 / 1.3863
    body_style_entropy = 0.5794
    body_importance = (
        0.19 * body_style_entropy + 0.81 * (0.9 * fixed_importance + 0.9) / 2
    )
    expected = sorted(
        [fixed_importance, 0.9 * fixed_importance, 1.0, 0.9, body_importance]
    )
    assert sorted(node.importance for node in nodes) == pytest.approx(
        expected, abs=1e-3
    )


def test_importance_propagates_up_every_level_of_deep_tree(spark):
    rows = [
        (n, "//a.example", f"<p>text{n}</p>" + "<div>" * 20 + "fixed") for n in range(3)
    ]
    nodes = build_style_trees(table(spark, rows, PAGE_SCHEMA)).collect()
    importance_by_level = [(1 - math.log(3, 4)) * 0.9**level for level in range(21)]
    expected = sorted(
        [*importance_by_level, 1.0, 0.9, 0.9 * (importance_by_level[-1] + 0.9) / 2]
    )
    assert sorted(node.importance for node in nodes) == pytest.approx(expected)


def test_handles_edge_case_rows_and_duplicates(spark):
    long_text = generate_prose(random.Random(1), 20_000)
    duplicate_layout = "<div class=ad>Offer {}</div><div><p>The same story</p></div>"
    reprint_layout = "<p>Day {}</p><article><h1>Reprint</h1><p>Told again</p></article>"
    cases = [
        (0, None, "<p>No address</p>", "No address"),
        (1, "not a url", "bare text", "bare text"),
        (None, "http://a.example", None, ""),
        (2, "http://a.example", "", ""),
        (3, "http://a.example", "<div>" * 20_000 + long_text, long_text),
        *[
            (4, "http://b.example", duplicate_layout.format(n // 2), "The same story")
            for n in range(12)
        ],
        *[
            (n, "http://c.example", reprint_layout.format(n), "Reprint\nTold again")
            for n in range(10, 20)
        ],
    ]
    pages_df = with_clashing_columns(
        table(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    assert_same_rows(
        extract_main_text(pages_df), [(*case[:2], case[3]) for case in cases]
    )
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;&lt;d&gt;&#233;&#x1F642;&nbsp; e </p>",
            "a bc &<d>é🙂 e",
        ),
        (
            "<P>one<P>two<br>three<ul><li>four<li>five</ul>",
            "one\ntwo\nthree\nfour\nfive",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
        ("<div>before<p>inside</p>after</div></div></span>", "before\ninside\nafter"),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p>a',
            "a",
        ),
        ('<p title="1 > 0">1 < 2 &unknown;</p><a href="cut', "1 < 2 &unknown;"),
        (
            "<p>a <span class=ad>buy <i>now</i></span>b<button>go</button><svg/>c",
            "a bc",
        ),
        (
            "<p hidden>x<p style='display: none'>y</p><noscript><p>z</p></noscript><p>a",
            "a",
        ),
        (
            "<pre><span class=comment># note</span></pre><div class=x4ad7f>a</div>",
            "# note\na",
        ),
        (
            "<header><h1>S</h1></header><article><header><h1>T</h1></header><p>a</article>",
            "T\na",
        ),
        (
            "<h1>T</h1><p>a</p><aside>x</aside><form>y</form><div id=cookieNotice>z</div>",
            "T\na",
        ),
        (
            "<article>a</article><section id=comments><article>a long reply</article></section>",
            "a",
        ),
        ("<article><p>story</p><article>a reply</article></article>", "story"),
        (
            "<form><div class=with-sidebar><h1>Title</h1><p>story</p></div></form>",
            "Title\nstory",
        ),
        (
            "<div><a>Up</a> <a>News</a></div><p>see <a>this</a></p><p><a>that</a>",
            "see this\nthat",
        ),
        (
            "<div class=a><h1>T</h1><p>the story</p></div><div class=b><p>hi</div>",
            "T\nthe story",
        ),
        (
            "<div class=a><h1>A long title</h1></div><div class=b>text</div>",
            "A long title\ntext",
        ),
        (
            "<section><p>the long first part</section><section><p>end",
            "the long first part\nend",
        ),
        (
            "<main><div class=a><h1>T</h1><p>the lead</p></div><p>end</main><p>x",
            "T\nthe lead\nend",
        ),
        (
            "<div><h1>T</h1><p>the lead</p></div><main><p>end</main><p>x",
            "T\nthe lead\nend",
        ),
        ("<main><article><h1>T</h1><p>story</p></article><p>x</main>", "T\nstory"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_single_page(source, text):
    assert StyleTreePage(source).main_text(set()) == text


TAGS = [
    "p",
    "div",
    "li",
    "td",
    "tr",
    "a",
    "h1",
    "h2",
    "svg",
    "nav",
    "main",
    "article",
    "script",
]
FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", "<{} hidden>")
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, *"<>&\"'= ", "<!--", "text", "more"])).map(
        "".join
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(source):
    page = StyleTreePage(source)
    assert page.observations()
    assert all(
        line == line.strip() != "" for line in page.main_text(set()).splitlines()
    )
