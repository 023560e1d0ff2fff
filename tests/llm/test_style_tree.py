"""Test main text extraction on synthetic sites with known article text."""

import html
import math
import random
import re

import pyarrow as pa
import pytest

from daybook.llm import style_tree
from daybook.llm.page_tree import parse_page
from daybook.llm.queries import page_texts
from daybook.llm.style_tree import extract_main_text, build_site_style_trees
from tests.llm.corpus import random_words, read_sample_columns, table
from tests.support import to_multiset, values


def create_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def extract_texts(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return [
        text
        for _, text in values(
            extract_main_text(create_pages_df(spark, rows_with_ids)), "page_id", "text"
        )
    ]


def make_non_semantic_page(rng, article):
    """Build a page with no semantic markup to distinguish the template from the article."""
    advert = rng.choice(
        ["Buy more rope today", "Lamps at half price", "Sail away for less"]
    )
    teasers = "".join(
        f'<div><a href="/x">{" ".join(random_words(rng, 4))}</a></div>'
        for _ in range(3)
    )
    return (
        '<div class="a"><div class="b">Harbour News<div>Tides and weather</div></div>'
        f'<div class="c">{advert}</div><div class="d" id="post-{rng.randrange(999)}">'
        f"<h1>{article[0]}</h1><p>{'<p>'.join(article[1:])}"
        f'<div class="e">Tell your friends</div></div><div class="f">{teasers}</div>Printed on the pier</div>'
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P>a <b>b</B>c\n\t d<p>e<br/>f</div>g", ["a bc d", "e", "f", "g"]),
        (
            "1 < 2 &lt;p&gt; &amp;amp; &#x1F334;&nbsp;&copy",
            ["1 < 2 <p> &amp; \U0001f334 ©"],
        ),
        ('<script>"</p>"</SCRIPT >a<!-- <p>x --><?x?>b<style>p{}', ["ab"]),
        ("""<p title="a>b" lang='>'>c<img alt=it's>d<p class="cut""", ["cd"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000 + "<a b='" * 50_000, ["deep"]),
    ],
    ids=["blocks", "references", "raw text", "attributes", "implied ends", "hostile"],
)
def test_parses_malformed_html(markup, blocks):
    assert [block.text for block in parse_page(markup)[1]] == blocks


def test_learns_template_per_host_without_semantic_markup(spark):
    rng = random.Random(0)
    articles = [
        [" ".join(random_words(rng, 12)) for _ in range(rng.randint(2, 5))]
        + ["More soon"]
        for _ in range(40)
    ]
    articles += [articles[0]] * 20
    urls = ["https://news.example/a", "HTTP://user@WWW.News.example:80?b"]
    rows = [
        (rng.choice(urls), make_non_semantic_page(rng, article)) for article in articles
    ]
    *actual, other_host_text = extract_texts(
        spark, [*rows, ("https://other.example/", rows[1][1])]
    )
    assert actual == list(map("\n".join, articles))
    assert "Harbour News" in other_host_text


def test_removes_template_from_small_section_of_large_host(spark):
    rng = random.Random(2)
    articles = [[" ".join(random_words(rng, 12)) for _ in range(3)] for _ in range(40)]
    stories = [" ".join(random_words(rng, 5)) for _ in range(12_000)]
    pages = [make_non_semantic_page(rng, article) for article in articles] + [
        f"<p>{story}" for story in stories
    ]
    actual = extract_texts(spark, [("//news.example", page) for page in pages])
    assert actual[:40] == list(map("\n".join, articles))
    assert actual[40:] == stories


def test_scores_and_keeps_rare_content_nested_in_template(spark):
    notes = [f"<div class=n>note {i}</div>" for i in range(3)] + [""] * 1000
    pages = [
        f"<div class=a>Harbour News{note}</div><p>story {i}"
        for i, note in enumerate(notes)
    ]
    actual = extract_texts(spark, [("//news.example", page) for page in pages])
    assert actual[:4] == [
        "note 0\nstory 0",
        "note 1\nstory 1",
        "note 2\nstory 2",
        "story 3",
    ]


def test_tree_split_across_steps_and_tasks_is_classified_as_one_tree(
    spark, monkeypatch
):
    monkeypatch.setattr(style_tree, "TASK_NODES", 4)
    monkeypatch.setattr(style_tree, "LISTED_NODES", 1)
    rng = random.Random(3)
    articles = [[" ".join(random_words(rng, 12)) for _ in range(3)] for _ in range(40)]
    pages = [make_non_semantic_page(rng, article) for article in articles]
    # Text unique to one page is removed only if its enclosing subtree is classified as boilerplate.
    pages[0] = pages[0].replace("Harbour News", "Harbour News<div class=z>Gale</div>")
    rows = [("//news.example", page) for page in [*pages, pages[1], None]] + [
        (None, "plain")
    ]
    rows += [("//small.example", f"<div>Menu</div><p>{i}") for i in range(3)]
    assert extract_texts(spark, rows) == [
        *map("\n".join, [*articles, articles[1]]),
        "",
        "plain",
        "0",
        "1",
        "2",
    ]


def test_removes_deeply_nested_template(spark):
    rows = [("//deep.example", f"{'<div>' * 5000}Menu<p>{i}") for i in range(3)]
    assert extract_texts(spark, rows) == ["0", "1", "2"]


def test_importance_is_one_minus_block_entropy_across_pages(spark):
    rows = [
        ("site", f"<h1>same</h1><h2>half {i % 2}</h2><h3>own {i}</h3>")
        for i in range(16)
    ]
    nodes_df = build_site_style_trees(
        table(spark, rows, host=pa.string(), text=pa.string())
    )
    assert values(nodes_df.filter("is_text"), "importance") == pytest.approx(
        [0, 1 - math.log(8, 16), 1]
    )
    assert set(values(nodes_df.filter("NOT is_text"), "importance")) == {0}


def test_removes_boilerplate_using_markup_when_host_is_missing(spark):
    article = "<article><header><h1>Title</h1></header><p>Story<form>Vote</form>"
    article += "<div class='shareBar'>Share</div></article>"
    comments = "<section id=comments><article><p>First!</article></section>"
    boilerplate = (
        "<header>Site</header><nav>Home</nav><div class='cookie-notice'>OK?</div>"
    )
    boilerplate += "<p hidden>x<aside>More</aside>"
    pages = [
        f"{boilerplate}<div>Loose</div>{article}{comments}<footer>End",
        f"<form><div class='with-sidebar'>{boilerplate}{article}{comments}</div></form>",
        f"{boilerplate}<div><h1>Title</h1><p>Story</div>{comments}",
        "<div><h1>Title</h1></div><article>Story</article>",
    ]
    assert (
        extract_texts(spark, [(None, page) for page in pages]) == ["Title\nStory"] * 4
    )


def test_handles_edge_cases_duplicate_pages_and_long_page(spark):
    long_page_words = random_words(random.Random(1), 30_000)
    rows = [
        (1, "http://a.example", None),
        (1, "http://a.example", ""),
        (None, "not a url", "plain"),
        (2, None, "<nav>x"),
    ]
    rows += [(3, "//b.example", "<div>the only story</div>")] * 5 + [
        (4, "//c.example", "<p>".join(long_page_words))
    ]
    texts = ["", "", "plain", "", *["the only story"] * 5, "\n".join(long_page_words)]
    expected = [
        {"page_id": row[0], "url": row[1], "text": text}
        for row, text in zip(rows, texts)
    ]
    assert to_multiset(extract_main_text(create_pages_df(spark, rows))) == to_multiset(
        expected
    )
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, large_sample_dir):
    expected = []
    for page_id, url, page in sorted(
        read_sample_columns(large_sample_dir, "pages", "page_id", "url", "html")
    ):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert (
        values(page_texts(spark, large_sample_dir), "page_id", "url", "text", "n_chars")
        == expected
    )
