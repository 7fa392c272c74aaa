"""Test main-text extraction on synthetic sites and pages."""

import html
import math
import re

import pytest

from kitchenscope.llm.queries import page_main_text
from kitchenscope.llm.style_tree import extract_main_text, build_site_style_tree
from kitchenscope.sources.files import create_small_dataframe
from tests.helpers import load_table, collect_sorted_tuples
from tests.llm.helpers import generate_prose

PAGE_SCHEMA = "page_id bigint, url string, html string"


def site(spark, pages, url_template="https://news.example.org/{}"):
    return create_small_dataframe(
        spark,
        [(n, url_template.format(n), page) for n, page in enumerate(pages)],
        PAGE_SCHEMA,
    )


def collect_main_texts(df):
    return [
        text
        for _, text in collect_sorted_tuples(extract_main_text(df), "page_id", "text")
    ]


def test_removes_site_boilerplate_using_entropy_alone(spark, either_size):
    """The markup does not distinguish the template from the article, and the template is longer."""
    articles = [generate_prose(n, 30 * (1 + n % 3), 30) for n in range(6)]
    pages = [
        f"<div>{generate_prose(90, 200, 999)}</div><div>{''.join(f'<p>{p}' for p in article.splitlines())}"
        f"<div>Thanks for reading; {n}7 readers liked this.</div></div><div>{generate_prose(91)}</div>"
        for n, article in enumerate(articles)
    ]
    assert collect_main_texts(site(spark, pages)) == articles
    assert all(
        generate_prose(90, 200, 999) in text
        for text in collect_main_texts(site(spark, pages, "//{}.org"))
    )


def test_style_tree_entropies_for_small_site(spark):
    pages = [
        f"<div>same</div><div>{content}</div>"
        for content in ("a", "b<ul></ul>", "c", "d<ul></ul>")
    ]
    actual = collect_sorted_tuples(
        build_site_style_tree(site(spark, pages + pages[:1])).drop("node")
    )
    expected = [
        (2, 1, 0, 1),
        (4, 1, 0, 1 - math.log(4, 5)),
        (4, 1, 0, 1),
        (4, 2, 0.5, 1),
    ]
    assert actual == [pytest.approx(row) for row in expected]


def test_preserves_articles_with_duplicate_pages_and_shared_paragraphs(spark):
    pages = [
        f"<nav>Top</nav><article><p>Opening.<p>{generate_prose(n // 4, 9)}</article>"
        for n in range(9)
    ]
    assert collect_main_texts(site(spark, pages)) == [
        f"Opening.\n{generate_prose(n // 4, 9)}" for n in range(9)
    ]


def test_preserves_numbers_in_article_tables(spark):
    cells = [(f"{n + 10}", f"{n}.5 kg") for n in range(8)]
    pages = [
        f"<article><p>{generate_prose(n, 20)}<table><tr><td>{count}<td>{weight}</table></article>"
        for n, (count, weight) in enumerate(cells)
    ]
    expected = ["\n".join([generate_prose(n, 20), *row]) for n, row in enumerate(cells)]
    assert collect_main_texts(site(spark, pages)) == expected


def test_single_page_sites_with_edge_case_markup(spark):
    article = generate_prose(1, 20)
    cases = {
        "<title>T</title><script>s='</p>'</script><p>a &amp;lt; <b>b</b>c\n &#233;<br>d": (
            "a &lt; bc é\nd"
        ),
        '<p title="a>b">1 < 2<!-- <p>no --> &copy<style>p{}': "1 < 2 ©",
        f"<header><h1>Site</h1></header><main><article><header><h1>Title</h1></header><p>{article}"
        f'<ul><li>one<li>two</ul><p class="ad-slot">Buy<p>See <a href="/">this</a>.'
        f'<div id="readerComments"><article>{generate_prose(2, 300)}</article></div></article></main>'
        "<div>Unlabelled offer</div><aside>More</aside><form>Name<input></form><p hidden>x": (
            f"Title\n{article}\none\ntwo\nSee this."
        ),
        f'<form><div class="has-sidebar"><h1>T</h1>{article}</div><footer>F</footer></form>': (
            f"T\n{article}"
        ),
        f'<div><a href="a">Home</a> | <a href="b">About us</a></div></div><div>{article}': article,
        "<div>" * 5000 + "deep": "deep",
        "<header><h1>Site</h1><nav>Menu</nav></header><article></article>": "",
        f'<div class="story share-enabled"><h1>T</h1>{article}</div>': f"T\n{article}",
        "plain text": "plain text",
        '<p>a <span class="ad"><span>Buy</span> now</span>b<i hidden>x</i> c': "a b c",
        '<p>a<span class="advert">never closed<p>b <img class="ad">c': "a\nb c",
        '<pre>x <span class="comment"># why</span></pre>': "x # why",
        f'<p>{article}<p id="4ad1">kept<p class="p-ad3f">too<p id="ad300x250">Buy': (
            f"{article}\nkept\ntoo"
        ),
    }
    assert collect_main_texts(site(spark, cases, "https://{}.example.org")) == list(
        cases.values()
    )


def test_extracts_article_text_from_sample_pages(spark, medium_data):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (
            row["page_id"],
            row["url"],
            extract_article(row["html"]),
            len(extract_article(row["html"])),
        )
        for row in load_table(medium_data, "pages")
    ]
    assert collect_sorted_tuples(page_main_text(spark, medium_data)) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_prose(1, 100_000)
    rows = [(None, None, None), (1, None, "<p>a"), (1, None, "<p>a"), (2, "no url", "")]
    rows.append((3, "http://[::1]:80/", long_text.replace("\n", "<p>")))
    df = create_small_dataframe(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS site", "3 AS page"
    )
    actual = collect_sorted_tuples(extract_main_text(df), "page_id", "text")
    assert actual == [(None, ""), (1, "a"), (1, "a"), (2, ""), (3, long_text)]
    assert extract_main_text(site(spark, [])).isEmpty()
