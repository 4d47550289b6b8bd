"""Tests for boilerplate removal. All pages and reader comments are synthetic test data."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.support import collect_by_id, prose
from tillwise.llm import queries
from tillwise.llm.page_blocks import parse_page
from tillwise.llm.style_tree import extract_main_text


def extract(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    result_df = extract_main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )
    return [row.text for row in result_df.orderBy("page_id").collect()]


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    rows = collect_by_id(queries.page_texts(spark, medium_dir), "page_id")
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected = "\n".join(filter(None, blocks))
        assert rows[page["page_id"]][2:] == (expected, len(expected))


def test_entropy_removes_template_without_markup_hints(spark):
    def make_page(page_no):
        return (
            f"<div class=a>{prose('top', 20)}</div><div><h2>Story {page_no}</h2><p>{prose(page_no, 40)}"
            f"<div class=z>Printed from our site.</div></div><div>{prose('bottom', 60)}</div>"
        )

    same_site_pages = [(f"https://News.example/{i}", make_page(i)) for i in range(6)]
    texts = extract(
        spark, [*same_site_pages, ("https://elsewhere.example/", make_page(0))]
    )
    assert texts[:6] == [f"Story {i}\n{prose(i, 40)}" for i in range(6)]
    assert prose("bottom", 60) in texts[6]


def test_removes_boilerplate_that_differs_on_every_page(spark):
    def make_page(page_no):
        noise = prose(f"noise{page_no}", 30)
        return (
            f"<div class='page has-sidebar'><header><h1>{noise}</h1></header><div id=cookieNotice>{noise}</div>"
            f"<main><article><header><h1>Title {page_no}</h1></header><p>{prose(page_no, 200)}</p>"
            f"<div class='ad-slot'>{noise}</div><ul><li><a href=/x>{noise}</a></ul>"
            f"<ul class=steps><li>Step {page_no}</ul></article>"
            f"<section id=comments><article><p>{noise}</article></section></main>"
            f"<div>{noise}</div><form>{noise}</form></div>"
        )

    texts = extract(spark, [("http://a.example/", make_page(i)) for i in range(3)])
    assert texts == [f"Title {i}\n{prose(i, 200)}\nStep {i}" for i in range(3)]


def test_keeps_short_articles_in_large_template_with_many_rare_layouts(spark):
    def make_page(page_no):
        rare_layout = "<div class=z>Printed from our site.</div>" * (
            page_no if page_no < 40 else 0
        )
        return f"<div class=frame><div class=a>{prose('terms', 1500)}</div><p>Story {page_no}</p>{rare_layout}</div>"

    texts = extract(spark, [("http://a.example/", make_page(i)) for i in range(400)])
    assert texts[40:] == [f"Story {i}" for i in range(40, 400)]


def test_removes_boilerplate_and_template_at_any_nesting_depth(spark):
    def make_page(page_no, depth):
        noise = prose(f"noise{page_no}", 30)
        return (
            f"{'<div>' * depth}<nav><ul><li>{noise}</ul></nav><div><h2>Story {page_no}</h2><p>{prose(page_no, 80)}</div>"
            f"<div class=z><p>Printed from our site.</div><div id=comments><div><p>{noise}</div></div><footer>{noise}"
        )

    depths = (0, 46, 47, 60, 2000)
    pages = [
        (f"http://depth{depth}.example/", make_page(i, depth))
        for depth in depths
        for i in range(3)
    ]
    assert extract(spark, pages) == [
        f"Story {i}\n{prose(i, 80)}" for i in range(3)
    ] * len(depths)


def test_duplicate_articles_are_not_classified_as_template(spark):
    pages = [
        ("http://a.example/", f"<div class=ad>Offer {i}</div><p>The one story.")
        for i in range(9)
    ]
    edge_cases = [
        (None, "plain <b>text"),
        ("nonsense", None),
        ("", ""),
        ("http://b.example", "<nav>Home</nav>"),
    ]
    assert extract(spark, pages + edge_cases) == ["The one story."] * 9 + [
        "plain text",
        "",
        "",
        "",
    ]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<P>a&amp;lt;b &#x41;\n c<br>d<p>un<i>broken</i>",
            ["a&lt;b A c d", "unbroken"],
        ),
        ('<script>x="</p><p>no"</script><!-- <p>no --><p title="a>b">1 < 2', ["1 < 2"]),
        ("<table><tr><td>a<td>b<tr><td>c</table></div>d", ["a", "b", "c", "d"]),
        ("<svg/>kept<style>never closed", ["kept"]),
        pytest.param("<div>x" * 5000, ["x"] * 5000, id="deep"),
        pytest.param("y" + '<a b="' * 50_000, ["y"], id="unclosed"),
    ],
)
def test_parses_malformed_html(markup, expected):
    assert [block.text for block in parse_page(markup)[1]] == expected
