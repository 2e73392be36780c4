"""Tests for main text extraction. All HTML pages defined here are synthetic."""

import math
import re
from html import unescape

import pytest

from jobmart.llm import queries
from jobmart.llm.main_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from jobmart.llm.page_boxes import extract_visible_body
from jobmart.sources.html_tree import TagCache, parse_html
from tests.llm.corpus import generate_prose, read_table_rows
from tests.support import make_df, collect_tuples

ONE, TWO, THREE, NOISE = (generate_prose(seed, 3) for seed in range(4))
ARTICLE_HTML = f"<h1>Headline</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
NAV_LINKS_HTML = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8))
SHORT_COMMENTS_HTML = "".join(
    f'<div><a href="/u/{i}">reader</a><i>today</i><p>{generate_prose(i, 1)}</p></div>'
    for i in range(10, 20)
)
LONG_COMMENTS_HTML = "".join(
    f"<div><b>reader</b> <span>today</span><p>{generate_prose(i, 9)}</p></div>"
    for i in range(20, 26)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav>"
    f"<main><article>{ARTICLE_HTML}<footer>Filed</footer></article>"
    f"<section id=comments><article><p>{NOISE * 9}</article></section></main><aside>{NOISE}</aside>",
    "named": f'<div class="page has-sidebar"><div id=cookieNotice>{NOISE}</div><div class=post>{ARTICLE_HTML}'
    f"<div class=ad-slot>{NOISE}</div><form>{NOISE}</form></div><div class=sidebar><p>{NOISE * 5}</div></div>",
    "nameless": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>We use cookies.</div><div><div>{ARTICLE_HTML}<ul>{NAV_LINKS_HTML}</ul></div>"
    f"<div>{SHORT_COMMENTS_HTML}</div></div><div>All rights reserved.</div>",
    "interrupted": f"<ul>{NAV_LINKS_HTML}</ul><h1>Headline</h1><div class=k1><p>{ONE}<p>{TWO}</div>"
    f"<div class=k2><a href=/buy>Buy</a> now</div><div class=k1><p>{THREE}</div><div class=k3>Imprint</div>",
    "lead": f"<ul>{NAV_LINKS_HTML}</ul><div><h1>Headline</h1><p>{ONE}</p><div><p>{TWO}<p>{THREE}</div></div><p>Imprint",
    "two headlines": f"<div><h1>Site</h1></div><div>{NOISE}</div><div>{ARTICLE_HTML}</div>",
    "inserts": f"<div>{ARTICLE_HTML}<div>Advert: <a href=/buy>buy now</a></div><div>{SHORT_COMMENTS_HTML}</div></div>",
    "wrapped": f"<article><h1>Headline</h1><p>{ONE}</p><div><p>{TWO}</div>"
    f"<div><p><a href=/x>{THREE[:30]}</a>{THREE[30:]}</div></article>",
    "long remarks": f"<div><div>{ARTICLE_HTML}</div><div>{LONG_COMMENTS_HTML}</div></div>",
    "remarks inside": f"<article>{ARTICLE_HTML}<section><h3>Your say</h3><div>{LONG_COMMENTS_HTML}</div></section></article>",
    "named remark": f"<article>{ARTICLE_HTML}<section><h3>Your say</h3><div class=comment>{NOISE}</div></section></article>",
    "titled thread": f"<article>{ARTICLE_HTML}<div><h2>2 Comments</h2><ol><li>{NOISE}<li>{NOISE}</ol></div></article>",
    "dated remarks": f"<article>{ARTICLE_HTML}<ol>{f'<li>by reader, <time>today</time><p>{NOISE}' * 2}</ol></article>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><p hidden>{NOISE}</p><noscript>{NOISE}</noscript></form>",
    "line breaks": f"<title>Site</title><ul>{NAV_LINKS_HTML}</ul>"
    f"<div>Headline<br><br>{ONE}<br>{TWO}<br>{THREE}</div><div>Imprint</div>",
}


def test_query_extracts_article_from_every_page(spark, data_dir):
    def extract_article(html):
        article_html = (html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1|br)>", article_html)
        )
        return "\n".join(" ".join(block) for block in blocks if block)

    expected = sorted(
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_table_rows(data_dir, "pages")
    )
    assert collect_tuples(queries.main_texts(spark, data_dir)) == [
        (*row, len(row[2])) for row in expected
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout], TagCache()).split("\n") == [
        "Headline",
        ONE,
        TWO,
        THREE,
    ]


def test_preserves_all_visible_article_text():
    html = (
        "<article><header><h1> A&nbsp;&amp;\n B </h1></header><script>'<p>'</script>"
        "<p>un<b>broken</b> <a href=x>link</a><ul><li>1<li>&#x1F600;</ul>"
        f"<blockquote><p>{ONE}</blockquote><table><tr><td>x<td>y</table><pre>a\n b</pre>&lt;end"
    )
    assert extract_page_text(html, TagCache()).split("\n") == [
        "A & B",
        "unbroken link",
        "1",
        "😀",
        ONE,
        "x",
        "y",
        "a b",
        "<end",
    ]


@pytest.mark.parametrize(
    "lookalike",
    [
        "<section><h2>Comments</h2><p>{0}</p><p>{0}</p></section>",
        "<div><div><h3><span>1</span> <span>Mix</span></h3><p>{0}</div><div><h3>2 Bake</h3><p>{0}</div></div>",
        "<div><div><b>Why?</b><p>{0}</div><div><b>How?</b><p>{0}</div></div>",
        "<ul><li>Use <code>mix</code> first<p>{0}<li>Use <code>bake</code> then<p>{0}</ul>",
    ],
)
def test_preserves_article_sections_resembling_comment_threads(lookalike):
    assert (
        extract_page_text(
            f"<article>{ARTICLE_HTML}{lookalike.format(NOISE)}</article>", TagCache()
        ).count(NOISE)
        == 2
    )


def test_preserves_article_of_timestamped_entries():
    entries = (
        f"<div><time>noon</time><p>{ONE}</div><div><time>night</time><p>{TWO}</div>"
    )
    actual = extract_page_text(
        f"<article><h1>Diary</h1><div>{entries}</div></article>", TagCache()
    )
    assert actual.split("\n") == ["Diary", "noon", ONE, "night", TWO]


def test_composite_density_matches_formula():
    body = extract_visible_body(
        parse_html(f"<p>{'x' * 80}</p><p><a href=y>{'y' * 20}</a></p>", TagCache())
    )
    expected = (
        100
        / 3
        * math.log(100 / 20 * 3 / 1)
        / math.log(math.log(100 / 80 * 20 + 0.2 * 100 + math.e))
    )
    assert (
        composite_density(body, 0.2) == pytest.approx(expected)
        and composite_density(body.children[1], 0.2) == 0
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    def extract(rows):
        columns = {
            "page_id": "bigint",
            "html": "string",
            "url": "string",
            "text": "int",
            "_utf8": "int",
        }
        pages = make_df(spark, columns, [dict(zip(columns, row)) for row in rows])
        return collect_tuples(extract_main_text(pages), "page_id", "text")

    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, "<div>" * 5000 + ONE),
        (5, f"<p>{ONE}" * 10_000),
    ]
    expected = [(1, ""), (2, ""), (3, ""), (4, ONE), (5, "\n".join([ONE] * 10_000))]
    assert extract([*rows, *[(None, "bare")] * 2]) == [*expected, *[(None, "bare")] * 2]
    assert extract([]) == []
