"""Test extraction and pagination against a plain Python reference on the same pages."""

import json
import re

import pytest
from jobmart.operators import selector_learning
from jobmart.operators.selector_learning import propose_selectors
from jobmart.plans import redesign, scraping
from jobmart.schemas import RAW_POSTING
from jobmart.sources.keyword_store import raw_store, with_job_no
from tests.support import (
    assert_same_rows,
    make_card,
    make_df,
    make_page,
    collect_tuples,
)


def assert_matches(actual, expected):
    assert_same_rows(
        actual.toArrow(),
        [{name: row[name] for name in actual.columns} for row in expected],
    )


HEADING = '<h2><a href="/jobs/p/j1?src=x">T</a> <span>New</span></h2>'

# Synthetic card bodies, each paired with the expected values of the fields under test.
EDGE_CASE_CARDS = [
    (
        "",
        {
            "company": "Unknown",
            "location": "Egypt",
            "job_type": "Unknown",
            "skills": [],
            "posted_date": "Unknown",
        },
    ),
    (
        '<a href="/company/1">B</a><a href="/jobs/c/1"> </a>',
        {"company": "", "company_guessed": False},
    ),
    (
        '<a>no link</a><a href="/x">REMOTE</a><a href="/y">x - -</a>',
        {"company": "x -", "company_guessed": True},
    ),
    (
        "<span>Giza ,Egypt</span><span>3 Years</span><span>Full Time</span>",
        {"location": "Giza, Egypt"},
    ),
    (
        '<span class="location">Hybrid, Giza, Contract,remote</span>',
        {"location": "Hybrid, Giza", "job_type": "remote"},
    ),
    (
        '<span class="location">Remote,Hybrid</span>',
        {"location": "Remote,Hybrid", "job_type": "Hybrid"},
    ),
    (
        '<span class="location">, Remote</span><a class="type"></a>',
        {"location": "", "job_type": ""},
    ),
    ('<span class="Location">B</span><span class="location"></span>', {"location": ""}),
    ('<i class="fa-briefcase\tfas"></i> text <span>any</span>', {"experience": "any"}),
    (
        '<i class="fas fa-briefcases"></i><span>any</span>',
        {"experience": "Not specified"},
    ),
    ("<div>Needs <p>٣ or more YRS</p></div>", {"experience": "Needs ٣ or more YRS"}),
    (f"<div>{'x' * 45} <p>3 yrs</p></div>", {"experience": "3 yrs"}),
    (
        '<a class="tag">B</a><a href="/skills/1"> </a>',
        {"skills": [], "skills_guessed": False},
    ),
    (
        '<a href="/TAG"></a><a href="/1">Go</a><a href="/1">Go</a><a href="/2">2years</a>',
        {"skills": ["", "Go", "Go"]},
    ),
    ('<span class="date" datetime="">today</span>', {"posted_date": "today"}),
    ("<p>Market</p><p>émay</p><p>3 May, 2026</p>", {"posted_date": "3 May, 2026"}),
]


def test_pagination_outcomes(spark):
    fetches = [
        (1, 1, make_card("old"), "refetched", 0),
        (1, 1, make_card("a") + make_card("a"), "kept", 2),
        (1, 2, None, "failed", 0),
        (1, 3, "<p>blocked</p>", "kept", 0),
        (1, 4, make_card("a") + make_card("old"), "kept", 1),
        (1, 5, make_card("old"), "exhausted", 0),
        (1, 6, make_card("b"), "after_stop", 0),
        (1, 7, make_card("c"), "refetched", 0),
        (1, 7, make_card("c"), "over_limit", 0),
        (2, 0, make_card("a"), "over_limit", 0),
        (2, 1, make_card("a"), "kept", 1),
        (2, 3, "<h1>0 jobs</h1>", "empty", 0),
        (2, 4, None, "after_stop", 0),
    ]
    pages = [
        make_page(i, html, page_no, scrape_id)
        for i, (scrape_id, page_no, html, _, _) in enumerate(fetches)
    ]
    outcomes_df = scraping.explain_paging(
        make_df(spark, "result_pages", pages), page_limit=6
    )
    assert collect_tuples(outcomes_df, "page_id", "outcome", "new_cards") == [
        (i, *fetch[3:]) for i, fetch in enumerate(fetches)
    ]


def test_rescrape_is_idempotent_and_preserves_keywords_with_no_scraped_postings(
    spark, tmp_path
):
    def scrape(*pages):
        upsert_result = scraping.scrape_to_raw_store(
            make_df(spark, "result_pages", pages), str(tmp_path)
        )
        stored_df = with_job_no(raw_store(spark, str(tmp_path)).read())
        counters = collect_tuples(
            upsert_result.counters, "keyword_slug", "appended_count", "updated_count"
        )
        return counters, collect_tuples(stored_df, "job_no", *RAW_POSTING)

    first_counters, first_rows = scrape(
        make_page(1, make_card("b") + make_card("a")),
        make_page(2, make_card("c"), scrape_id=2, keyword="other"),
    )
    second_counters, second_rows = scrape(
        make_page(1, make_card("b") + make_card("a")),
        make_page(2, None, scrape_id=2, keyword="other"),
    )

    assert first_counters == [("data_engineer", 2, 0), ("other", 1, 0)]
    assert second_counters == [("data_engineer", 0, 2)]
    assert second_rows == first_rows


def make_redesigned_card(job_id):
    company_html = "".join(f"<u>{letter}</u>" for letter in f"The Firm {job_id} -")
    return (
        f'<li class="offer x{job_id}"><h3><a href="/jobs/p/{job_id}">Role {job_id}</a></h3><em data-part="firm">{company_html}</em>'
        '<i class="pin"></i><em>Maadi, Cairo, Egypt</em><i></i><em class="years">2 - 4 Yrs of Exp</em>'
        f'<ul><li class="chip">Python</li><li class="chip">SQL</li><li><a href="/jobs/p/{job_id}">Apply</a></li></ul></li>'
    )


def test_selectors_learned_for_redesign_extract_unseen_jobs(spark, tmp_path):
    def make_redesigned_pages_df(*page_ids):
        pages = [
            make_page(
                i,
                f'<a href="/">Home</a><ol>{make_redesigned_card(i)}{make_redesigned_card(i + 3)}</ol>',
            )
            for i in page_ids
        ]
        return make_df(
            spark,
            "redesigned_pages",
            [page | {"front_end": "new"} for page in [*pages, make_page(99, None)]],
        )

    old_pages_df = make_df(
        spark,
        "result_pages",
        [make_page(i, make_card(i, f"Role {i}", f"The Firm {i}")) for i in range(6)],
    )
    proposals_df = propose_selectors(make_redesigned_pages_df(0, 1, 2), old_pages_df)

    assert dict(collect_tuples(proposals_df, "field", "selector")) == {
        "card": "li.offer",
        "title": "h3 > a",
        "company": "em[data-part='firm']",
        "location": "i.pin + em",
        "job_type": None,
        "experience": "em.years",
        "skills": "li.chip",
        "posted_date": None,
    }
    redesign.write_layouts(proposals_df, str(tmp_path / "layouts"))
    layouts = redesign.read_layouts(spark, str(tmp_path / "layouts"))
    extracted_df = redesign.extract_by_front_end(
        make_redesigned_pages_df(50), layouts, str(tmp_path)
    )
    expected = [
        (job_id, f"The Firm {job_id}", ["Python", "SQL"]) for job_id in ("50", "53")
    ]
    assert collect_tuples(extracted_df, "job_id", "company", "skills") == expected


def test_selector_learning_does_not_materialize_a_row_per_unmatched_text(
    spark, monkeypatch
):
    materialize = selector_learning.materialize
    materialized_dfs = []
    monkeypatch.setattr(
        selector_learning,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    card_template = '<li><a href="/jobs/p/{0}">Role</a><p>Blurb {0}</p><em>Maadi,Cairo , Egypt, REMOTE, Part Time</em></li>'
    new_page = make_page(
        1, f"<ol>{''.join(map(card_template.format, range(200)))}</ol>"
    ) | {"front_end": "new"}

    old_pages_df = make_df(spark, "result_pages", [make_page(1, make_card(1, "Role"))])
    proposals_df = propose_selectors(
        make_df(spark, "redesigned_pages", [new_page]), old_pages_df
    ).dropna()

    assert collect_tuples(proposals_df, "field", "examples") == [
        ("card", 200),
        ("location", 200),
        ("title", 200),
    ]
    assert max(df.count() for df in materialized_dfs) < 20


def test_manual_layout_applies_only_to_its_front_end(spark, tmp_path):
    layout = {
        "front_end": "new",
        "card": ["#none", "ol > [class^=off]"],
        "title": ['li h3 a[href$="7"]'],
    }
    (tmp_path / "layout.json").write_text(json.dumps(layout, indent=2))
    pages = [
        make_page(1, f"<ol>{make_redesigned_card(7)}{make_card('x')}")
        | {"front_end": "new"}
    ]
    pages.append(make_page(2, make_card("a")) | {"front_end": "old"})

    layouts = redesign.read_layouts(spark, str(tmp_path / "layout.json"))
    extracted_df = redesign.extract_by_front_end(
        make_df(spark, "redesigned_pages", pages), layouts, str(tmp_path)
    )

    assert collect_tuples(extracted_df, "front_end", "job_id", "title") == [
        ("new", "7", "Role 7"),
        ("old", "a", "Data Engineer"),
    ]
