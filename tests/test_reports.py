"""Test reports on a small synthetic dataset with ties, nulls and dangling foreign keys. Expected rows are computed by hand."""

from datetime import date, datetime, timezone

import pytest

from jobmart.queries import cleaning, dashboard, loading, sightings
from jobmart.schemas import BRIDGE, FACT, TABLES
from tests.support import (
    append_parquet_file,
    make_posting,
    make_staged_posting,
    collect_tuples,
)

SUNDAY = date(2025, 7, 6)
MONDAY = date(2025, 7, 7)
TWO_WEEKS_ON = date(2025, 7, 21)
DANGLING_ID = 99

# Values follow each table's column order; omitted trailing columns are null.
STAR_SCHEMA_ROWS = {
    "dim_company": [(1, "Acme"), (2, "Beta"), (3, "Unused")],
    "dim_location": [(1, "Cairo"), (2, "Cairo"), (3, "cairo")],
    "dim_experience": [
        (1, "2 years", 2, 2, "entry"),
        (2, "8+ years", 8, None, "lead"),
        (3, "5 years", 5, 5, None),
    ],
    "dim_skill": [(1, "sql"), (2, "go"), (3, "é"), (4, "z")],
    "dim_date": [
        (1, SUNDAY, 40_000, 3, 7, "Eleven long"),
        (2, MONDAY),
        (3, TWO_WEEKS_ON),
    ],
    FACT: [
        (1, "a", 1, 1, 1, 1, "t" * 255, "Full Time", "k"),
        (2, "b", 1, 2, 2, 2, "Old", None, "k"),
        (3, "c", 1, 3, 1, 2, "T", None, ""),
        (4, "d", 2, DANGLING_ID, None, DANGLING_ID, "T", None, None),
        (5, "e", DANGLING_ID, None, 3, 3, "T", None, None),
    ],
    BRIDGE: [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 1),
        (5, 1),
        (4, DANGLING_ID),
        (DANGLING_ID, 1),
    ],
}


def make_timestamp(hour):
    return datetime(2026, 1, 11, hour, tzinfo=timezone.utc)


def make_date(day):
    return date(2026, 1, day)


RAW_POSTINGS = [
    make_posting(
        "stale",
        keyword="C++",
        run_date=make_date(11),
        scraped_at="2026-01-11T09:00:00Z",
    ),
    make_posting(
        "stale",
        keyword="C#",
        run_date=make_date(11),
        scraped_at="2026-01-11T11:00:00+02:00",
    ),
    make_posting(
        "stale",
        keyword="C#",
        run_date=make_date(15),
        scraped_at="2026-01-11T10:00:00+02:00",
    ),
    make_posting(
        "undated", keyword="", run_date=make_date(12), scraped_at="2026-01-11T09:00:00Z"
    ),
    make_posting("undated", keyword=None, run_date=make_date(13), scraped_at="never"),
    make_posting("tied", run_date=make_date(16)),
    make_posting("tied", run_date=make_date(16)),
    make_posting("", run_date=make_date(16), scraped_at="2026-01-11T09:00:00Z"),
    make_posting(None, run_date=make_date(16), scraped_at="2026-01-11T08:00:00Z"),
]
STAGED_POSTINGS = [
    make_staged_posting(1, "a", title="Superseded"),
    make_staged_posting(2, "a", title="t" * 300, keyword="k", location_raw=None),
    make_staged_posting(
        3, "b", title="old", company="", job_type=None, keyword="k", location_raw=""
    ),
    make_staged_posting(
        4, "e", title="T", job_type=None, keyword=None, location_raw=None
    ),
    make_staged_posting(5, "not loaded"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("reports")
    tables = {
        name: [dict(zip(TABLES[name], row)) for row in rows]
        for name, rows in STAR_SCHEMA_ROWS.items()
    }
    tables["raw_postings"] = [
        posting | {"arrival_id": i} for i, posting in enumerate(RAW_POSTINGS)
    ]
    for name, rows in (tables | {"staged_postings": STAGED_POSTINGS}).items():
        append_parquet_file(folder / f"{name}.parquet", name, rows)
    return lambda query, condition="true": collect_tuples(
        query(spark, str(folder)).filter(condition)
    )


def test_company_profiles(run):
    assert run(dashboard.company_profiles) == [
        ("Acme", 3, SUNDAY, MONDAY, 2, 1, 4, ["sql", "go", "z"]),
        ("Beta", 1, None, None, 0, 0, 0, []),
    ]


def test_weekly_skill_trend(run):
    first_week = date(2025, 6, 30)
    assert run(dashboard.weekly_skill_trend) == [
        ("go", first_week, 1, 100, 0, 1),
        ("sql", first_week, 1, 100, 0, 1),
        ("sql", MONDAY, 1, 50, 1, 0),
        ("sql", TWO_WEEKS_ON, 1, 100, 0, 1),
        ("z", first_week, 1, 100, 0, 1),
        ("é", first_week, 1, 100, 0, 1),
    ]


def test_filter_totals(run):
    assert run(
        dashboard.dashboard_filter_totals, "filters IN ('', 'city', 'keyword,level')"
    ) == [
        ("", "(all)", "(all)", "(all)", 5, 3),
        ("city", "(all)", "Cairo", "(all)", 2, 1),
        ("city", "(all)", "Unknown", "(all)", 2, 2),
        ("city", "(all)", "cairo", "(all)", 1, 1),
        ("keyword,level", "k", "(all)", "entry", 1, 1),
        ("keyword,level", "k", "(all)", "lead", 1, 1),
        ("keyword,level", "unknown", "(all)", "entry", 1, 1),
        ("keyword,level", "unknown", "(all)", "unknown", 2, 2),
    ]


def test_stale_overwrites(run):
    assert run(sightings.stale_overwrites) == [
        ("c", "stale", 2, make_timestamp(8), 1, make_timestamp(9))
    ]


def test_posting_lifetimes(run):
    assert run(sightings.posting_lifetimes) == [
        ("stale", make_date(11), make_date(15), 2, 5, 3, 2, False),
        ("tied", make_date(16), make_date(16), 1, 1, 0, 1, True),
        ("undated", make_date(12), make_date(13), 2, 2, 0, 0, False),
    ]


def test_staging_fact_drift(run):
    assert run(loading.staging_fact_drift) == [
        ("b", "company", "Unknown", "Acme"),
        ("b", "location_raw", "", None),
        ("b", "title", "old", "Old"),
        ("e", "company", "Acme", None),
    ]


def test_column_audit(run):
    violation_filter = (
        "violations > 0 AND (rule_name <> 'not_null' OR column_name = 'year')"
    )
    assert run(loading.warehouse_column_audit, violation_filter) == [
        ("dim_date", "not_null", "year", 3, 2),
        ("dim_date", "range", "year", 3, 1),
        ("dim_date", "width", "month_name", 3, 1),
    ]


def test_level_conflicts(run):
    assert run(loading.experience_level_conflicts) == [
        ("2 years", "entry", "mid", 2),
        ("5 years", None, "senior", 1),
    ]


def test_normalise_skills_is_unaffected_by_turkish_locale(spark, tmp_path):
    append_parquet_file(
        tmp_path / "raw_postings.parquet",
        "raw_postings",
        [make_posting("a", arrival_id=1, skills=["· BI", "İÉ"])],
    )
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert collect_tuples(
            cleaning.normalise_skills(spark, str(tmp_path)), "skills"
        ) == [(["· bi", "i̇é"],)]
    finally:
        locale.setDefault(original_locale)
