"""Tests for the cleaning rules, using synthetic edge cases."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from jobmart.functions import experience, postings, times
from jobmart.functions.numbers import percent_bar, rounded_percent
from jobmart.functions.text import WHITESPACE_CHARS, strip
from jobmart.operators.cleaning import (
    clean_postings,
    recompute_derived_columns,
    with_experience,
)
from jobmart.schemas import RAW_POSTING, STAGED_POSTING
from tests.support import (
    collect_dicts,
    make_df,
    make_posting,
    settings,
    make_staged_posting,
    collect_tuples,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_transforms(spark, transform, expected, dtype="string"):
    cases = list(expected.items() if isinstance(expected, dict) else expected)
    df = make_df(
        spark,
        {"no": "int", "value": dtype},
        [{"no": i, "value": case[0]} for i, case in enumerate(cases)],
    )
    results = dict(collect_tuples(df.repartition(2), "no", transform(col("value"))))
    assert [(value, results[i]) for i, (value, _) in enumerate(cases)] == cases


def test_strip_removes_only_surrounding_unicode_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}"
    assert len(WHITESPACE_CHARS) == 25 and WHITESPACE_CHARS.isspace()
    assert_transforms(
        spark,
        strip,
        {
            f"{WHITESPACE_CHARS}a \tb{WHITESPACE_CHARS}": "a \tb",
            WHITESPACE_CHARS: "",
            zero_width: zero_width,
        },
    )


def test_city(spark):
    cases = {
        "Nasr City, Cairo, Egypt": "Cairo",
        "EGYPT,\xa0Giza\t": "Giza",
        "Riyadh, Saudi Arabia": "Saudi Arabia",
        " REMOTE (Egypt)": "Remote",
        None: "Unknown",
        "": "Unknown",
        "UNKNOWN": "Unknown",
        " unknown ": "unknown",
        "  ": "",
        "Cairo,": "",
        " Egypt, egypt ": "Egypt, egypt",
        "القاهرة، مصر": "القاهرة، مصر",
    }
    assert_transforms(spark, postings.city, cases)


def test_experience(spark):
    cases = {
        "· 2 - 4 Yrs of Exp": ("2-4 years", 2, 4),
        "8+ Yrs": ("8+ years", 8, None),
        "3 +": ("3 years", 3, 3),
        "2 – 6": ("2 years", 2, 2),
        "00\xa0-\n010": ("0-10 years", 0, 10),
        "100-1000": ("100-1000 years", 100, 1000),
        "1.5 - 3": ("5-3 years", 5, 3),
        "9+ or 4-6": ("4-6 years", 4, 6),
        "ref 7, then 12+": ("12+ years", 12, None),
        "٣ - ۱۵ سنوات": ("3-15 years", 3, 15),
        "𝟒२ yrs": ("42 years", 42, 42),
        "2147483647-2147483648": ("2147483647-2147483648 years", 2147483647, None),
        "Flexible": ("Flexible", None, None),
        " not specified ": (" not specified ", None, None),
        "NOT SPECIFIED": ("Not specified", None, None),
        "unknown": ("Not specified", None, None),
        "": ("Not specified", None, None),
        None: ("Not specified", None, None),
    }
    parsed_df = with_experience(
        make_df(
            spark, {"experience": "string"}, [{"experience": text} for text in cases]
        )
    )
    assert {row[0]: row[1:] for row in collect_tuples(parsed_df)} == cases


def test_standard_labels_override_inferred_levels(spark):
    def resolve_level(label):
        return experience.resolve_seniority_level(
            label, experience.min_years(experience.extract_years_range(label))
        )

    cases = {
        "2 years": "entry",
        "2years": "mid",
        "1-7 years": "mid",
        "1-8 years": "entry",
        "7-10 years": "senior",
        "about 8+": "lead",
        "5 Years": "unknown",
        "5 years\n": "unknown",
        "3 - 5 years": "unknown",
    }
    assert_transforms(spark, resolve_level, cases)


def test_skill_names(spark):
    cases = [
        (
            ["Python", " SQL\xa0", "python", None, "", " ", "· sql", "ÉTÉ"],
            ["python", "sql", "· sql", "été"],
        ),
        (["İ", "ΟΔΟΣ"], ["İ".lower(), "οδος"]),
        ([], []),
        (None, []),
    ]
    assert_transforms(spark, postings.skill_names, cases, "array<string>")


def test_days_ago(spark):
    cases = {
        "18 hours ago": 0,
        "1 day ago": 1,
        "3\xa0WEEKS ago": 21,
        "2months": 60,
        "٤ days": 4,
        "6 Months Internship\nAcme\n2 days ago": 180,
        "Intake 7\n5 days ago": 5,
        "2147483647 days": 2147483647,
        "2147483648 days": None,
        "71582789 months": None,
        "9" * 500 + " hours": 0,
        "45+ days ago": None,
        "3 years ago": None,
        "today": None,
        None: None,
    }
    assert_transforms(spark, postings.days_ago, cases)


def test_long_values_are_parsed_without_truncation(spark):
    noise = "7" * 200_000 + " " * 200_000 + "x"
    posting = make_posting(
        "a",
        experience=f"{noise} 3-5",
        posted_date=f"{noise} 2 weeks",
        location=f"{noise}, Giza",
    )
    cleaned_df = clean_postings(make_df(spark, RAW_POSTING, [posting]))
    assert collect_tuples(
        cleaned_df, "experience_label", "days_ago", "location_city"
    ) == [("3-5 years", 14, "Giza")]


def test_keyword_slug(spark):
    cases = {
        " Data  Engineer ": "data_engineer",
        "C++": "c",
        "C#": "c",
        "محاسب": "",
        "": "unknown",
        None: "unknown",
    }
    assert_transforms(spark, postings.keyword_slug, cases)


VALID_TIMES = [
    "2026-01-20",
    "2026-01-20T23:30:00-05:00",
    "2026-01-20 00:10+23:59",
    "2026-01-20T10:00-00:30",
    "2026-01-20T07:05Z",
    "2026-03-08T02:30:00",
    "2024-02-29T23:59:59.1234567",
    "1969-12-31T23:59:59.5",
    "1582-10-10",
]
INVALID_TIMES = [
    None,
    "",
    "2026",
    "2026-02-30",
    "0000-01-01",
    "2026-1-20",
    " 2026-01-20",
    "2026-01-20\n",
    "2026-01-20T10",
    "2026-01-20T24:00",
    "2026-01-20T10:00:60",
    "2026-01-20T10:00:00+0200",
    "٢٠٢٦-01-20",
]


def test_timestamp_parsing_matches_standard_library(spark):
    parsed = {text: datetime.fromisoformat(text) for text in VALID_TIMES}
    expected_timestamps = {
        text: ts.replace(tzinfo=ts.tzinfo or timezone.utc)
        for text, ts in parsed.items()
    }
    expected_dates = {text: ts.date() for text, ts in parsed.items()}
    assert_transforms(
        spark, times.instant, expected_timestamps | dict.fromkeys(INVALID_TIMES)
    )
    assert_transforms(
        spark, times.written_date, expected_dates | dict.fromkeys(INVALID_TIMES)
    )


def test_calendar_attributes(spark):
    def collect_attributes(day, weekend_days):
        return collect_tuples(
            spark.range(1), *times.calendar_attributes(lit(day), weekend_days).values()
        )

    assert collect_attributes(date(2025, 12, 29), (5, 6)) == [
        (2025, 4, 12, "December", 1, 29, 0, "Monday", False)
    ]
    assert collect_attributes(date(2027, 1, 1), (4, 5)) == [
        (2027, 1, 1, "January", 53, 1, 4, "Friday", True)
    ]


def test_percentages_round_half_up_and_bars_round_down(spark):
    assert_transforms(
        spark,
        lambda count: rounded_percent(count, lit(20000), 2),
        {201: 1.01, 1: 0.01, 0: 0.0},
        "bigint",
    )
    assert_transforms(
        spark,
        lambda count: percent_bar(count, lit(60)),
        {2: "", 3: "█", 21: "█" * 7, 60: "█" * 20},
        "bigint",
    )


def test_cleaning_fills_defaults_sets_cleaned_at_and_drops_lineage(spark):
    raw_rows = [
        make_posting("a", title=None, company="", job_type=" ", _source_file="x.json"),
        make_posting(None, company=" Acme\n"),
    ]
    cleaned_df = clean_postings(
        make_df(spark, {**RAW_POSTING, "_source_file": "string"}, raw_rows)
    )

    assert cleaned_df.dtypes == list(STAGED_POSTING.items())
    assert collect_tuples(cleaned_df, "job_id", "title", "company", "job_type") == [
        ("a", "", "Unknown", ""),
        (None, "Data Engineer", "Acme", "Full Time"),
    ]
    for row in collect_dicts(cleaned_df):
        cleaned_at = datetime.fromisoformat(row["cleaned_at"])
        assert cleaned_at.utcoffset() == timedelta(0) and datetime.now(
            timezone.utc
        ) - cleaned_at < timedelta(minutes=5)


def test_recompute_derived_columns_is_idempotent(spark):
    staged_df = make_df(
        spark,
        "staged_postings",
        [
            make_staged_posting(1, "a"),
            make_staged_posting(2, "b", skills=None, location_city="Maadi"),
        ],
    )
    recomputed_df = recompute_derived_columns(staged_df)
    assert collect_tuples(recomputed_df, "staged_id", "changed") == [
        (1, []),
        (2, ["location_city", "skills", "skills_count"]),
    ]
    assert collect_tuples(recompute_derived_columns(recomputed_df), "changed") == [
        ([],),
        ([],),
    ]
