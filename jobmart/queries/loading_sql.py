"""DuckDB SQL for the warehouse load, audit and purge queries. New surrogate keys and load timestamps are omitted."""

from jobmart.queries.common_sql import (
    IS_LOADABLE,
    VALIDATION_ERRORS,
    SLUG,
    WHITESPACE_PATTERN,
    parse_iso_timestamp,
    skill_names,
    parse_iso_date,
)

_COMPANY = "coalesce(nullif(company, ''), 'Unknown')"
_CITY = "coalesce(nullif(location_city, ''), 'Unknown')"
_DATE = f"coalesce({parse_iso_date('scraped_at')}, DATE '2026-02-15')"
_LABEL = """CASE WHEN lower(coalesce(experience_label, '')) IN ('', 'unknown', 'not specified') THEN 'Not specified'
    ELSE experience_label END"""
_ACCEPTED = f"(FROM staged_postings WHERE {IS_LOADABLE})"
_STANDARD_LABELS = """(
    SELECT 'Not specified' AS experience_label UNION ALL
    SELECT unnest(string_split('0-1 0-2 0-3 1 1-2 1-3 1+ 2 2-3 2-4 2-5 2+ 3 3-5 3-7 3+ 4 4-6 4+ 1-7 '
        || '5 5-7 5-10 5+ 6 6-8 6+ 7 8+ 10+', ' ')) || ' years'
)"""


def _new_companies(source: str) -> str:
    return f"""SELECT {_COMPANY} AS company_name FROM {source} WHERE length(company_name) <= 255
        EXCEPT SELECT company_name FROM dim_company"""


def _new_locations(source: str) -> str:
    return f"""
        SELECT * FROM (SELECT {_CITY} AS city, coalesce(location_raw, '') AS location_raw FROM {source})
        WHERE length(city) <= 100 AND length(location_raw) <= 255
        EXCEPT SELECT city, location_raw FROM dim_location"""


def _new_dates(source: str) -> str:
    return f"SELECT {_DATE} AS full_date FROM {source} EXCEPT SELECT full_date FROM dim_date"


def _extract_years(pattern: str) -> str:
    return f"try_cast(regexp_extract(label, '{pattern}', 1) AS INT)"


_SINGLE_YEARS = rf"^(\d+){WHITESPACE_PATTERN}*years?$"
_MIN_YEARS = "coalesce({}, {}, {})".format(
    *map(_extract_years, (r"(\d+)-\d+", r"(\d+)\+", _SINGLE_YEARS))
)
_MAX_YEARS = "coalesce({}, {})".format(
    *map(_extract_years, (r"\d+-(\d+)", _SINGLE_YEARS))
)
_IMPLIED_LEVEL = f"""CASE WHEN {_MIN_YEARS} > 7 THEN 'lead' WHEN {_MIN_YEARS} > 4 THEN 'senior'
    WHEN {_MIN_YEARS} > 1 THEN 'mid' WHEN {_MIN_YEARS} >= 0 THEN 'entry' ELSE 'unknown' END"""


def _labels(source: str) -> str:
    return f"""
        WITH labels AS (
            SELECT DISTINCT {_LABEL} AS label FROM {source}
            WHERE length(label) <= 100 AND coalesce(list_max(regexp_extract_all(label, '[0-9]+')::DOUBLE[]), 0) <= 32767
        )
        SELECT label, min_years, max_years, level, false AS added FROM dim_experience SEMI JOIN labels USING (label)
        UNION ALL
        SELECT label, {_MIN_YEARS}, {_MAX_YEARS},
            CASE label WHEN '2 years' THEN 'entry' WHEN '1-7 years' THEN 'mid' ELSE {_IMPLIED_LEVEL} END, true
        FROM labels ANTI JOIN dim_experience USING (label)"""


def inserted_facts(source: str, order_by: str) -> str:
    """Return SQL for the fact rows inserted by loading ``source`` in ``order_by`` order, with the sort columns first."""
    return f"""
        WITH accepted AS MATERIALIZED (FROM {source} WHERE {IS_LOADABLE}),
        new_jobs AS (
            FROM accepted ANTI JOIN fact_job_postings USING (job_id)
            QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {order_by}) = 1
        )
        SELECT {order_by}, job_id, {_COMPANY} AS company_name, {_CITY} AS city, label, level, {_DATE} AS full_date,
            left(title, 255) AS title, left(job_type, 50) AS job_type, left(keyword, 50) AS keyword, skills_count,
            days_ago, url, left(posted_date_raw, 100) AS posted_date_raw, left(location_raw, 255) AS location_raw,
            {parse_iso_timestamp("scraped_at")} AS scraped_at, list_sort({skill_names("skills")}) AS skills
        FROM new_jobs JOIN ({_labels("accepted")}) ON label = {_LABEL}"""


_INSERTED = inserted_facts("staged_postings", "staged_id")

INSERTED_FACTS = f"SELECT * EXCLUDE (staged_id), 'manual_20260215_060000' AS run_id FROM ({_INSERTED})"

INSERTED_LINKS = f"""
    SELECT *, skill_name NOT IN (SELECT skill_name FROM dim_skill) AS new_skill
    FROM (SELECT job_id, unnest(skills) AS skill_name FROM ({_INSERTED}))"""

NEW_COMPANIES = _new_companies("staged_postings")

NEW_LOCATIONS = (
    f"SELECT *, 'Egypt' AS country FROM ({_new_locations('staged_postings')})"
)

NEW_DATES = f"""
    SELECT full_date, year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month,
        monthname(full_date) AS month_name, weekofyear(full_date) AS week, day(full_date) AS day_of_month,
        isodow(full_date) - 1 AS day_of_week, dayname(full_date) AS day_name, isodow(full_date) > 5 AS is_weekend
    FROM ({_new_dates("staged_postings")})"""

STAGED_LABELS = _labels("staged_postings")

LABELS_AFTER_SETUP = f"""
    SELECT label, min_years, max_years, level, false AS added FROM dim_experience UNION FROM ({_labels(_STANDARD_LABELS)})"""

REJECTED_VALUES = f"SELECT staged_id, unnest({VALIDATION_ERRORS}, recursive := true) FROM staged_postings"

LOAD_COUNTERS = f"""
    SELECT {SLUG} AS keyword_slug, count(*) AS staged_rows,
        count(*) FILTER (is_new) AS inserted, count(*) FILTER (loadable AND NOT is_new) AS skipped,
        count(*) FILTER (NOT loadable) AS rejected
    FROM (
        SELECT keyword, {IS_LOADABLE} AS loadable, staged_id IN (SELECT staged_id FROM ({_INSERTED})) AS is_new
        FROM staged_postings
    )
    GROUP BY keyword_slug"""

_ALL_LABELS = (
    f"(SELECT experience_label FROM {_ACCEPTED} UNION FROM {_STANDARD_LABELS})"
)
_ADDED_ROWS = {
    "fact_job_postings": INSERTED_FACTS,
    "bridge_job_skill": INSERTED_LINKS,
    "dim_company": _new_companies(_ACCEPTED),
    "dim_location": _new_locations(_ACCEPTED),
    "dim_experience": f"FROM ({_labels(_ALL_LABELS)}) WHERE added",
    "dim_skill": f"SELECT DISTINCT skill_name FROM ({INSERTED_LINKS}) WHERE new_skill",
    "dim_date": _new_dates(_ACCEPTED),
}
_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', (SELECT count(*) FROM {table}), count(*) FROM ({added_sql})"
    for table, added_sql in _ADDED_ROWS.items()
)

TABLE_SIZES_AROUND_LOAD = f"""
    SELECT table_name, stored_rows, stored_rows + added AS rows_after_resume, stored_rows + added AS rows_after_repeat
    FROM ({_ROW_COUNTS}) AS sizes(table_name, stored_rows, added)"""

LINKS_AFTER_PURGE = """
    SELECT posting_id, skill_id FROM bridge_job_skill
    WHERE posting_id NOT IN (
        SELECT posting_id FROM fact_job_postings WHERE loaded_at < TIMESTAMPTZ '2025-09-01 00:00:00+00'
    )"""

# Each entry is (dimension table, surrogate key, natural key, referencing table, foreign key).
_DIMENSIONS = [
    ("dim_company", "company_id", "company_name", "fact_job_postings", "company_id"),
    (
        "dim_location",
        "location_id",
        "city,location_raw",
        "fact_job_postings",
        "location_id",
    ),
    ("dim_experience", "experience_id", "label", "fact_job_postings", "experience_id"),
    ("dim_date", "date_id", "full_date", "fact_job_postings", "scraped_date_id"),
    ("dim_skill", "skill_id", "skill_name", "bridge_job_skill", "skill_id"),
]
_KEYED_TABLES = [
    *_DIMENSIONS,
    ("fact_job_postings", "posting_id", "job_id", "bridge_job_skill", "posting_id"),
]


def _integrity_check(table: str, rule: str, key: str, violation_clause: str) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(","))
    return f"""
        SELECT '{table}' AS table_name, '{rule}' AS rule_name, '{key}' AS column_names, count(*) AS checked_rows,
            count(*) FILTER (NOT ({key_not_null})) AS null_rows,
            (SELECT count(*) FROM (SELECT 1 FROM {table} WHERE {key_not_null} {violation_clause})) AS violations
        FROM {table}"""


def _uniqueness_check(table: str, key: str) -> str:
    return _integrity_check(table, "unique", key, f"GROUP BY {key} HAVING count(*) > 1")


INTEGRITY_CHECKS = " UNION ALL ".join(
    [
        _uniqueness_check("bridge_job_skill", "posting_id,skill_id"),
        *(
            _uniqueness_check(table, key)
            for table, surrogate_key, natural_key, _, _ in _KEYED_TABLES
            for key in (surrogate_key, natural_key)
        ),
        *(
            _integrity_check(
                child_table,
                "reference",
                foreign_key,
                f"AND {foreign_key} NOT IN (SELECT {surrogate_key} FROM {table})",
            )
            for table, surrogate_key, _, child_table, foreign_key in _KEYED_TABLES
        ),
    ]
)

UNUSED_MEMBERS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {surrogate_key} AS member_id, {natural_key.split(",")[-1]}::VARCHAR AS member_name
        FROM {table} member WHERE NOT EXISTS (FROM {child_table} WHERE {child_table}.{foreign_key} = member.{surrogate_key})"""
    for table, surrogate_key, natural_key, child_table, foreign_key in _DIMENSIONS
)

STAGING_DRIFT = f"""
    WITH latest AS (FROM staged_postings QUALIFY staged_id = max(staged_id) OVER (PARTITION BY job_id))
    FROM (
        SELECT job_id, unnest(['title', 'company', 'job_type', 'keyword', 'location_raw']) AS field_name,
            unnest([left(s.title, 255), {_COMPANY}, left(s.job_type, 50), left(s.keyword, 50),
                left(s.location_raw, 255)]) AS staged_value,
            unnest([f.title, company_name, f.job_type, f.keyword, f.location_raw]) AS fact_value
        FROM latest s JOIN fact_job_postings f USING (job_id) LEFT JOIN dim_company USING (company_id)
    )
    WHERE staged_value IS DISTINCT FROM fact_value"""

_IS_NULL = "{} IS NULL"
_OUTSIDE_SMALLINT_RANGE = "{} NOT BETWEEN -32768 AND 32767"
_COLUMN_RULES = [
    ("fact_job_postings", "not_null", "posting_id job_id title", _IS_NULL),
    ("fact_job_postings", "width", "job_id title location_raw", "length({}) > 255"),
    ("fact_job_postings", "width", "posted_date_raw run_id", "length({}) > 100"),
    ("fact_job_postings", "width", "job_type keyword", "length({}) > 50"),
    ("fact_job_postings", "range", "skills_count days_ago", _OUTSIDE_SMALLINT_RANGE),
    ("bridge_job_skill", "not_null", "posting_id skill_id", _IS_NULL),
    ("dim_company", "not_null", "company_id company_name", _IS_NULL),
    ("dim_company", "width", "company_name", "length({}) > 255"),
    ("dim_location", "not_null", "location_id city", _IS_NULL),
    ("dim_location", "width", "location_raw", "length({}) > 255"),
    ("dim_location", "width", "city country", "length({}) > 100"),
    ("dim_experience", "not_null", "experience_id label", _IS_NULL),
    ("dim_experience", "width", "label", "length({}) > 100"),
    ("dim_experience", "width", "level", "length({}) > 20"),
    ("dim_experience", "range", "min_years max_years", _OUTSIDE_SMALLINT_RANGE),
    ("dim_skill", "not_null", "skill_id skill_name", _IS_NULL),
    ("dim_skill", "width", "skill_name", "length({}) > 100"),
    ("dim_skill", "width", "category", "length({}) > 50"),
    (
        "dim_date",
        "not_null",
        "date_id full_date year quarter month month_name week",
        _IS_NULL,
    ),
    ("dim_date", "not_null", "day_of_month day_of_week day_name is_weekend", _IS_NULL),
    ("dim_date", "width", "month_name day_name", "length({}) > 10"),
    (
        "dim_date",
        "range",
        "year quarter month week day_of_month day_of_week",
        _OUTSIDE_SMALLINT_RANGE,
    ),
]

COLUMN_CHECKS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name, '{column}' AS column_name, count(*) AS checked_rows,
            count(*) FILTER ({violation_template.format(column)}) AS violations
        FROM {table}"""
    for table, rule, columns, violation_template in _COLUMN_RULES
    for column in columns.split()
)

LEVEL_CONFLICTS = f"""
    SELECT label, level AS stored_level, {_IMPLIED_LEVEL} AS implied_level, count(*) AS job_count
    FROM fact_job_postings JOIN dim_experience USING (experience_id)
    WHERE stored_level IS DISTINCT FROM implied_level
    GROUP BY ALL"""
