"""Columns and types of every record that the mart handles, as ``{name: SQL type}``."""

from collections.abc import Mapping
from typing import NamedTuple

Columns = Mapping[str, str]

RAW_POSTING: Columns = {
    "job_id": "string",
    "title": "string",
    "company": "string",
    "location": "string",
    "job_type": "string",
    "experience": "string",
    "skills": "array<string>",
    "posted_date": "string",
    "url": "string",
    "scraped_at": "string",
    "keyword": "string",
}

STAGED_POSTING: Columns = {
    "job_id": "string",
    "url": "string",
    "keyword": "string",
    "title": "string",
    "company": "string",
    "job_type": "string",
    "location_raw": "string",
    "location_city": "string",
    "skills": "array<string>",
    "skills_count": "int",
    "experience_label": "string",
    "experience_min": "int",
    "experience_max": "int",
    "days_ago": "int",
    "posted_date_raw": "string",
    "scraped_at": "string",
    "cleaned_at": "string",
}

_PAGE_COLUMNS: Columns = {
    "page_id": "bigint",
    "scrape_id": "bigint",
    "run_date": "date",
    "keyword": "string",
    "page_no": "int",
    "scraped_at": "string",
    "html": "string",
}
_FILE_COLUMNS: Columns = {"file_name": "string", "run_date": "date", "body": "string"}

FEED_TABLES: Mapping[str, Columns] = {
    "result_pages": _PAGE_COLUMNS,
    "redesigned_pages": {**_PAGE_COLUMNS, "front_end": "string"},
    "raw_files": _FILE_COLUMNS,
    "staging_files": _FILE_COLUMNS,
    "raw_postings": {"arrival_id": "bigint", "run_date": "date", **RAW_POSTING},
    "topic_messages": {
        "message_offset": "bigint",
        "topic_partition": "int",
        "appended_at": "timestamp",
        "message_key": "string",
        "payload": "string",
    },
    "staged_postings": {"staged_id": "bigint", **STAGED_POSTING},
}

FACT = "fact_job_postings"
BRIDGE = "bridge_job_skill"

STAR_TABLES: Mapping[str, Columns] = {
    FACT: {
        "posting_id": "bigint",
        "job_id": "string",
        "company_id": "bigint",
        "location_id": "bigint",
        "experience_id": "bigint",
        "scraped_date_id": "bigint",
        "title": "string",
        "job_type": "string",
        "keyword": "string",
        "skills_count": "int",
        "days_ago": "int",
        "url": "string",
        "posted_date_raw": "string",
        "location_raw": "string",
        "scraped_at": "timestamp",
        "cleaned_at": "timestamp",
        "loaded_at": "timestamp",
        "run_id": "string",
    },
    BRIDGE: {"posting_id": "bigint", "skill_id": "bigint"},
    "dim_company": {
        "company_id": "bigint",
        "company_name": "string",
        "created_at": "timestamp",
    },
    "dim_location": {
        "location_id": "bigint",
        "city": "string",
        "location_raw": "string",
        "country": "string",
    },
    "dim_experience": {
        "experience_id": "bigint",
        "label": "string",
        "min_years": "int",
        "max_years": "int",
        "level": "string",
    },
    "dim_skill": {"skill_id": "bigint", "skill_name": "string", "category": "string"},
    "dim_date": {
        "date_id": "bigint",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week": "int",
        "day_of_month": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
}

TABLES: Mapping[str, Columns] = {**FEED_TABLES, **STAR_TABLES}


class Dimension(NamedTuple):
    """A dimension table, its keys and the column that refers to it."""

    table: str
    id: str
    natural_key: tuple[str, ...]
    used_by: str
    foreign_key: str


COMPANY = Dimension("dim_company", "company_id", ("company_name",), FACT, "company_id")
LOCATION = Dimension(
    "dim_location", "location_id", ("city", "location_raw"), FACT, "location_id"
)
EXPERIENCE = Dimension(
    "dim_experience", "experience_id", ("label",), FACT, "experience_id"
)
DATE = Dimension("dim_date", "date_id", ("full_date",), FACT, "scraped_date_id")
SKILL = Dimension("dim_skill", "skill_id", ("skill_name",), BRIDGE, "skill_id")
FACT_DIMENSIONS = (COMPANY, LOCATION, EXPERIENCE, DATE)
DIMENSIONS = (*FACT_DIMENSIONS, SKILL)


def to_ddl(columns: Columns) -> str:
    """The columns as a DDL string, which readers and ``CREATE TABLE`` accept."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
