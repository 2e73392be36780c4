"""DuckDB SQL for the queries on the raw store and the staging store."""

from jobmart.queries.common_sql import (
    FILE_POSTINGS,
    RAW_FIELDS,
    SLUG,
    STAGED_FIELDS,
    cleaned,
    json_object,
    json_string,
)
from jobmart.schemas import STAGED_POSTING

_OBSERVATIONS = f"SELECT * REPLACE (coalesce(job_id, '') AS job_id), {SLUG} AS keyword_slug FROM raw_postings"

LATEST_RAW_RECORDS = f"""
    SELECT keyword_slug, {RAW_FIELDS}, min(arrival_id) OVER record AS first_arrival_id, arrival_id AS last_arrival_id
    FROM ({_OBSERVATIONS})
    WINDOW record AS (PARTITION BY keyword_slug, job_id)
    QUALIFY arrival_id = max(arrival_id) OVER record"""

PARTLY_REFRESHED_RAW_RECORDS = f"""
    SELECT new.keyword_slug, new.job_id, old.title, old.company, old.location, new.job_type, new.experience, new.skills,
        new.posted_date, old.url, new.scraped_at, old.keyword
    FROM ({LATEST_RAW_RECORDS}) new JOIN raw_postings old ON old.arrival_id = new.first_arrival_id"""

EXPORTED_FILES = f"""
    SELECT {SLUG} AS keyword_slug, ceil(count(DISTINCT job_id) / 1000)::BIGINT AS files,
        count(DISTINCT job_id) AS jobs, true AS counts_match
    FROM staged_postings WHERE job_id <> '' GROUP BY keyword_slug"""

MERGED_STAGING = f"""
    WITH applied AS (
        SELECT *, {SLUG} AS keyword_slug, row_number() OVER (ORDER BY side, id) AS step
        FROM (
            SELECT 0 AS side, staged_id AS id, {STAGED_FIELDS} FROM staged_postings
            UNION ALL {cleaned("raw_postings", "1, arrival_id")}
        )
        WHERE job_id <> ''
    )
    SELECT keyword_slug, row_number() OVER (PARTITION BY keyword_slug ORDER BY first_step) AS job_no, {STAGED_FIELDS}
    FROM applied
    JOIN (SELECT min(step) AS first_step, max(step) AS step FROM applied GROUP BY keyword_slug, job_id) USING (step)"""


def _imported_value(field: str, sql_type: str) -> str:
    json_path = f"$.{field}"
    if sql_type == "int":
        return f"CASE WHEN json_type(job, '{json_path}') LIKE '%BIGINT' THEN try_cast(job ->> '{json_path}' AS INT) END"
    tags_expr = (
        f"[{json_string('tag', '$')} FOR tag IN json_extract(job, '{json_path}[*]')]"
    )
    array_expr = (
        f"CASE WHEN json_type(job, '{json_path}') = 'ARRAY' THEN {tags_expr} END"
    )
    return json_string("job", json_path) if sql_type == "string" else array_expr


_IMPORTED_VALUES = ", ".join(
    _imported_value(*field) for field in STAGED_POSTING.items()
)
_LATEST_PRESENT_VALUES = ", ".join(
    f"last({field} ORDER BY step) FILTER (job IS NULL OR json_exists(job, '$.{field}')) AS {field}"
    for field in STAGED_POSTING
    if field != "job_id"
)

STAGING_AFTER_IMPORT = f"""
    WITH elements AS (
        SELECT file_name, generate_subscripts(jobs, 1) AS id, unnest(jobs) AS job
        FROM (SELECT file_name, json_extract({json_object("body")}, '$.jobs[*]') AS jobs FROM staging_files)
    ),
    applied AS (
        SELECT *, {SLUG} AS keyword_slug, row_number() OVER (ORDER BY file_name NULLS FIRST, id) AS step
        FROM (
            SELECT NULL::VARCHAR AS file_name, staged_id AS id, NULL::JSON AS job, {STAGED_FIELDS}, cleaned_at
            FROM staged_postings
            UNION ALL SELECT file_name, id, job, {_IMPORTED_VALUES} FROM elements
        )
        WHERE job_id <> ''
    )
    SELECT keyword_slug, row_number() OVER (PARTITION BY keyword_slug ORDER BY min(step)) AS job_no, job_id,
        {_LATEST_PRESENT_VALUES}
    FROM applied GROUP BY keyword_slug, job_id"""

DIRECT_STAGING_COUNTERS = f"""
    SELECT {SLUG} AS keyword_slug, count(DISTINCT nullif(job_id, '')) AS total_jobs,
        total_jobs - count(DISTINCT nullif(job_id, '')) FILTER (stored) AS appended_count,
        count(nullif(job_id, '')) FILTER (NOT stored) - appended_count AS updated_count, 'cleaned' AS stage
    FROM (
        SELECT keyword, job_id, true AS stored FROM staged_postings
        UNION ALL SELECT keyword, job_id, false FROM ({FILE_POSTINGS})
    )
    GROUP BY keyword_slug HAVING NOT bool_and(stored)"""

COMPACTION_COUNTS = f"""
    SELECT keyword_slug, count(*) AS stored_rows, count(*) FILTER (coalesce(job_id, '') = '') AS without_id,
        count(*) FILTER (job_id <> '' AND NOT is_last) AS superseded,
        count(*) FILTER (job_id <> '' AND is_last) AS total_jobs,
        coalesce(sum(len(skills)) FILTER (job_id <> '' AND is_last), 0)::BIGINT AS skills_kept
    FROM (
        SELECT *, {SLUG} AS keyword_slug, staged_id = max(staged_id) OVER (PARTITION BY {SLUG}, job_id) AS is_last
        FROM staged_postings
    )
    GROUP BY keyword_slug"""

COUNTERS_PER_RUN = f"""
    WITH sightings AS ({_OBSERVATIONS}),
    known AS (
        SELECT keyword_slug, job_id, run_date FROM sightings WHERE job_id <> ''
        UNION SELECT {SLUG}, job_id, DATE '-infinity' FROM staged_postings WHERE job_id <> ''
    ),
    batches AS (SELECT run_date, keyword_slug, count(*) FILTER (job_id <> '') AS merged FROM sightings GROUP BY ALL),
    sizes AS (
        SELECT batches.*, count(DISTINCT job_id) AS after_,
            count(DISTINCT job_id) FILTER (known.run_date < batches.run_date) AS before_
        FROM batches LEFT JOIN known ON known.keyword_slug = batches.keyword_slug AND known.run_date <= batches.run_date
        GROUP BY ALL
    )
    SELECT run_date, keyword_slug, after_ - before_ AS appended_count, merged - appended_count AS updated_count,
        after_ AS total_jobs
    FROM sizes"""
