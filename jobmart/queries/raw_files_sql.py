"""DuckDB SQL for the queries on raw files."""

from jobmart.queries.common_sql import (
    FILE_POSTINGS,
    FILES,
    RAW_FIELDS,
    REQUIRED_FIELDS,
    json_string,
    json_text,
    lacks,
)

_MISSING_FIELD_COUNTS = " UNION ALL ".join(
    f"""SELECT file_name, run_date, total, '{field}' AS field_name, {field_index} AS field_no, count(*) AS missing,
            min(job_no) AS first_missed
        FROM postings WHERE {lacks(field)} GROUP BY ALL"""
    for field_index, field in enumerate(REQUIRED_FIELDS)
)

POSTINGS_OF_FILES = (
    f"SELECT file_name, job_no, file_keyword, {RAW_FIELDS} FROM ({FILE_POSTINGS})"
)

FILE_INVENTORY = f"""
    SELECT file_name, run_date,
        CASE WHEN body IS NULL THEN 'gone' WHEN envelope IS NULL THEN 'unreadable' WHEN total = 0 THEN 'empty'
            ELSE 'ok' END AS status,
        total AS jobs,
        CASE WHEN json_type(envelope, '$.metadata.total_jobs') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(envelope, '$.metadata.total_jobs') AS BIGINT) END AS declared_jobs,
        {json_string("envelope", "$.metadata.keyword")} AS keyword,
        {json_string("envelope", "$.metadata.source")} AS source,
        total = declared_jobs AS count_matches
    FROM ({FILES})"""

FILE_QUALITY = f"""
    WITH postings AS (SELECT *, count(*) OVER (PARTITION BY file_name, job_id) AS copies FROM ({FILE_POSTINGS})),
    findings AS (
        SELECT file_name, coalesce(file_keyword, '?') AS keyword,
            count(DISTINCT [job_id]) FILTER (copies > 1) AS duplicates,
            count(*) FILTER (coalesce(len(skills), 0) = 0) AS empty_skills,
            100 * empty_skills / count(*) AS empty_skills_pct,
            {", ".join(f"count(*) FILTER {lacks(field)} AS missing_{field}" for field in REQUIRED_FIELDS)}
        FROM postings GROUP BY file_name, file_keyword
    )
    SELECT file_name, CASE WHEN envelope IS NULL THEN 'Unreadable' WHEN total = 0 THEN 'No jobs found' END AS error,
        total, findings.* EXCLUDE (file_name)
    FROM ({FILES}) LEFT JOIN findings USING (file_name)
    WHERE body IS NOT NULL"""

MISSING_FIELDS = f"""
    WITH postings AS MATERIALIZED ({FILE_POSTINGS})
    SELECT file_name, field_name, missing, 100 * missing / total AS pct, repeat('█', 20 * missing // total) AS bar,
        row_number() OVER (PARTITION BY file_name ORDER BY missing DESC, first_missed, field_no)::INT AS rank_no
    FROM ({_MISSING_FIELD_COUNTS})"""

TOP_VALUES = f"""
    SELECT file_name, field_name,
        row_number() OVER (PARTITION BY file_name, field_name ORDER BY count(*) DESC, min(job_no))::INT AS rank_no,
        field_value, count(*) AS postings
    FROM (
        SELECT file_name, job_no, unnest(['location', 'company']) AS field_name,
            unnest([{json_text("job", "location", "Unknown")}, {json_text("job", "company", "Unknown")}]) AS field_value
        FROM ({FILE_POSTINGS})
    )
    GROUP BY file_name, field_name, field_value
    QUALIFY rank_no <= 5"""

GATE_FAILURES = f"""
    WITH postings AS MATERIALIZED ({FILE_POSTINGS})
    SELECT file_name, field_name AS problem, run_date, missing, total
    FROM ({_MISSING_FIELD_COUNTS}) WHERE field_name IN ('title', 'company', 'url') AND missing / total > 0.5
    UNION ALL
    SELECT file_name, CASE WHEN envelope IS NULL THEN 'unreadable' ELSE 'no_jobs' END, run_date, NULL, 0
    FROM ({FILES}) WHERE body IS NOT NULL AND total = 0"""
