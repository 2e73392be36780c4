"""DuckDB SQL for the final results of the queries on the topic."""

from jobmart.queries.common_sql import (
    FILES,
    MESSAGES,
    SLUG,
    STAGED_FIELDS,
    cleaned,
    rounded_percentage,
    skill_names,
    parse_iso_date,
)
from jobmart.queries.loading_sql import inserted_facts
from jobmart.queries.raw_files_sql import GATE_FAILURES

_MESSAGE_ORDER = "appended_at, topic_partition, message_offset"
_CLEANED = cleaned(f"(FROM ({MESSAGES}) WHERE status = 'ok')", _MESSAGE_ORDER)

DECODED_MESSAGES = MESSAGES

CLEANED_MESSAGES = f"SELECT * EXCLUDE (appended_at) FROM ({_CLEANED})"

STAGING_AFTER_CONSUMING = f"""
    SELECT {SLUG} AS keyword_slug, {STAGED_FIELDS}
    FROM (
        SELECT 0 AS side, staged_id AS step, {STAGED_FIELDS} FROM staged_postings
        UNION ALL SELECT 1, row_number() OVER (ORDER BY {_MESSAGE_ORDER}), {STAGED_FIELDS} FROM ({_CLEANED})
    )
    WHERE job_id <> ''
    QUALIFY row_number() OVER (PARTITION BY keyword_slug, job_id ORDER BY side DESC, step DESC) = 1"""

FIRST_MESSAGES = f"""
    SELECT row_number() OVER (ORDER BY {_MESSAGE_ORDER})::INT AS message_no, topic_partition, message_offset,
        nullif(job_id, '') AS job_id, coalesce(job_id <> '', false) AS staged
    FROM ({MESSAGES})
    QUALIFY message_no <= 100"""

STREAMED_FACTS = f"""
    SELECT job_id, topic_partition, message_offset, title, company_name, city, level, full_date, skills
    FROM ({inserted_facts(f"({_CLEANED})", _MESSAGE_ORDER)})"""

PARTITION_PROGRESS = f"""
    SELECT topic_partition, deliveries, count(*) AS messages, count(*) FILTER (status <> 'ok') AS undecodable,
        count(*) FILTER (status = 'ok' AND coalesce(job_id, '') = '') AS without_id,
        min(message_offset) AS first_offset,
        max(message_offset) + 1 AS next_offset, next_offset - first_offset - messages AS skipped_offsets
    FROM ({MESSAGES})
    JOIN (SELECT topic_partition, count(*) AS deliveries FROM topic_messages GROUP BY 1) USING (topic_partition)
    GROUP BY topic_partition, deliveries"""

CURRENT_SKILL_DEMAND = f"""
    WITH latest AS (
        FROM ({MESSAGES}) WHERE job_id <> ''
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ({_MESSAGE_ORDER}) DESC) = 1
    )
    SELECT skill_name, count(*) AS job_count, {rounded_percentage("count(*)", 2)} AS pct
    FROM (SELECT unnest({skill_names("skills")}) AS skill_name FROM latest)
    GROUP BY skill_name"""

DAILY_SCRAPES = f"""
    SELECT scrape_date, count(*) AS messages, count(DISTINCT nullif(job_id, '')) AS jobs,
        count(*) FILTER (appended_at::DATE > scrape_date) AS late_messages
    FROM (SELECT *, coalesce({parse_iso_date("scraped_at")}, appended_at::DATE) AS scrape_date FROM ({MESSAGES}))
    WHERE status = 'ok'
    GROUP BY scrape_date"""

RUN_VERDICTS = f"""
    SELECT run_date, count(*) AS files, sum(total)::BIGINT AS postings, count(failed.file_name) AS failed_files,
        failed_files = 0 AS passed
    FROM ({FILES}) LEFT JOIN (SELECT DISTINCT file_name FROM ({GATE_FAILURES})) failed USING (file_name)
    WHERE body IS NOT NULL
    GROUP BY run_date"""
