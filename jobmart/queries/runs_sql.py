"""DuckDB SQL for the backfill run summaries."""

from jobmart.queries.common_sql import FILE_POSTINGS, IS_LOADABLE, SLUG, cleaned
from jobmart.queries.raw_files_sql import GATE_FAILURES

BACKLOG_SUMMARIES = f"""
    WITH runs AS (
        SELECT DISTINCT run_date, run_date NOT IN (SELECT run_date FROM ({GATE_FAILURES})) AS passed FROM raw_files
    ),
    passing AS (FROM ({FILE_POSTINGS}) WHERE run_date IN (SELECT run_date FROM runs WHERE passed)),
    batches AS MATERIALIZED (
        SELECT run_date, file_name, job_no, job_id, {SLUG} AS keyword_slug, {IS_LOADABLE} AS loadable
        FROM ({cleaned("passing", "run_date, file_name, job_no")})
    ),
    staged_after_run AS (
        SELECT runs.run_date, job_id, loadable FROM runs JOIN batches ON batches.run_date <= runs.run_date WHERE passed
        QUALIFY row_number() OVER (
            PARTITION BY runs.run_date, keyword_slug, job_id ORDER BY (batches.run_date, file_name, job_no) DESC
        ) = 1
    ),
    loads AS (SELECT min(run_date) AS run_date FROM staged_after_run WHERE loadable GROUP BY job_id)
    SELECT run_date, passed, count(job_no) AS raw_jobs, raw_jobs AS published, raw_jobs AS cleaned,
        count(DISTINCT keyword_slug) AS staging_files,
        (SELECT count(*) FROM loads WHERE loads.run_date = runs.run_date) AS warehouse_loaded
    FROM runs LEFT JOIN batches USING (run_date)
    GROUP BY run_date, passed"""
