"""DuckDB SQL for the queries on the raw postings feed."""

from jobmart.queries.common_sql import (
    REQUIRED_FIELDS,
    SLUG,
    WHITESPACE_PATTERN,
    parse_iso_timestamp,
    lacks,
    skill_names,
    strip,
)

_POSTING_SLUG = "trim(regexp_replace(lower(concat(title, '-', company, '-', location)), '[^a-z0-9]+', '-', 'g'), '-')"

KEYWORD_SLUGS = f"""
    SELECT keyword, {SLUG} AS keyword_slug, postings, count(*) OVER (PARTITION BY {SLUG}) AS keywords_in_slug
    FROM (
        SELECT coalesce(nullif(keyword, ''), 'unknown') AS keyword, count(*) AS postings FROM raw_postings GROUP BY 1
    )"""

KEYWORD_OVERLAP = """
    WITH found AS (
        SELECT *, count(*) OVER (PARTITION BY keyword) AS jobs
        FROM (SELECT DISTINCT job_id, keyword FROM raw_postings WHERE job_id <> '' AND keyword <> '')
    )
    SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.jobs AS jobs_a, b.jobs AS jobs_b, count(*) AS shared_jobs,
        count(*) / (a.jobs + b.jobs - count(*)) AS overlap
    FROM found a JOIN found b ON a.job_id = b.job_id AND a.keyword < b.keyword
    GROUP BY 1, 2, 3, 4"""

SKILL_DEMAND_WITHOUT_ARTEFACTS = f"""
    SELECT regexp_replace(lower(tag), '^(·|{WHITESPACE_PATTERN})+|{WHITESPACE_PATTERN}+$', '', 'g') AS skill_name,
        count(DISTINCT job_id) AS job_count, count(DISTINCT tag) AS spellings
    FROM (SELECT job_id, company, unnest(skills) AS tag FROM raw_postings WHERE job_id <> '')
    WHERE skill_name <> '' AND skill_name IS DISTINCT FROM lower({strip("company")}) || ' -'
    GROUP BY skill_name"""

COMPLETENESS_TREND = f"""
    SELECT run_date, field_name, count(*) AS total, count(*) FILTER (is_missing) AS missing,
        100 * missing / total AS missing_pct,
        lag(100 * missing / total) OVER (PARTITION BY field_name ORDER BY run_date) AS previous_pct
    FROM (
        SELECT run_date, unnest({REQUIRED_FIELDS}) AS field_name, unnest([{", ".join(map(lacks, REQUIRED_FIELDS))}]) AS is_missing
        FROM raw_postings
    )
    GROUP BY run_date, field_name"""

STALE_OVERWRITES = f"""
    SELECT keyword_slug, job_id, max(arrival_id) AS winner_arrival_id,
        first(moment ORDER BY arrival_id DESC) AS winner_scraped_at,
        first(arrival_id ORDER BY moment DESC NULLS LAST, arrival_id DESC) AS freshest_arrival_id,
        max(moment) AS freshest_scraped_at
    FROM (SELECT *, {SLUG} AS keyword_slug, {parse_iso_timestamp("scraped_at")} AS moment FROM raw_postings WHERE job_id <> '')
    GROUP BY keyword_slug, job_id HAVING winner_scraped_at < freshest_scraped_at"""

JOB_VERSIONS = """
    WITH marked AS (
        SELECT *, [title, company, location, job_type, experience] AS content,
            content IS DISTINCT FROM lag(content) OVER (PARTITION BY job_id ORDER BY arrival_id) AS is_new
        FROM raw_postings WHERE job_id <> ''
    ),
    numbered AS (
        SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY job_id ORDER BY arrival_id) AS version_no FROM marked
    )
    SELECT job_id, version_no, title, company, location, job_type, experience, min(arrival_id) AS from_arrival_id,
        lead(min(arrival_id)) OVER (PARTITION BY job_id ORDER BY version_no) AS until_arrival_id, count(*) AS sightings
    FROM numbered GROUP BY 1, 2, 3, 4, 5, 6, 7"""

JOB_LIFETIMES = """
    SELECT job_id, min(run_date) AS first_seen, max(run_date) AS last_seen, count(DISTINCT run_date)::INT AS runs_seen,
        (last_seen - first_seen + 1)::INT AS days_listed, greatest(max(step) - 1, 0)::INT AS longest_gap_days,
        count(DISTINCT nullif(keyword, ''))::INT AS keywords,
        last_seen = (SELECT max(run_date) FROM raw_postings) AS still_listed
    FROM (
        SELECT *, run_date - lag(run_date) OVER (PARTITION BY job_id ORDER BY run_date) AS step
        FROM raw_postings WHERE job_id <> ''
    )
    GROUP BY job_id"""

REPOST_GROUPS = f"""
    SELECT left({_POSTING_SLUG}, 60) AS posting_slug, count(*) AS jobs, arg_min(job_id, arrival_id) AS first_job_id,
        min(run_date) AS first_run_date, max(run_date) AS last_run_date
    FROM (FROM raw_postings WHERE job_id <> '' QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY job_id))
    WHERE posting_slug <> ''
    GROUP BY posting_slug HAVING jobs > 1"""

REPOST_CLUSTERS = f"""
    WITH RECURSIVE
    jobs AS (SELECT job_id, min(arrival_id) AS arrival_id FROM raw_postings WHERE job_id <> '' GROUP BY job_id),
    slugs AS (
        SELECT DISTINCT job_id, {_POSTING_SLUG} AS slug FROM raw_postings
        WHERE job_id <> '' AND slug <> '' AND NOT ({lacks("title")} OR {lacks("company")} OR {lacks("location")})
    ),
    links AS MATERIALIZED (
        SELECT DISTINCT a.job_id AS origin, b.job_id AS target FROM slugs a JOIN slugs b USING (slug)
    ),
    reached(job_id, other) AS (
        SELECT job_id, job_id FROM jobs UNION SELECT job_id, target FROM reached JOIN links ON origin = other
    )
    SELECT reached.job_id, arg_min(other, arrival_id) AS first_job_id, count(*) AS cluster_size
    FROM reached JOIN jobs ON jobs.job_id = other
    GROUP BY reached.job_id"""

EXACT_DISTINCT_COUNTS = """
    SELECT scope, scope_value, count(*) AS postings, count(DISTINCT nullif(job_id, '')) AS jobs,
        count(DISTINCT nullif(company, '')) AS companies
    FROM (
        SELECT job_id, company, unnest(['keyword', 'run', 'all']) AS scope,
            unnest([coalesce(nullif(keyword, ''), 'unknown'), run_date::VARCHAR, '']) AS scope_value
        FROM raw_postings
    )
    GROUP BY scope, scope_value"""

EXACT_SKILL_MENTIONS = f"""
    SELECT skill_name, count(*) AS mentions
    FROM (SELECT unnest({skill_names("skills")}) AS skill_name FROM raw_postings)
    GROUP BY skill_name"""
