"""DuckDB SQL for the dashboard and reporting queries."""

from jobmart.queries.common_sql import rounded_percentage

_SKILL_LINKS = "(SELECT DISTINCT posting_id, skill_name FROM bridge_job_skill JOIN dim_skill USING (skill_id))"
_STAR_JOIN = """(
    SELECT f.*, company_name, city, label, level, full_date
    FROM fact_job_postings f LEFT JOIN dim_company USING (company_id) LEFT JOIN dim_location USING (location_id)
    LEFT JOIN dim_experience USING (experience_id) LEFT JOIN dim_date ON date_id = scraped_date_id
)"""
_PAIR_COUNTS = f"""(
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY skill_name) AS postings FROM {_SKILL_LINKS})
    SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS both_count,
        a.postings AS count_a, b.postings AS count_b
    FROM counted a JOIN counted b ON a.posting_id = b.posting_id AND a.skill_name <> b.skill_name
    GROUP BY ALL
)"""

TOP_SKILLS = f"""
    SELECT skill_name, count(*) AS job_count, {rounded_percentage("count(*)", 2)} AS pct
    FROM bridge_job_skill JOIN dim_skill USING (skill_id) GROUP BY skill_name ORDER BY job_count DESC"""

JOBS_BY_CITY = """
    SELECT city, count(*) AS job_count
    FROM fact_job_postings JOIN dim_location USING (location_id) GROUP BY city ORDER BY job_count DESC"""

JOBS_BY_EXPERIENCE = """
    SELECT level, label, min_years, count(*) AS job_count
    FROM fact_job_postings JOIN dim_experience USING (experience_id) GROUP BY ALL ORDER BY min_years NULLS LAST"""

TOP_COMPANIES = """
    SELECT company_name, count(*) AS job_count
    FROM fact_job_postings JOIN dim_company USING (company_id) GROUP BY company_name ORDER BY job_count DESC"""

DAILY_TREND = """
    SELECT full_date, day_name, count(*) AS jobs_scraped
    FROM fact_job_postings JOIN dim_date ON date_id = scraped_date_id GROUP BY ALL ORDER BY full_date"""

HEADLINE_FIGURES = f"""
    WITH leader AS (FROM ({JOBS_BY_CITY}) ORDER BY job_count DESC, city LIMIT 1)
    SELECT count(*) AS total_postings, count(DISTINCT company_name) AS companies,
        (SELECT count(DISTINCT skill_name) FROM {_SKILL_LINKS} JOIN fact_job_postings USING (posting_id)) AS skills,
        count(DISTINCT city) AS cities, (SELECT city FROM leader) AS top_city,
        (SELECT job_count FROM leader) AS top_city_postings, min(full_date) AS first_date, max(full_date) AS last_date
    FROM {_STAR_JOIN}"""

LEVEL_SHARES = f"""
    SELECT coalesce(level, 'unknown') AS level, count(*) AS job_count, {rounded_percentage("count(*)", 1)} AS pct
    FROM fact_job_postings JOIN dim_experience USING (experience_id) GROUP BY 1"""

FILTER_TOTALS = f"""
    WITH cells AS (
        SELECT coalesce(nullif(keyword, ''), 'unknown') AS k, coalesce(city, 'Unknown') AS c,
            coalesce(level, 'unknown') AS l, company_id
        FROM {_STAR_JOIN}
    )
    SELECT concat_ws(',', if(grouping(k) = 0, 'keyword', NULL), if(grouping(c) = 0, 'city', NULL),
            if(grouping(l) = 0, 'level', NULL)) AS filters,
        coalesce(k, '(all)') AS keyword, coalesce(c, '(all)') AS city, coalesce(l, '(all)') AS level,
        count(*) AS job_count, count(DISTINCT company_id) AS companies
    FROM cells GROUP BY CUBE (k, c, l) HAVING job_count > 0"""

VIEW_RECONCILIATION = " UNION ALL ".join(
    f"""SELECT *, source_rows - counted AS left_out FROM (
            SELECT '{view_name}' AS view_name, count(*) AS view_rows, coalesce(sum({measure}), 0)::BIGINT AS counted,
                (SELECT count(*) FROM {source_table}) AS source_rows
            FROM ({view_sql})
        )"""
    for view_name, view_sql, measure, source_table in [
        ("top_skills", TOP_SKILLS, "job_count", "bridge_job_skill"),
        ("jobs_by_city", JOBS_BY_CITY, "job_count", "fact_job_postings"),
        ("jobs_by_experience", JOBS_BY_EXPERIENCE, "job_count", "fact_job_postings"),
        ("top_companies", TOP_COMPANIES, "job_count", "fact_job_postings"),
        ("daily_trend", DAILY_TREND, "jobs_scraped", "fact_job_postings"),
    ]
)

FLAT_POSTINGS = f"""
    SELECT posting_id, job_id, title, job_type, keyword, days_ago, company_name, city, label, level, full_date,
        CASE WHEN days_ago BETWEEN 0 AND 32767 THEN full_date - days_ago END AS posted_on, coalesce(names, []) AS skills
    FROM {_STAR_JOIN}
    LEFT JOIN (SELECT posting_id, list(skill_name ORDER BY skill_name) AS names FROM {_SKILL_LINKS} GROUP BY 1)
    USING (posting_id)"""

TOP_SKILLS_PER_KEYWORD = f"""
    WITH facts AS (
        SELECT posting_id, coalesce(nullif(keyword, ''), 'unknown') AS k, count(*) OVER (PARTITION BY k) AS postings
        FROM fact_job_postings
    )
    SELECT k AS keyword, row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, skill_name)::INT AS rank_no,
        skill_name, count(*) AS job_count, 100 * count(*) / postings AS pct_of_postings
    FROM facts JOIN {_SKILL_LINKS} USING (posting_id)
    GROUP BY k, skill_name, postings
    QUALIFY rank_no <= 10"""

WEEKLY_SKILL_TREND = f"""
    WITH facts AS (
        SELECT posting_id, date_trunc('week', full_date)::DATE AS week_start,
            count(*) OVER (PARTITION BY week_start) AS postings
        FROM fact_job_postings JOIN dim_date ON date_id = scraped_date_id
    ),
    weekly AS (
        SELECT skill_name, week_start, count(*) AS job_count, 100 * count(*) / postings AS pct_of_postings
        FROM facts JOIN {_SKILL_LINKS} USING (posting_id) GROUP BY skill_name, week_start, postings
    )
    SELECT this.*, coalesce(prior.job_count, 0) AS previous_count, this.job_count - previous_count AS count_change
    FROM weekly this
    LEFT JOIN weekly prior ON prior.skill_name = this.skill_name AND prior.week_start = this.week_start - 7"""

COMPANY_PROFILES = f"""
    WITH demand AS (
        SELECT company_name, skill_name, count(*) AS n FROM {_STAR_JOIN} JOIN {_SKILL_LINKS} USING (posting_id) GROUP BY ALL
    ),
    asked AS (SELECT company_name, list(skill_name ORDER BY n DESC, skill_name) AS names FROM demand GROUP BY 1)
    SELECT company_name, count(*) AS job_count, min(full_date) AS first_date, max(full_date) AS last_date,
        count(DISTINCT city) AS cities, count(*) FILTER (level IN ('senior', 'lead')) AS senior_jobs,
        coalesce(len(first(names)), 0) AS skills, coalesce(first(names)[:3], []) AS top_skills
    FROM {_STAR_JOIN} LEFT JOIN asked USING (company_name)
    WHERE company_name IS NOT NULL
    GROUP BY company_name"""

SKILL_PAIRS = f"""
    SELECT *, both_count * (SELECT count(DISTINCT posting_id) FROM {_SKILL_LINKS}) / (count_a * count_b) AS lift
    FROM {_PAIR_COUNTS} WHERE skill_a < skill_b AND both_count >= 5"""

_ITEMSET_CTES = ", ".join(f"""sets_{size} AS MATERIALIZED (
            SELECT posting_id, list_append(skills, skill_name) AS skills
            FROM sets_{size - 1} JOIN {_SKILL_LINKS} USING (posting_id) WHERE skill_name > skills[-1]
            QUALIFY count(*) OVER (PARTITION BY skills, skill_name) >= (SELECT greatest(5, n * 0.002) FROM postings)
        )""" for size in range(2, 6))

SKILL_BUNDLES = f"""
    WITH postings AS (SELECT count(DISTINCT posting_id) AS n FROM {_SKILL_LINKS}),
    sets_1 AS (SELECT posting_id, [skill_name] AS skills FROM {_SKILL_LINKS}), {_ITEMSET_CTES}
    SELECT skills, len(skills)::INT AS bundle_size, count(*) AS job_count, 100 * count(*) / (FROM postings) AS pct
    FROM (FROM sets_3 UNION ALL FROM sets_4 UNION ALL FROM sets_5)
    GROUP BY skills"""

NEAREST_SKILLS = f"""
    SELECT skill_a AS skill_name,
        list(skill_b ORDER BY both_count / (count_a + count_b - both_count) DESC, skill_b)[:5] AS neighbours
    FROM {_PAIR_COUNTS} GROUP BY skill_a"""

SORTED_AGES_PER_CITY = """
    SELECT city, list(days_ago ORDER BY days_ago) AS ages
    FROM fact_job_postings JOIN dim_location USING (location_id) WHERE days_ago IS NOT NULL GROUP BY city"""
