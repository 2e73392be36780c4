"""DuckDB SQL for the cleaning queries."""

from jobmart.queries.common_sql import (
    city,
    cleaned,
    days_ago,
    parse_iso_timestamp,
    skill_names,
    parse_iso_date,
)

CLEANED_POSTINGS = cleaned("raw_postings", "arrival_id")

CITIES = f"SELECT arrival_id, location_city FROM ({CLEANED_POSTINGS})"

EXPERIENCE_BOUNDS = f"SELECT arrival_id, experience_label, experience_min, experience_max FROM ({CLEANED_POSTINGS})"

NORMALISED_SKILLS = f"SELECT arrival_id, skills, skills_count FROM ({CLEANED_POSTINGS})"

POSTING_AGES = f"SELECT arrival_id, days_ago FROM ({CLEANED_POSTINGS})"

SCRAPE_TIMES = f"""
    SELECT arrival_id, {parse_iso_date("scraped_at")} IS NOT NULL AS is_valid,
        coalesce({parse_iso_date("scraped_at")}, DATE '2026-02-15') AS scrape_date,
        {parse_iso_timestamp("scraped_at")} AS scraped_instant
    FROM raw_postings"""

RECLEANED_ROWS = f"""
    WITH fresh AS (
        SELECT staged_id, {city("location_raw")} AS location_city, {days_ago("posted_date_raw")} AS days_ago,
            {skill_names("skills")} AS skills, len({skill_names("skills")})::INT AS skills_count
        FROM staged_postings
    )
    SELECT fresh.*, list_where(['location_city', 'days_ago', 'skills', 'skills_count'], [
        fresh.location_city IS DISTINCT FROM old.location_city, fresh.days_ago IS DISTINCT FROM old.days_ago,
        fresh.skills IS DISTINCT FROM old.skills, fresh.skills_count IS DISTINCT FROM old.skills_count]) AS changed
    FROM fresh JOIN staged_postings old USING (staged_id)
    WHERE len(changed) > 0"""
