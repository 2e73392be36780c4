"""Transformations from raw postings to staging rows, shared by the batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    size,
    struct,
    when,
)

from jobmart.functions import experience, postings
from jobmart.functions.text import default_if_empty, strip
from jobmart.functions.times import current_timestamp_iso
from jobmart.schemas import STAGED_POSTING

REDERIVED_COLUMNS = ("location_city", "days_ago", "skills", "skills_count")


def clean_postings(raw: DataFrame, *keep: Column | str) -> DataFrame:
    """Clean raw postings and select ``keep``, then the staging columns. Other columns, such as lineage, are dropped."""
    cleaned = raw.withColumns(
        {
            "title": strip(coalesce("title", lit(""))),
            "company": strip(default_if_empty(col("company"), postings.UNKNOWN)),
            "job_type": strip(default_if_empty(col("job_type"), postings.UNKNOWN)),
            "location_raw": col("location"),
            "location_city": postings.city(col("location")),
            "skills": postings.skill_names(col("skills")),
            "days_ago": postings.days_ago(col("posted_date")),
            "posted_date_raw": col("posted_date"),
            "cleaned_at": current_timestamp_iso(),
        }
    )
    return (
        with_experience(cleaned)
        .withColumn("skills_count", size("skills"))
        .select(*keep, *STAGED_POSTING)
    )


def with_experience(raw: DataFrame) -> DataFrame:
    """Add ``experience_label``, ``experience_min`` and ``experience_max``, parsed from ``experience``."""
    years = col("_years")
    return (
        raw.withColumn(
            "experience_label", experience.experience_label(col("experience"))
        )
        .withColumn("_years", experience.extract_years_range(col("experience_label")))
        .withColumns(
            {
                "experience_min": experience.min_years(years),
                "experience_max": experience.parse_max_years(years),
            }
        )
        .drop("_years")
    )


def recompute_derived_columns(staged: DataFrame) -> DataFrame:
    """Reapply the current rules to columns whose inputs are still in staging; ``changed`` lists those that differ."""
    recomputed = (
        staged.withColumn("stored", struct(*REDERIVED_COLUMNS))
        .withColumns(
            {
                "location_city": postings.city(col("location_raw")),
                "days_ago": postings.days_ago(col("posted_date_raw")),
                "skills": postings.skill_names(col("skills")),
            }
        )
        .withColumn("skills_count", size("skills"))
    )
    changed_columns = [
        when(~col(name).eqNullSafe(col("stored")[name]), name)
        for name in REDERIVED_COLUMNS
    ]
    return recomputed.withColumn(
        "changed", array_compact(array(*changed_columns))
    ).drop("stored")
