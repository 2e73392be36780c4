"""Validate staged postings and map them to star schema fact and dimension rows."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count_if,
    create_map,
    current_timestamp,
    exists,
    length,
    lit,
    map_filter,
    min_by,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    substring,
    when,
)

from jobmart.functions import experience, times
from jobmart.functions.postings import HOME_COUNTRY, UNKNOWN, keyword_slug
from jobmart.functions.text import is_non_empty, default_if_empty, strip
from jobmart.operators.key_filter import bloom_semi_join
from jobmart.schemas import COMPANY, DATE, EXPERIENCE, LOCATION, Dimension

# Warehouse column widths in code points. Key values must fit; other text is truncated.
MUST_FIT = {
    "job_id": 255,
    "company": 255,
    "location_raw": 255,
    "location_city": 100,
    "experience_label": 100,
}
MAX_SKILL_LENGTH = 100
TRUNCATION_LENGTHS = {
    "title": 255,
    "job_type": 50,
    "keyword": 50,
    "posted_date_raw": 100,
    "location_raw": 255,
}
SMALLINT_RANGE = (-32768, 32767)

# Staged source columns for each dimension, limited to those that can exceed a size limit.
DIMENSION_SOURCE_COLUMNS = {
    COMPANY: ("company",),
    LOCATION: ("location_city", "location_raw"),
    EXPERIENCE: ("experience_label",),
    DATE: (),
}


@dataclass(frozen=True)
class LoadRules:
    """Configuration for a warehouse load.

    ``load_date`` is the fallback for unparseable scrape times. ``weekend`` lists day numbers, with Monday as 0. If
    ``standard_labels`` is false, the warehouse is not seeded and seniority is inferred from years of experience alone.
    """

    load_date: date = field(default_factory=times.today)
    weekend: Sequence[int] = times.DEFAULT_WEEKEND_DAYS
    standard_labels: bool = True


def column_validation_errors() -> dict[str, Column]:
    """Map each validated staged column to its error expression: "missing", "too_long", "out_of_range" or null."""

    def length_error(name: str) -> Column:
        return when(length(name) > MUST_FIT[name], "too_long")

    def is_out_of_range(number: Column) -> Column:
        return ~number.between(*SMALLINT_RANGE)

    label_numbers = regexp_extract_all("experience_label", lit("[0-9]{5,}"), 0).cast(
        "array<double>"
    )
    return {
        "job_id": length_error("job_id").when(~is_non_empty(col("job_id")), "missing"),
        "title": when(col("title").isNull(), "missing"),
        "company": length_error("company"),
        "location_raw": length_error("location_raw"),
        "location_city": length_error("location_city"),
        "experience_label": length_error("experience_label").when(
            is_out_of_range(array_max(label_numbers)), "out_of_range"
        ),
        "skills": when(
            exists("skills", lambda skill: _exceeds_length(skill, MAX_SKILL_LENGTH)),
            "too_long",
        ),
        "skills_count": when(is_out_of_range(col("skills_count")), "out_of_range"),
        "days_ago": when(is_out_of_range(col("days_ago")), "out_of_range"),
    }


def _exceeds_length(text: Column, max_length: int) -> Column:
    return (octet_length(text) > max_length) & (length(strip(text)) > max_length)


def with_validation_errors(staged: DataFrame) -> DataFrame:
    """Add ``problems``, a map from column name to validation error. The map is empty for valid rows."""
    entries = [
        part
        for name, error in column_validation_errors().items()
        for part in (lit(name), error)
    ]
    return staged.withColumn(
        "problems", map_filter(create_map(*entries), lambda _, error: error.isNotNull())
    )


def is_rejected() -> Column:
    """Return whether a row from ``with_validation_errors`` failed validation and must not be loaded."""
    return size("problems") > 0


def company_name() -> Column:
    """Return the company name to store for a staged row, defaulting to ``UNKNOWN``."""
    return default_if_empty(col("company"), UNKNOWN)


def dimension_natural_keys(rules: LoadRules) -> dict[str, Column]:
    """Return a staged row's natural keys for the company, location, experience and date dimensions."""
    return {
        "company_name": company_name(),
        "city": default_if_empty(col("location_city"), UNKNOWN),
        "location_raw": coalesce("location_raw", lit("")),
        "label": experience.normalize_unspecified(col("experience_label")),
        "full_date": coalesce(
            times.written_date(col("scraped_at")), lit(rules.load_date)
        ),
    }


def dimension_attributes(dimension: Dimension, rules: LoadRules) -> dict[str, Column]:
    """Return the non-key attributes of a dimension's new members, derived from their natural key."""
    if dimension == COMPANY:
        return {"created_at": current_timestamp()}
    if dimension == LOCATION:
        return {"country": lit(HOME_COUNTRY)}
    if dimension == DATE:
        return times.calendar_attributes(col("full_date"), rules.weekend)
    if dimension == EXPERIENCE:
        label = col("label")
        years = experience.extract_years_range(label)
        min_years = experience.min_years(years)
        level = (
            experience.resolve_seniority_level(label, min_years)
            if rules.standard_labels
            else experience.infer_seniority_level(min_years)
        )
        return {
            "min_years": min_years,
            "max_years": experience.parse_max_years(years),
            "level": level,
        }
    return {"category": lit(None).cast("string")}


def cut_text(name: str) -> Column:
    """Truncate a staged text column to its width in the fact table."""
    return substring(name, 1, TRUNCATION_LENGTHS[name]).alias(name)


def fact_attributes() -> list[Column]:
    """Return the fact columns derived from a staged row."""
    timestamps = [
        times.instant(col(name)).alias(name) for name in ("scraped_at", "cleaned_at")
    ]
    return [
        *map(cut_text, TRUNCATION_LENGTHS),
        *map(col, ("skills_count", "days_ago", "url")),
        *timestamps,
    ]


def select_new_jobs(accepted: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the first arrival of each job that is not yet in the fact table.

    The facts are prefiltered to the batch's jobs, so a load scans the fact table without shuffling all of it.
    """
    value_columns = [name for name in accepted.columns if name != "job_id"]
    existing_job_ids = bloom_semi_join(
        facts.select("job_id"), accepted.select("job_id")
    )
    first_arrivals = accepted.groupBy("job_id").agg(
        min_by(struct(*value_columns), "arrival").alias("first")
    )
    # An anti join would be pushed below the aggregation and would shuffle every duplicate of a hot job id.
    joined = first_arrivals.join(
        existing_job_ids.withColumn("is_known", lit(True)), "job_id", "left"
    )
    return joined.filter(col("is_known").isNull()).select("job_id", "first.*")


def compute_load_metrics(validated: DataFrame, inserted: DataFrame) -> DataFrame:
    """Count the ``with_validation_errors`` rows inserted, skipped as duplicates and rejected, per keyword slug."""
    staged = validated.select(
        "keyword",
        when(is_rejected(), "rejected").otherwise("accepted").alias("outcome"),
    )
    outcomes = staged.union(inserted.select("keyword", lit("inserted")))
    accepted_count, rejected_count, inserted_count = (
        count_if(col("outcome") == name)
        for name in ("accepted", "rejected", "inserted")
    )
    return outcomes.groupBy(keyword_slug(col("keyword")).alias("keyword_slug")).agg(
        (accepted_count + rejected_count).alias("staged_rows"),
        inserted_count.alias("inserted"),
        (accepted_count - inserted_count).alias("skipped"),
        rejected_count.alias("rejected"),
    )
