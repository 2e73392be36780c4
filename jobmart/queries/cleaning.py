"""Queries that clean raw postings, either in full or one field at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from jobmart.functions import postings, times
from jobmart.operators import cleaning
from jobmart.plans import staging
from jobmart.queries.inputs import AS_OF_DATE, raw_postings
from jobmart.sources.scratch import new_scratch_path
from jobmart.sources.tables import read_table


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each raw posting and return it as a staging row."""
    return cleaning.clean_postings(raw_postings(spark, data_dir), "arrival_id")


def extract_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city from each raw posting's free-text location."""
    return raw_postings(spark, data_dir).select(
        "arrival_id", postings.city(col("location")).alias("location_city")
    )


def parse_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw posting's experience text into a normalized label and minimum and maximum years."""
    parsed_df = cleaning.with_experience(raw_postings(spark, data_dir))
    return parsed_df.select(
        "arrival_id", "experience_label", "experience_min", "experience_max"
    )


def normalise_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate each raw posting's skill names, preserving their order."""
    skills_df = raw_postings(spark, data_dir).select(
        "arrival_id", postings.skill_names(col("skills")).alias("skills")
    )
    return skills_df.withColumn("skills_count", size("skills"))


def parse_posting_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw posting's relative posted date into an age in days."""
    return raw_postings(spark, data_dir).select(
        "arrival_id", postings.days_ago(col("posted_date")).alias("days_ago")
    )


def parse_scrape_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``scraped_at`` into a date and a timestamp. For invalid values, the date defaults to the run date."""
    scraped_at = col("scraped_at")
    parsed_date = col("written")
    return (
        raw_postings(spark, data_dir)
        .withColumn("written", times.written_date(scraped_at))
        .select(
            "arrival_id",
            parsed_date.isNotNull().alias("is_valid"),
            coalesce(parsed_date, lit(AS_OF_DATE)).alias("scrape_date"),
            times.instant(scraped_at).alias("scraped_instant"),
        )
    )


def reclean_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current cleaning rules to staging and return the changed rows with their new values."""
    return staging.reclean_staging(
        read_table(spark, data_dir, "staged_postings"),
        new_scratch_path(spark, "reclean"),
    )
