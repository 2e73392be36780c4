"""Data quality checks for raw files, based on the output of ``explode_postings``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    first,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from jobmart.functions.numbers import percent, percent_bar
from jobmart.functions.postings import UNKNOWN, is_missing
from jobmart.operators.ordering import top_per_group
from jobmart.sources.raw_files import parse_raw_files

# Required fields are expected on every posting and listed in report order. A file is unusable without critical fields.
REQUIRED_FIELDS = (
    "job_id",
    "title",
    "company",
    "location",
    "job_type",
    "experience",
    "skills",
    "posted_date",
    "url",
    "scraped_at",
)
CRITICAL_FIELDS = ("title", "company", "url")

# Fields whose most frequent values are reported, mapped to the default used when the field is absent.
RANKED_FIELDS = {"location": UNKNOWN, "company": UNKNOWN}


def is_field_missing(field: str) -> Column:
    """Return whether a required field is missing. An empty skills array does not count as missing."""
    return col(field).isNull() if field == "skills" else is_missing(col(field))


def _is_posting() -> Column:
    return col("job_no").isNotNull()


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return each listed file with its status, job count and whether that count matches the declared count."""
    job_count = when(col("status") == "ok", size("jobs")).otherwise(0).cast("bigint")
    return parse_raw_files(files, element_type="struct<>").select(
        "file_name",
        "run_date",
        "status",
        job_count.alias("jobs"),
        "declared_jobs",
        col("file_keyword").alias("keyword"),
        "source",
        (job_count == col("declared_jobs")).alias("count_matches"),
    )


def profile_files(
    df: DataFrame, fields: Sequence[str] = CRITICAL_FIELDS, *extra_aggs: Column
) -> DataFrame:
    """Return each file's ``status``, ``total`` posting count, ``missing_<field>`` counts and any ``extra_aggs``."""
    missing_aggs = [
        count_if(_is_posting() & is_field_missing(field)).alias(f"missing_{field}")
        for field in fields
    ]
    return df.groupBy("file_name", "run_date", "status").agg(
        count("job_no").alias("total"), *missing_aggs, *extra_aggs
    )


def build_quality_report(df: DataFrame) -> DataFrame:
    """Report each existing file's error, or its counts of postings, duplicate IDs, empty skills and missing fields."""
    has_no_skills = col("skills").isNull() | (size("skills") == 0)
    profiles = profile_files(
        df.filter(col("status") != "gone"),
        REQUIRED_FIELDS,
        count_if(has_no_skills).alias("empty_skills"),
        first("file_keyword").alias("file_keyword"),
    )
    duplicate_ids = df.groupBy("file_name", "job_id").count().filter(col("count") > 1)
    duplicate_counts = duplicate_ids.groupBy("file_name").agg(
        count("*").alias("duplicates")
    )
    report_columns = {
        "keyword": coalesce("file_keyword", lit("?")),
        "duplicates": coalesce("duplicates", lit(0)),
        "empty_skills": col("empty_skills"),
        "empty_skills_pct": percent(col("empty_skills"), col("total")),
        **{f"missing_{field}": col(f"missing_{field}") for field in REQUIRED_FIELDS},
    }
    status = col("status")
    return profiles.join(duplicate_counts, "file_name", "left").select(
        "file_name",
        when(status == "unreadable", "Unreadable")
        .when(status == "empty", "No jobs found")
        .alias("error"),
        "total",
        *[
            when(status == "ok", value).alias(name)
            for name, value in report_columns.items()
        ],
    )


def rank_missing_fields(df: DataFrame) -> DataFrame:
    """Rank each file's missing required fields by descending count, breaking ties by first occurrence."""
    missing_flags = array(*[is_field_missing(field) for field in REQUIRED_FIELDS])
    counts = (
        df.filter(_is_posting())
        .select(
            "file_name",
            "job_no",
            posexplode(missing_flags).alias("field_no", "is_missed"),
        )
        .groupBy("file_name", "field_no")
        .agg(
            count("*").alias("total"),
            count_if("is_missed").alias("missing"),
            F.min(when(col("is_missed"), col("job_no"))).alias("first_missed"),
        )
        .filter(col("missing") > 0)
    )
    rank_window = Window.partitionBy("file_name").orderBy(
        desc("missing"), "first_missed", "field_no"
    )
    return counts.select(
        "file_name",
        lit(list(REQUIRED_FIELDS))[col("field_no")].alias("field_name"),
        "missing",
        percent(col("missing"), col("total")).alias("pct"),
        percent_bar(col("missing"), col("total")).alias("bar"),
        row_number().over(rank_window).alias("rank_no"),
    )


def get_top_values(df: DataFrame, limit: int = 5) -> DataFrame:
    """Return each file's most frequent locations and companies, breaking ties by first occurrence."""
    counts = (
        df.filter(_is_posting())
        .unpivot(
            ["file_name", "job_no"], list(RANKED_FIELDS), "field_name", "field_value"
        )
        .groupBy("file_name", "field_name", "field_value")
        .agg(count("*").alias("postings"), F.min("job_no").alias("first_seen"))
    )
    ranked = top_per_group(
        counts, ["file_name", "field_name"], [desc("postings"), "first_seen"], limit
    )
    return ranked.select(
        "file_name", "field_name", "rank_no", "field_value", "postings"
    )


def collect_top_values(df: DataFrame) -> DataFrame:
    """Aggregate ``get_top_values`` into one row per file, with ``top_location`` and ``top_company`` arrays."""
    entry = struct("rank_no", "field_value", "postings")
    top_value_aggs = [
        sort_array(collect_list(when(col("field_name") == field, entry))).alias(
            f"top_{field}"
        )
        for field in RANKED_FIELDS
    ]
    return get_top_values(df).groupBy("file_name").agg(*top_value_aggs)


def validate_files(df: DataFrame) -> DataFrame:
    """Return each file's profile with an array of validation ``failures``.

    A file fails if it is unreadable, has no postings, or is missing a critical field in more than half of its postings.
    A file that no longer exists does not fail.
    """

    def failure_when(condition: Column, problem: str, missing: Column) -> Column:
        return when(
            condition,
            struct(
                lit(problem).alias("problem"), missing.cast("bigint").alias("missing")
            ),
        )

    failures = [
        failure_when(col("status") == "unreadable", "unreadable", lit(None)),
        failure_when(col("status") == "empty", "no_jobs", lit(None)),
    ]
    for field in CRITICAL_FIELDS:
        missing_count = col(f"missing_{field}")
        failures.append(
            failure_when(missing_count * 2 > col("total"), field, missing_count)
        )
    return profile_files(df).withColumn("failures", array_compact(array(*failures)))


def explode_validation_failures(validated_files: DataFrame) -> DataFrame:
    """Explode the output of ``validate_files`` into one row per file and failure."""
    failures = validated_files.select(
        "file_name", "run_date", "total", inline("failures")
    )
    return failures.select("file_name", "problem", "run_date", "missing", "total")


def summarize_run_validation(validated_files: DataFrame) -> DataFrame:
    """Return each run's counts of existing ``files``, ``postings`` and ``failed_files``, and whether it ``passed``."""
    failed_files = count_if(size("failures") > 0)
    return validated_files.groupBy("run_date").agg(
        count_if(col("status") != "gone").alias("files"),
        F.sum("total").alias("postings"),
        failed_files.alias("failed_files"),
        (failed_files == 0).alias("passed"),
    )
