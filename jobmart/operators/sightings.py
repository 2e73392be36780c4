"""Historical metrics computed from the raw postings feed, since the stores keep only the latest state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    lag,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from jobmart.functions.numbers import percent
from jobmart.functions.postings import (
    keyword_or_unknown,
    keyword_slug,
    strip_skill_bullets,
)
from jobmart.functions.text import fold, is_non_empty, default_if_empty
from jobmart.functions.times import instant
from jobmart.operators.cooccurrence import count_item_pairs, to_baskets
from jobmart.operators.file_quality import REQUIRED_FIELDS, is_field_missing
from jobmart.operators.joins import join_lookup
from jobmart.sources.scratch import materialize


def filter_with_job_id(postings: DataFrame) -> DataFrame:
    """Return the postings with a non-empty job id."""
    return postings.filter(is_non_empty(col("job_id")))


def _keyword_slug_column() -> Column:
    return keyword_slug(col("keyword")).alias("keyword_slug")


def completeness_trend(raw: DataFrame) -> DataFrame:
    """Return the missing count and percentage per run and required field, with the previous run's percentage."""
    missing_counts = [
        count_if(is_field_missing(field)).alias(field) for field in REQUIRED_FIELDS
    ]
    return (
        raw.groupBy("run_date")
        .agg(count("*").alias("total"), *missing_counts)
        .unpivot(["run_date", "total"], list(REQUIRED_FIELDS), "field_name", "missing")
        .select("run_date", "field_name", "total", "missing")
        .withColumn("missing_pct", percent(col("missing"), col("total")))
        .withColumn(
            "previous_pct",
            lag("missing_pct").over(
                Window.partitionBy("field_name").orderBy("run_date")
            ),
        )
    )


def keyword_slugs(raw: DataFrame) -> DataFrame:
    """Return each keyword with its slug, its posting count and the number of keywords sharing that slug."""
    posting_counts = raw.groupBy(
        keyword_or_unknown(col("keyword")).alias("keyword")
    ).agg(count("*").alias("postings"))
    keywords = materialize(
        posting_counts.select("keyword", _keyword_slug_column(), "postings")
    )
    slug_counts = keywords.groupBy("keyword_slug").agg(
        count("*").alias("keywords_in_slug")
    )
    with_slug_counts = join_lookup(
        keywords, slug_counts, ["keyword_slug"], spread_by="keyword"
    )
    return with_slug_counts.select(*keywords.columns, "keywords_in_slug")


def keyword_overlap(raw: DataFrame) -> DataFrame:
    """Return the job counts and Jaccard similarity for each pair of keywords that share a job."""
    job_keywords = (
        filter_with_job_id(raw)
        .filter(is_non_empty(col("keyword")))
        .select("job_id", "keyword")
    )
    shared_jobs = col("shared_jobs")
    return (
        count_item_pairs(
            materialize(to_baskets(job_keywords, "job_id", "keyword").select("items"))
        )
        .toDF("keyword_a", "keyword_b", "shared_jobs", "jobs_a", "jobs_b")
        .select("keyword_a", "keyword_b", "jobs_a", "jobs_b", shared_jobs)
        .withColumn(
            "overlap", shared_jobs / (col("jobs_a") + col("jobs_b") - shared_jobs)
        )
    )


def cleaned_skill_demand(raw: DataFrame) -> DataFrame:
    """Count jobs and spellings per skill, stripping bullets and excluding company names that leak into the tags."""
    leaked_company = concat(fold(col("company")), lit(" -"))
    skill_name = col("skill_name")
    return (
        filter_with_job_id(raw)
        .withColumn("leaked_company", leaked_company)
        .select("job_id", "leaked_company", explode("skills").alias("tag"))
        .withColumn("skill_name", explode(array(strip_skill_bullets(col("tag")))))
        .filter((skill_name != "") & ~skill_name.eqNullSafe(col("leaked_company")))
        .groupBy("skill_name")
        .agg(
            count_distinct("job_id").alias("job_count"),
            count_distinct("tag").alias("spellings"),
        )
    )


def compute_upsert_metrics_per_run(raw: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute the metrics from upserting each run into ``existing``, for all runs at once.

    A job is appended by the first run that contains it, unless it already exists; every other observation is an update.
    """
    incoming = raw.select("run_date", _keyword_slug_column(), "job_id")
    already_exists = bool_or(col("run_date").isNull())
    appended = (
        filter_with_job_id(
            incoming.unionByName(
                existing.select(_keyword_slug_column(), "job_id"),
                allowMissingColumns=True,
            )
        )
        .groupBy("keyword_slug", "job_id")
        .agg(when(~already_exists, F.min("run_date")).alias("run_date"))
        .select(
            "run_date", "keyword_slug", lit(1).alias("appended"), lit(0).alias("merged")
        )
    )
    keyword_counts = raw.groupBy("run_date", "keyword").agg(
        count_if(is_non_empty(col("job_id"))).alias("merged")
    )
    merged = keyword_counts.select(
        "run_date", _keyword_slug_column(), lit(0).alias("appended"), "merged"
    )
    cumulative_window = Window.partitionBy("keyword_slug").orderBy(
        asc_nulls_first("run_date")
    )
    return (
        appended.union(merged)
        .groupBy("run_date", "keyword_slug")
        .agg(
            F.sum("appended").alias("appended_count"),
            (F.sum("merged") - F.sum("appended")).alias("updated_count"),
        )
        .withColumn("total_jobs", F.sum("appended_count").over(cumulative_window))
        .filter(col("run_date").isNotNull())
    )


def find_stale_overwrites(raw: DataFrame) -> DataFrame:
    """Find records whose last arrival overwrote a more recently scraped observation."""
    freshest = col("freshest")
    return (
        filter_with_job_id(raw)
        .select(
            _keyword_slug_column(),
            "job_id",
            "arrival_id",
            instant(col("scraped_at")).alias("scraped"),
        )
        .groupBy("keyword_slug", "job_id")
        .agg(
            F.max("arrival_id").alias("winner_arrival_id"),
            max_by("scraped", "arrival_id").alias("winner_scraped_at"),
            F.max(struct("scraped", "arrival_id")).alias("freshest"),
        )
        .filter(col("winner_scraped_at") < freshest["scraped"])
        .withColumns(
            {
                "freshest_arrival_id": freshest["arrival_id"],
                "freshest_scraped_at": freshest["scraped"],
            }
        )
        .drop("freshest")
    )


def compute_job_lifetimes(raw: DataFrame) -> DataFrame:
    """Compute each job's date range, run count, longest gap, keyword count and presence in the latest run.

    The set collected per job is bounded by the number of calendar days, regardless of its observation count.
    """
    run_dates = col("days")
    first_seen = array_min(run_dates)
    last_seen = array_max(run_dates)
    gaps = transform(
        run_dates,
        lambda run_date, index: datediff(run_date, get(run_dates, index - 1)) - 1,
    )
    return (
        filter_with_job_id(raw)
        .groupBy("job_id")
        .agg(
            sort_array(collect_set("run_date")).alias("days"),
            count_distinct(default_if_empty(col("keyword"), None))
            .cast("int")
            .alias("keywords"),
        )
        .select(
            "job_id",
            first_seen.alias("first_seen"),
            last_seen.alias("last_seen"),
            size(run_dates).alias("runs_seen"),
            (datediff(last_seen, first_seen) + 1).alias("days_listed"),
            coalesce(array_max(gaps), lit(0)).alias("longest_gap_days"),
            "keywords",
            (last_seen == raw.agg(F.max("run_date")).scalar()).alias("still_listed"),
        )
    )
