"""Queries that merge postings into the raw store and the staging store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null

from jobmart.functions.arrival import raw_posting_arrival_key
from jobmart.functions.postings import keyword_slug
from jobmart.operators.file_quality import build_file_inventory
from jobmart.operators.merge import MUTABLE_FIELDS
from jobmart.operators.sightings import compute_upsert_metrics_per_run
from jobmart.plans import exchange, staging
from jobmart.queries.inputs import staged_postings, create_scratch_staging
from jobmart.schemas import RAW_POSTING, STAGED_POSTING
from jobmart.sources.keyword_store import raw_store, staging_store, with_job_no
from jobmart.sources.raw_files import read_raw_files
from jobmart.sources.scratch import new_scratch_path
from jobmart.sources.tables import read_table, table_path


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_postings").withColumn(
        "arrival", raw_posting_arrival_key()
    )


def raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record per keyword and job, with its first and last arrival ids."""
    records_df = (
        raw_store(spark, new_scratch_path(spark, "raw"))
        .upsert(_read_observations(spark, data_dir))
        .records
    )
    arrival_id_cols = [
        col(col_name)["seq"].alias(f"{col_name}_id")
        for col_name in ("first_arrival", "last_arrival")
    ]
    return records_df.select("keyword_slug", *RAW_POSTING, *arrival_id_cols)


def raw_partial_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with immutable fields from the first observation and mutable fields from the latest."""
    store = raw_store(spark, new_scratch_path(spark, "raw"))
    upsert_result = store.upsert(
        _read_observations(spark, data_dir), refreshed=MUTABLE_FIELDS
    )
    return upsert_result.records.select("keyword_slug", *RAW_POSTING)


def export_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staging store as JSON files and reconcile their job counts with the store per keyword."""
    export_dir = new_scratch_path(spark, "export")
    store = staging_store(spark, new_scratch_path(spark, "staging"))
    store_counts_df = store.upsert(staged_postings(spark, data_dir)).counters.filter(
        col("total_jobs") > 0
    )
    exchange.export_json_files(store, export_dir)
    files_by_slug = build_file_inventory(read_raw_files(spark, export_dir)).groupBy(
        keyword_slug(col("keyword")).alias("keyword_slug")
    )
    joined_df = store_counts_df.join(
        files_by_slug.agg(count("*").alias("files"), F.sum("jobs").alias("jobs")),
        "keyword_slug",
        "left",
    )
    return joined_df.select(
        "keyword_slug",
        "files",
        "jobs",
        equal_null("jobs", "total_jobs").alias("counts_match"),
    )


def import_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge JSON staging files from other consumers into the staging store and return its contents."""
    store = create_scratch_staging(spark, data_dir)
    exchange.import_json_files(store, table_path(data_dir, "staging_files"))
    return with_job_no(store.read()).select("keyword_slug", "job_no", *STAGED_POSTING)


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw postings, upsert them into the staging store and return its contents."""
    store = create_scratch_staging(spark, data_dir)
    staging.stage_raw_postings(read_table(spark, data_dir, "raw_postings"), store)
    return with_job_no(store.read()).select("keyword_slug", "job_no", *STAGED_POSTING)


def stage_without_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw files, load them directly into the staging store and return upsert metrics per keyword."""
    upsert_result = staging.stage_raw_files(
        table_path(data_dir, "raw_files"), create_scratch_staging(spark, data_dir)
    )
    return upsert_result.counters.select(
        "keyword_slug", "total_jobs", "appended_count", "updated_count", "stage"
    )


def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the staged postings and return the dropped and retained row counts per keyword."""
    return staging.compact_staging(
        spark,
        table_path(data_dir, "staged_postings"),
        new_scratch_path(spark, "staging"),
    )


def upsert_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appended, updated and total staged job counts per run and keyword."""
    return compute_upsert_metrics_per_run(
        read_table(spark, data_dir, "raw_postings"),
        read_table(spark, data_dir, "staged_postings"),
    )
