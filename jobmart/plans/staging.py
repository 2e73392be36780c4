"""Batch jobs that populate and maintain the staging store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, size

from jobmart.functions.arrival import (
    file_arrival_key,
    raw_posting_arrival_key,
    legacy_arrival_key,
)
from jobmart.operators.cleaning import (
    REDERIVED_COLUMNS,
    clean_postings,
    recompute_derived_columns,
)
from jobmart.schemas import TABLES
from jobmart.sizing import spread
from jobmart.sources import folders
from jobmart.sources.damage import (
    SPARK_EXCEPTIONS,
    find_corrupt_files,
    is_read_failure,
    report_corrupt_files,
    exclude_files,
)
from jobmart.sources.keyword_store import KeywordStore, UpsertResult, staging_store
from jobmart.sources.raw_files import explode_postings, read_raw_files
from jobmart.sources.scratch import materialize
from jobmart.sources.tables import (
    empty_table,
    read_parquet,
    save,
    table_path,
    create_string_df,
)


def stage_raw_postings(
    raw_postings: DataFrame, store: KeywordStore, batch_id: str | None = None
) -> UpsertResult:
    """Clean raw postings and upsert them into the store in ``arrival_id`` order."""
    return store.upsert(
        clean_postings(spread(raw_postings, "arrival_id"), raw_posting_arrival_key()),
        batch_id,
    )


def stage_raw_files(
    path: str | Sequence[str], store: KeywordStore, batch_id: str | None = None
) -> UpsertResult:
    """Clean postings from raw files and upsert them directly into the store. Use when no broker is available."""
    postings = explode_postings(read_raw_files(store.spark, path)).filter(
        col("job_no").isNotNull()
    )
    return store.upsert(
        materialize(clean_postings(postings, file_arrival_key())), batch_id
    )


def compact_staging(
    spark: SparkSession, staged_path: str, staging_dir: str
) -> DataFrame:
    """Migrate a flat staging table into a new store and return reconciliation counts per keyword slug.

    Drops rows without a job id and deduplicates to the latest row per job. A missing table and unreadable files are
    treated as empty and reported in the store's ``damage`` table.
    """
    result = _migrate_staged_rows(staged_path, staging_store(spark, staging_dir))
    skill_counts = result.records.groupBy("keyword_slug").agg(
        F.sum(array_size("skills")).alias("skills_kept")
    )
    return result.counters.join(skill_counts, "keyword_slug", "left").select(
        "keyword_slug",
        col("received").alias("stored_rows"),
        (col("received") - col("appended_count") - col("updated_count")).alias(
            "without_id"
        ),
        col("updated_count").alias("superseded"),
        "total_jobs",
        coalesce("skills_kept", lit(0)).alias("skills_kept"),
    )


def _migrate_staged_rows(path: str, store: KeywordStore) -> UpsertResult:
    spark = store.spark
    columns = TABLES["staged_postings"]
    report_path = f"{store.folder}/damage"

    def upsert_rows(staged: DataFrame) -> UpsertResult:
        return store.upsert(
            staged.withColumn("arrival", legacy_arrival_key()), batch_id="compaction"
        )

    if not folders.exists(spark, path):
        report_corrupt_files(
            create_string_df(spark, "path", [path]), "missing", report_path
        )
        return upsert_rows(empty_table(spark, columns))
    try:
        return upsert_rows(read_parquet(spark, path, columns))
    except SPARK_EXCEPTIONS as exc:
        if not (
            is_read_failure(exc)
            and (corrupt_files := find_corrupt_files(spark, path, columns, report_path))
        ):
            raise
    return upsert_rows(exclude_files(read_parquet(spark, path, columns), corrupt_files))


def reclean_staging(staged: DataFrame, output_dir: str) -> DataFrame:
    """Reapply the current cleaning rules, write all rows to ``staged_postings`` and return those that changed.

    The output table includes ``changed``, the list of columns that this run modified in each row.
    """
    recleaned = save(
        recompute_derived_columns(spread(staged, "staged_id")),
        table_path(output_dir, "staged_postings"),
    )
    return recleaned.filter(size("changed") > 0).select(
        "staged_id", *REDERIVED_COLUMNS, "changed"
    )
