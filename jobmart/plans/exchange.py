"""Import and export a keyword store's postings as JSON files with ``metadata`` and ``jobs`` fields."""

from collections.abc import Sequence

from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from jobmart.functions.arrival import file_arrival_key
from jobmart.functions.json_values import parse_json_as_type
from jobmart.functions.postings import keyword_or_unknown
from jobmart.functions.times import current_timestamp_iso
from jobmart.operators.joins import join_lookup
from jobmart.operators.merge import MISSING_FIELDS_COLUMN
from jobmart.schemas import to_ddl
from jobmart.sources.damage import report_corrupt_files
from jobmart.sources.keyword_store import (
    KeywordStore,
    UpsertResult,
    output_name,
    with_job_no,
)
from jobmart.sources.ledger import CommitLog
from jobmart.sources.raw_files import parse_raw_files, read_raw_files
from jobmart.sources.scratch import materialize, materialize_and_measure

_BATCH_COUNTERS = ("appended_count", "updated_count")


def export_json_files(
    store: KeywordStore, output_dir: str, jobs_per_file: int = 1000
) -> None:
    """Export a store as JSON files under ``output=<keyword slug>/edition=<n>``, ordered by first arrival.

    Each export appends a new edition and retains earlier ones. Each file is built by a single task, so large keywords
    are split into files of ``jobs_per_file`` postings. Every file includes the counters of its keyword's latest batch.
    """
    commit_log = CommitLog(store.spark, f"{output_dir}/_ledger")
    edition = commit_log.latest().get("edition", 0) + 1
    commit_log.update(edition=edition)

    jobs = sort_array(
        collect_list(struct("job_no", struct(*store.fields).alias("job")))
    )["job"]
    files = (
        with_job_no(store.read())
        .groupBy("keyword_slug", ceil(col("job_no") / jobs_per_file).alias("file_no"))
        .agg(
            min_by(keyword_or_unknown(col("keyword")), "job_no").alias("keyword"),
            jobs.alias("jobs"),
        )
    )
    last_batch = max_by(struct(*_BATCH_COUNTERS), "last_updated").alias("last_batch")
    last_batches = materialize(store.counters().groupBy("keyword_slug").agg(last_batch))
    metadata = struct(
        "keyword",
        size("jobs").alias("total_jobs"),
        current_timestamp_iso().alias("last_updated"),
        *[
            coalesce(col("last_batch")[name], lit(0)).alias(name)
            for name in _BATCH_COUNTERS
        ],
        lit(store.stage).alias("stage"),
    )
    documents = (
        join_lookup(
            files, last_batches, ["keyword_slug"], spread_by="file_no", how="left"
        )
        .withColumns(
            {
                "output": output_name(),
                "edition": lit(f"{edition:09d}"),
                "metadata": metadata,
            }
        )
        .orderBy("output", "edition", "file_no")
        .select("output", "edition", "metadata", "jobs")
    )
    writer = (
        documents.write.mode("append")
        .partitionBy("output", "edition")
        .option("maxRecordsPerFile", 1)
    )
    writer.json(output_dir, ignoreNullFields=False)


def import_json_files(store: KeywordStore, path: str | Sequence[str]) -> UpsertResult:
    """Upsert postings from JSON files that already use the store's schema, ordered by file name and position.

    Fields present in a posting, including explicit nulls, overwrite the stored values; omitted fields are unchanged.
    Values of the wrong type become null, and no cleaning is applied. Missing or corrupt files are treated as empty and
    reported in ``damage``.
    """
    files = parse_raw_files(
        read_raw_files(store.spark, path),
        f"struct<{to_ddl(dict.fromkeys(store.fields, 'variant'))}>",
    )
    job = col("job")
    is_bad_file = col("status").isin("gone", "unreadable")
    postings = files.select(
        "file_name", "status", posexplode_outer("jobs").alias("job_no", "job")
    ).select(
        "status",
        file_arrival_key(),
        array_compact(
            array(*[when(job[name].isNull(), name) for name in store.fields])
        ).alias(MISSING_FIELDS_COLUMN),
        *[
            parse_json_as_type(job[name], data_type).alias(name)
            for name, data_type in store.fields.items()
        ],
    )
    rows, has_bad_files = materialize_and_measure(postings, bool_or(is_bad_file))
    if has_bad_files:
        bad_files = rows.filter(is_bad_file).withColumn("path", col("arrival.source"))
        report_corrupt_files(bad_files, col("status"), f"{store.folder}/damage")
    return store.upsert(
        rows.filter(
            col("job_id") != "" if store.requires_job_id else col("job_id").isNotNull()
        )
    )
