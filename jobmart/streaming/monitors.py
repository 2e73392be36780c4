"""Streaming jobs that incrementally maintain a small result table.

Each writes a snapshot of its result to ``<folder>/result/batch_no=<n>`` after every batch and returns the latest.
Results are independent of batch boundaries and read order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    current_timestamp,
    explode,
    lit,
    max_by,
    struct,
)

from jobmart.functions.arrival import ARRIVAL_KEY_TYPE, message_arrival_key
from jobmart.functions.numbers import grand_total, rounded_percent
from jobmart.functions.postings import skill_names
from jobmart.functions.text import is_non_empty
from jobmart.functions.times import today, utc_date, written_date
from jobmart.operators.file_quality import (
    CRITICAL_FIELDS,
    explode_validation_failures,
    validate_files,
    summarize_run_validation,
)
from jobmart.operators.key_filter import bloom_semi_join
from jobmart.operators.messages import decode, deduplicate_messages, is_decoded
from jobmart.operators.sightings import filter_with_job_id
from jobmart.sizing import spread
from jobmart.sources.raw_files import (
    find_empty_files,
    explode_postings,
    is_archive,
    extract_run_date,
    stream_raw_files,
)
from jobmart.sources.scratch import cached
from jobmart.sources.topic import MESSAGE_ID, Topic
from jobmart.streaming.batches import BatchTable, process_available_batches


def track_progress(topic: Topic, folder: str) -> DataFrame:
    """Track deliveries, distinct messages, invalid messages, offset gaps and the next offset per topic partition.

    ``consumed`` records the number of input rows in each batch.
    """
    counters = (
        "deliveries",
        "messages",
        "undecodable",
        "without_id",
        "first_offset",
        "next_offset",
        "skipped_offsets",
    )
    columns = {"topic_partition": "int", **dict.fromkeys(counters, "bigint")}
    result = BatchTable(topic.spark, f"{folder}/result", columns)
    consumed = BatchTable(topic.spark, f"{folder}/consumed", {"rows": "bigint"})

    deliveries = topic.read_stream()
    messages = decode(deduplicate_messages(deliveries), ["job_id"]).select(
        *MESSAGE_ID, "status", "job_id"
    )
    progress = (
        messages.unionByName(
            deliveries.select("topic_partition"), allowMissingColumns=True
        )
        .groupBy("topic_partition")
        .agg(
            count_if(col("message_offset").isNull()).alias("deliveries"),
            count("message_offset").alias("messages"),
            count_if(~is_decoded()).alias("undecodable"),
            count_if(is_decoded() & ~is_non_empty(col("job_id"))).alias("without_id"),
            F.min("message_offset").alias("first_offset"),
            (F.max("message_offset") + 1).alias("next_offset"),
        )
        .withColumn(
            "skipped_offsets",
            col("next_offset") - col("first_offset") - col("messages"),
        )
    )

    def write_snapshot(snapshot: DataFrame, batch_no: int) -> None:
        current_counts = result.write(snapshot, batch_no).select("deliveries")
        deltas = current_counts.union(
            result.latest(before=batch_no).select(-col("deliveries"))
        )
        consumed.write(
            deltas.agg(coalesce(F.sum("deliveries"), lit(0)).alias("rows")), batch_no
        )

    process_available_batches(progress, folder, write_snapshot, mode="complete")
    return result.latest()


def track_daily_scrapes(topic: Topic, folder: str) -> DataFrame:
    """Count messages, distinct jobs and late messages (appended to the topic on a later day) per scrape date.

    Streaming aggregations do not support distinct counts, so the state holds one entry per message and one per job
    and day, and each batch adds only previously unseen entries to the last snapshot. Unlike ``dropDuplicates``, the
    stateful aggregation pre-aggregates frequently repeated jobs before the shuffle.
    """
    counters = ("messages", "jobs", "late_messages")
    result = BatchTable(
        topic.spark,
        f"{folder}/result",
        {"scrape_date": "date", **dict.fromkeys(counters, "bigint")},
    )

    appended_on = utc_date(col("appended_at"))
    ids_by_type = create_map(
        lit(True), concat_ws(":", *MESSAGE_ID), lit(False), col("job_id")
    )
    entries = (
        decode(topic.read_stream(), ["job_id", "scraped_at"])
        .filter(is_decoded())
        .withColumn(
            "scrape_date", coalesce(written_date(col("scraped_at")), appended_on)
        )
        .withColumns(
            {
                "is_late": appended_on > col("scrape_date"),
                "batch_time": current_timestamp(),
            }
        )
        .select(
            "scrape_date",
            "is_late",
            "batch_time",
            explode(ids_by_type).alias("is_message", "id"),
        )
        .filter(is_non_empty(col("id")))
        .groupBy("scrape_date", "is_message", "id")
        .agg(
            bool_or("is_late").alias("is_late"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def update_snapshot(updated_entries: DataFrame, batch_no: int) -> None:
        is_message = col("is_message")
        increments = [
            flag.cast("bigint")
            for flag in (is_message, ~is_message, is_message & col("is_late"))
        ]
        counts = result.latest(before=batch_no).union(
            updated_entries.filter("is_new").select("scrape_date", *increments)
        )
        result.write(
            counts.groupBy("scrape_date").agg(
                *[F.sum(name).alias(name) for name in counters]
            ),
            batch_no,
        )

    process_available_batches(entries, folder, update_snapshot, mode="update")
    return result.latest()


def track_skill_demand(topic: Topic, folder: str, compact_every: int = 16) -> DataFrame:
    """Count the jobs whose latest message lists each skill, with the skill's share of all such mentions.

    ``replacements`` is a changelog of each job's latest message, with its old and new skills. Each batch adds the new
    skills to the last snapshot and retracts the old ones, so only the batch's jobs are shuffled. The changelog is
    periodically compacted into ``latest``, with one row per job, after which earlier batches are never read again.
    """
    spark = topic.spark
    result = BatchTable(
        spark,
        f"{folder}/result",
        {"skill_name": "string", "job_count": "bigint", "pct": "double"},
    )
    job_schema = {
        "job_id": "string",
        "arrival": ARRIVAL_KEY_TYPE,
        "skills": "array<string>",
    }
    latest = BatchTable(spark, f"{folder}/latest", job_schema)
    changelog = BatchTable(
        spark, f"{folder}/replacements", {**job_schema, "old_skills": "array<string>"}
    )

    def get_latest_per_job(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("job_id").agg(
            max_by(struct("arrival", "skills"), "arrival").alias(alias)
        )

    def read_history(batch_no: int, compacted_at: int) -> DataFrame:
        recent = changelog.read_batches(range(compacted_at, batch_no)).select(
            *latest.columns
        )
        return recent.union(latest.read_batches([compacted_at] if compacted_at else []))

    def update_snapshot(deliveries: DataFrame, batch_no: int) -> None:
        if batch_no and batch_no % compact_every == 0:
            compacted = get_latest_per_job(
                read_history(batch_no, batch_no - compact_every), "last"
            )
            latest.write(compacted.select("job_id", "last.*"), batch_no)
        messages = filter_with_job_id(
            decode(spread(deliveries, *MESSAGE_ID), ["job_id", "skills"])
        )
        job_skills = messages.select(
            "job_id", message_arrival_key(), skill_names(col("skills")).alias("skills")
        )
        with cached(get_latest_per_job(job_skills, "new")) as incoming:
            history = bloom_semi_join(
                read_history(batch_no, batch_no - batch_no % compact_every),
                incoming.select("job_id"),
            )
            upserts = incoming.join(
                get_latest_per_job(history, "old"), "job_id", "left"
            ).filter(col("old").isNull() | (col("new.arrival") > col("old.arrival")))
            changes = changelog.write(
                upserts.selectExpr("job_id", "new.*", "old.skills AS old_skills"),
                batch_no,
            )
        counts = (
            result.latest(before=batch_no)
            .select("skill_name", "job_count")
            .union(changes.select(explode("skills"), lit(1)))
            .union(changes.select(explode("old_skills"), lit(-1)))
            .groupBy("skill_name")
            .agg(F.sum("job_count").alias("job_count"))
            .filter(col("job_count") > 0)
        )
        share = rounded_percent(col("job_count"), grand_total(counts, "job_count"), 2)
        result.write(counts.withColumn("pct", share), batch_no)

    process_available_batches(topic.read_stream(), folder, update_snapshot)
    return result.latest()


def monitor_raw_files(
    spark: SparkSession, path: str, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Validate raw files as they arrive and track each run's result. ``failures`` lists the failed files and why."""
    counters = ("files", "postings", "failed_files")
    result = BatchTable(
        spark,
        f"{folder}/result",
        {"run_date": "date", **dict.fromkeys(counters, "bigint"), "passed": "boolean"},
    )
    failures = BatchTable(
        spark,
        f"{folder}/failures",
        {"file_name": "string", "problem": "string", "run_date": "date"},
    )

    def update_snapshot(files: DataFrame, batch_no: int) -> None:
        if not is_archive(path):
            reported = failures.read().filter(col("batch_no") < batch_no)
            new_empty_files = find_empty_files(spark, [path]).join(
                reported, "file_name", "left_anti"
            )
            files = files.unionByName(
                new_empty_files.select("*", extract_run_date(lit(today())))
            )
        with cached(
            validate_files(
                explode_postings(spread(files, "file_name"), CRITICAL_FIELDS)
            )
        ) as validated:
            failures.write(explode_validation_failures(validated), batch_no)
            run_summaries = (
                result.latest(before=batch_no)
                .unionByName(summarize_run_validation(validated))
                .groupBy("run_date")
                .agg(
                    *[F.sum(name).alias(name) for name in counters],
                    bool_and("passed").alias("passed"),
                )
            )
            result.write(run_summaries, batch_no)

    process_available_batches(
        stream_raw_files(spark, path, max_files_per_batch).filter(
            col("body").isNotNull()
        ),
        folder,
        update_snapshot,
    )
    return result.latest()
