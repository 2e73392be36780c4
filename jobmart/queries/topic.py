"""Queries, mostly streaming, that read the topic or incoming raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobmart.functions.arrival import extract_partition_and_offset
from jobmart.plans.loading import inserted_postings
from jobmart.plans.publishing import decode_topic
from jobmart.queries.inputs import (
    RULES,
    stored_topic,
    create_scratch_staging,
    create_scratch_warehouse,
)
from jobmart.schemas import STAGED_POSTING
from jobmart.sources.keyword_store import staging_store
from jobmart.sources.scratch import new_scratch_path
from jobmart.sources.tables import table_path
from jobmart.streaming import consumer, facts, monitors

MESSAGE_LIMIT = 100


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated messages with their decode status (ok, empty or malformed) and posting fields."""
    return decode_topic(
        stored_topic(spark, data_dir), new_scratch_path(spark, "decode")
    )


def consume_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all available messages into the staging store and return its contents."""
    store = create_scratch_staging(spark, data_dir)
    consumer.StagingConsumer(
        stored_topic(spark, data_dir), store, new_scratch_path(spark, "consumer")
    ).consume()
    return store.read().select("keyword_slug", *STAGED_POSTING)


def consume_first_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume and return the first ``MESSAGE_LIMIT`` messages."""
    topic = stored_topic(spark, data_dir)
    store = staging_store(spark, new_scratch_path(spark, "staging"))
    staging_consumer = consumer.StagingConsumer(
        topic, store, new_scratch_path(spark, "consumer")
    )
    staging_consumer.consume(MESSAGE_LIMIT)
    return staging_consumer.last_session()


def stream_clean_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each valid message and return it with the number of the micro-batch that wrote it."""
    return consumer.clean_to_batches(
        stored_topic(spark, data_dir), new_scratch_path(spark, "batches")
    )


def stream_load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the warehouse and return the inserted facts with their source partition and offset."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    facts.load_facts(
        stored_topic(spark, data_dir),
        warehouse,
        new_scratch_path(spark, "consumer"),
        RULES,
    )
    inserted_df = inserted_postings(warehouse)
    output_cols = ("title", "company_name", "city", "level", "full_date", "skills")
    return inserted_df.select(
        "job_id",
        "posting_id",
        *extract_partition_and_offset(col("arrival")),
        *output_cols
    )


def stream_consumer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative consumer progress metrics per topic partition."""
    return monitors.track_progress(
        stored_topic(spark, data_dir), new_scratch_path(spark, "progress")
    )


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill demand from the latest message for each job."""
    return monitors.track_skill_demand(
        stored_topic(spark, data_dir), new_scratch_path(spark, "demand")
    )


def stream_daily_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and jobs per scrape date, including late-arriving replays."""
    return monitors.track_daily_scrapes(
        stored_topic(spark, data_dir), new_scratch_path(spark, "scrapes")
    )


def stream_gate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result of each run after all its raw files have arrived."""
    return monitors.monitor_raw_files(
        spark, table_path(data_dir, "raw_files"), new_scratch_path(spark, "gate")
    )
