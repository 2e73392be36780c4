"""Batch jobs that publish raw files to a topic as keyed messages and decode the topic's contents."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from jobmart.operators.messages import (
    OUTGOING_COLUMNS,
    decode,
    deduplicate_messages,
    build_file_messages,
)
from jobmart.schemas import RAW_POSTING
from jobmart.sources.raw_files import read_raw_files
from jobmart.sources.scratch import materialize
from jobmart.sources.tables import save, save_report
from jobmart.sources.topic import MESSAGE_ID, Topic


def publish_raw_files(
    spark: SparkSession,
    path: str | Sequence[str],
    topic: Topic,
    report_dir: str,
    publication_id: str | None = None,
) -> DataFrame:
    """Publish every posting in the raw files to the topic and return the messages.

    The ``sent_per_file`` report lists each file's status and message count, including files with no jobs.
    """
    rows = materialize(build_file_messages(read_raw_files(spark, path)))
    messages = rows.filter(col("payload").isNotNull()).select(*OUTGOING_COLUMNS)
    topic.publish(messages, publication_id or uuid.uuid4().hex)
    sent_counts = rows.groupBy("source_file", "status").agg(
        count("payload").alias("sent")
    )
    save_report(sent_counts, f"{report_dir}/sent_per_file")
    return messages


def decode_topic(topic: Topic, output_dir: str) -> DataFrame:
    """Deduplicate and decode the topic's messages, returning each with its status and posting fields.

    Writes ``decoded`` in a single pass, partitioned by status, so empty and malformed messages are isolated in their
    own partitions with their original payloads.
    """
    decoded = save(
        decode(deduplicate_messages(topic.read())),
        f"{output_dir}/decoded",
        partition_by=["status"],
    )
    return decoded.select(
        *MESSAGE_ID, "appended_at", "message_key", "status", *RAW_POSTING, "source_file"
    )
