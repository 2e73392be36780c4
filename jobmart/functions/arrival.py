"""Sort keys that record the ingestion order of postings in a single column named ``arrival``.

Merges keep the latest arrival and loads keep the earliest. Spark does not guarantee row order, so every source encodes
its order in the same struct: the arrival time, then the row's position in the source.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, shiftleft, struct

from jobmart.functions.times import current_timestamp_iso

ARRIVAL_KEY_TYPE = "struct<at: timestamp, source: string, part: bigint, seq: bigint>"


def legacy_arrival_key() -> Column:
    """Build the key for rows migrated from a legacy store. They sort by ``staged_id``, before all other arrivals."""
    return _build_arrival_key(lit(None), lit(""), lit(0), col("staged_id"))


def raw_posting_arrival_key() -> Column:
    """Build the key for raw postings: the current time, then ``arrival_id``."""
    return _build_arrival_key(
        current_timestamp_iso(), lit(""), lit(0), col("arrival_id")
    )


def file_arrival_key() -> Column:
    """Build the key for postings from raw files: the current time, then file name and position in the file."""
    return _build_arrival_key(
        current_timestamp_iso(), col("file_name"), lit(0), col("job_no")
    )


def backfill_arrival_key() -> Column:
    """Build the key for backfilled postings: the current time, then run date, file name and position in the file."""
    return _build_arrival_key(
        current_timestamp_iso(),
        concat_ws("/", "run_date", "file_name"),
        lit(0),
        col("job_no"),
    )


def card_arrival_key() -> Column:
    """Build the key for search result cards: the current time, then run, search, page and position on the page."""
    position = shiftleft(col("page_no").cast("bigint"), 32) + col("card_no")
    return _build_arrival_key(
        current_timestamp_iso(), col("run_date"), col("scrape_id"), position
    )


def message_arrival_key() -> Column:
    """Build the key for topic messages: the append time, then partition and offset."""
    return _build_arrival_key(
        col("appended_at"), lit(""), col("topic_partition"), col("message_offset")
    )


def extract_partition_and_offset(arrival_key: Column) -> list[Column]:
    """Extract the topic partition and offset from a ``message_arrival_key``."""
    return [
        arrival_key["part"].cast("int").alias("topic_partition"),
        arrival_key["seq"].alias("message_offset"),
    ]


def _build_arrival_key(
    arrived_at: Column, source: Column, partition: Column, seq: Column
) -> Column:
    return (
        struct(arrived_at, source, partition, seq)
        .cast(ARRIVAL_KEY_TYPE)
        .alias("arrival")
    )
