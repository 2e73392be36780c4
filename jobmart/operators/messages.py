"""Serialize postings to topic messages and deserialize them."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    map_concat,
    map_filter,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from jobmart.functions.arrival import message_arrival_key
from jobmart.functions.json_values import (
    json_string,
    parse_json_text_field,
    extract_posting_fields,
    build_posting_fields_ddl,
)
from jobmart.functions.text import is_non_empty, default_if_empty
from jobmart.operators.cleaning import clean_postings
from jobmart.schemas import RAW_POSTING
from jobmart.sources.json_documents import (
    is_escaped_number,
    unescape_numbers,
    escape_numbers,
    with_json_object,
)
from jobmart.sources.raw_files import parse_raw_files
from jobmart.sources.topic import MESSAGE_ID

OUTGOING_COLUMNS = ("source_file", "job_no", "message_key", "payload")


def _lineage_columns(source_file: Column) -> dict[str, Column]:
    return {"_source_file": source_file, "_pipeline_stage": lit("raw")}


def build_file_messages(files: DataFrame) -> DataFrame:
    """Build one message per element of each file's jobs array, keeping all original fields and adding lineage.

    ``payload`` is null for elements that are not JSON objects, and for the single row emitted for a file without jobs.
    """
    jobs = parse_raw_files(
        files.withColumn("body", escape_numbers(col("body"))), "map<string, variant>"
    ).select(
        col("file_name").alias("source_file"),
        "status",
        posexplode_outer("jobs").alias("index", "job"),
    )
    lineage = _lineage_columns(col("source_file"))
    posting_fields = map_filter("job", lambda name, _: ~name.isin(*lineage))
    lineage_fields = [
        create_map(lit(name), value.cast("variant")) for name, value in lineage.items()
    ]
    job_id = default_if_empty(json_string(col("job")["job_id"]), None)
    return jobs.select(
        "source_file",
        "status",
        (col("index") + 1).alias("job_no"),
        when(~is_escaped_number(job_id), job_id).alias("message_key"),
        unescape_numbers(to_json(map_concat(posting_fields, *lineage_fields))).alias(
            "payload"
        ),
    )


def build_record_messages(records: DataFrame) -> DataFrame:
    """Build one message per raw store record, using the keyword slug as the source file."""
    lineage = [
        value.alias(name)
        for name, value in _lineage_columns(col("keyword_slug")).items()
    ]
    return records.select(
        col("keyword_slug").alias("source_file"),
        col("place").alias("job_no"),
        default_if_empty(col("job_id"), None).alias("message_key"),
        to_json(struct(*RAW_POSTING, *lineage), {"ignoreNullFields": "false"}).alias(
            "payload"
        ),
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by message ID. On a stream, every ID is kept in state because redelivery can happen at any time."""
    return messages.dropDuplicates(MESSAGE_ID)


def decode(messages: DataFrame, fields: Collection[str] = RAW_POSTING) -> DataFrame:
    """Parse each payload, adding ``status`` (ok, empty or malformed) and, when ok, ``fields`` and ``source_file``.

    ``payload`` is retained only for messages that could not be decoded.
    """
    fields_ddl = build_posting_fields_ddl(fields)
    variant_ddl = ", ".join(f"{name}: variant" for name in (*fields, "_source_file"))
    parsed = with_json_object(
        messages,
        "payload",
        "posting",
        f"{fields_ddl}, _source_file: variant",
        variant_ddl,
    )
    posting = col("posting")
    is_ok = posting.isNotNull()
    content = struct(
        *extract_posting_fields(posting, fields),
        parse_json_text_field(posting["_source_file"]).alias("source_file"),
    )
    decoded_cols = {
        "status": when(is_ok, "ok")
        .when(is_non_empty(col("payload")), "malformed")
        .otherwise("empty"),
        "payload": when(~is_ok, col("payload")),
        "posting": when(is_ok, content),
    }
    return parsed.withColumns(decoded_cols).select(
        *messages.columns, "status", "posting.*"
    )


def is_decoded() -> Column:
    """Return whether a message was successfully decoded into a posting."""
    return col("status") == "ok"


def clean_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``arrival`` and the staging columns, which are valid only where ``is_decoded``."""
    return clean_postings(
        decode(messages), *messages.columns, "status", message_arrival_key()
    )
