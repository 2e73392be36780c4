"""Readers for the scraper's output: one JSON file ``{"metadata": {...}, "jobs": [...]}`` per search.

Files are read into rows of ``(file_name, run_date, body)``. ``path`` may be a JSON file, a directory of JSON files, or a
Parquet archive that already has these columns, where a null body marks a file that no longer exists.
Backlog files are stored in ``run_date=YYYY-MM-DD`` partition directories. These are included in ``file_name``, as are
the partition directories of an exported store.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    posexplode_outer,
    regexp_extract,
    replace,
    size,
    url_decode,
    when,
)

from jobmart.functions.json_values import (
    parse_json_integer,
    json_string,
    extract_posting_fields,
    build_posting_fields_ddl,
)
from jobmart.functions.text import extract_first_match, string_array_literal
from jobmart.functions.times import today, utc_date
from jobmart.schemas import RAW_POSTING, TABLES, to_ddl
from jobmart.sizing import spread
from jobmart.sources import folders
from jobmart.sources.json_documents import with_json_object
from jobmart.sources.tables import (
    empty_table,
    list_input_files,
    read_parquet,
    create_string_df,
)

_WHOLE_FILE_READ_OPTIONS = {
    "wholetext": "true",
    "pathGlobFilter": "*.json",
    "ignoreMissingFiles": "true",
}
_FILE_NAME_PATTERN = "/(((run_date|output|edition)=[^/]+/)*[^/]+)$"
_FILE_BODY_COLUMNS = {"file_name": "string", "body": "string"}
_METADATA_SCHEMA = (
    "metadata: struct<keyword: variant, total_jobs: variant, source: variant>"
)

logger = logging.getLogger(__name__)


def read_raw_files(
    spark: SparkSession, path: str | Sequence[str], run_date: date | None = None
) -> DataFrame:
    """Read raw files from a path or a list of JSON file paths. A listed file that is missing gets a null body.

    JSON files outside a run date partition are assigned ``run_date``, which defaults to today.
    """
    if isinstance(path, str) and is_archive(path):
        return spread(read_parquet(spark, path, TABLES["raw_files"]), "file_name")
    files_df = (
        _read_json_files(spark, path)
        if isinstance(path, str)
        else _read_listed_json_files(spark, path)
    )
    return files_df.select(
        "file_name", extract_run_date(lit(run_date or today())), "body"
    )


def _read_json_files(spark: SparkSession, path: str) -> DataFrame:
    if not folders.glob_exists(spark, path):
        logger.warning("There are no raw files at %s.", path)
        return empty_table(spark, _FILE_BODY_COLUMNS)
    files_df = (
        spark.read.format("text")
        .options(**_WHOLE_FILE_READ_OPTIONS)
        .load(path)
        .select(_extract_file_name(), "value")
    )
    return files_df.toDF(*_FILE_BODY_COLUMNS).union(find_empty_files(spark, [path]))


def _read_listed_json_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read only the given files, listing each directory once to avoid a file system lookup per file."""
    names_by_dir = defaultdict(list)
    files_df = empty_table(spark, _FILE_BODY_COLUMNS)
    for path in dict.fromkeys(paths):
        names_by_dir[path.rpartition("/")[0] or "."].append(
            re.search(_FILE_NAME_PATTERN, f"/{path}")[1]
        )
    for directory, names in names_by_dir.items():
        existing_df = _read_json_files(spark, directory).filter(
            array_contains(string_array_literal(names), col("file_name"))
        )
        files_df = files_df.union(
            create_string_df(spark, "file_name", names).join(
                existing_df, "file_name", "left"
            )
        )
    return files_df


def find_empty_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return ``(file_name, body)`` for zero-byte JSON files, such as those left by a crashed scraper.

    Spark lists these files but skips them in both batch and streaming reads.
    """
    scan_df = (
        spark.read.format("binaryFile").options(**_WHOLE_FILE_READ_OPTIONS).load(paths)
    )
    listed_df = list_input_files(scan_df).select(_extract_file_name("path"))
    return listed_df.join(
        scan_df.select(_extract_file_name()), "file_name", "left_anti"
    ).withColumn("body", lit(""))


def stream_raw_files(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw files as they arrive. JSON files outside a run date partition use their UTC modification date."""
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if is_archive(path):
        return reader.schema(to_ddl(TABLES["raw_files"])).parquet(
            folders.to_literal_glob(path)
        )
    scan_df = (
        reader.format("text")
        .options(**_WHOLE_FILE_READ_OPTIONS, recursiveFileLookup="true")
        .load(path)
    )
    files_df = scan_df.select(
        _extract_file_name(),
        "_metadata.file_modification_time",
        col("value").alias("body"),
    )
    return files_df.select(
        "file_name", extract_run_date(utc_date(col("file_modification_time"))), "body"
    )


def is_archive(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet archive of raw files."""
    return path.rstrip("/").endswith(".parquet")


def extract_run_date(default: Column) -> Column:
    """Extract ``run_date`` from the partition prefix of ``file_name``, falling back to ``default``."""
    partition_value = extract_first_match(col("file_name"), "(?<=^run_date=)[^/]+(?=/)")
    return coalesce(partition_value.try_cast("date"), default).alias("run_date")


def _extract_file_name(uri_column: str = "_metadata.file_path") -> Column:
    path = url_decode(replace(col(uri_column), lit("+"), lit("%2B")))
    return regexp_extract(path, _FILE_NAME_PATTERN, 1).alias("file_name")


def parse_raw_files(files_df: DataFrame, element_type: str) -> DataFrame:
    """Parse each file into one row with its ``status`` (gone, unreadable, empty or ok), metadata and ``jobs``.

    Each job is parsed as ``element_type``. ``unreadable_body`` preserves the text of files that could not be parsed.
    """
    fields_ddl = f"{_METADATA_SCHEMA}, jobs: array<{element_type}>"
    parsed_df = with_json_object(
        files_df,
        "body",
        "envelope",
        fields_ddl,
        in_pieces="metadata: variant, jobs: array<variant>",
    )
    is_unreadable = col("envelope").isNull()
    status = (
        when(col("body").isNull(), "gone")
        .when(is_unreadable, "unreadable")
        .when(size("envelope.jobs") > 0, "ok")
        .otherwise("empty")
    )
    return parsed_df.select(
        "file_name",
        "run_date",
        status.alias("status"),
        when(is_unreadable, col("body")).alias("unreadable_body"),
        json_string(col("envelope.metadata.keyword")).alias("file_keyword"),
        parse_json_integer(col("envelope.metadata.total_jobs")).alias("declared_jobs"),
        json_string(col("envelope.metadata.source")).alias("source"),
        "envelope.jobs",
    )


def explode_postings(
    files_df: DataFrame,
    fields: Collection[str] = RAW_POSTING,
    absent: Mapping[str, str] | None = None,
) -> DataFrame:
    """Explode files into one row per posting, with ``job_no`` as its 1-based position in the file.

    A file without postings yields one row with a null ``job_no``. Missing text fields default to '' unless ``absent``
    provides another value.
    """
    file_columns = [
        "file_name",
        "run_date",
        "status",
        "unreadable_body",
        "file_keyword",
    ]
    parsed_df = parse_raw_files(files_df, f"struct<{build_posting_fields_ddl(fields)}>")
    jobs_df = parsed_df.select(
        *file_columns, posexplode_outer("jobs").alias("index", "job")
    )
    return jobs_df.select(
        *file_columns,
        (col("index") + 1).alias("job_no"),
        *extract_posting_fields(col("job"), fields, absent),
    )
