"""Input helpers and run parameters shared by the built-in queries."""

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobmart.functions.arrival import legacy_arrival_key
from jobmart.operators.star_rows import LoadRules
from jobmart.schemas import STAR_TABLES
from jobmart.sizing import spread
from jobmart.sources.keyword_store import KeywordStore, staging_store
from jobmart.sources.scratch import new_scratch_path
from jobmart.sources.tables import read_table, table_path
from jobmart.sources.topic import FolderTopic
from jobmart.sources.warehouse import Warehouse

# Use a fixed as-of date so that query results are reproducible.
AS_OF_DATE = date(2026, 2, 15)
RUN_ID = "manual_20260215_060000"
RULES = LoadRules(load_date=AS_OF_DATE)


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw postings, partitioned across all cores for text processing."""
    return spread(read_table(spark, data_dir, "raw_postings"), "arrival_id")


def staged_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged postings and add the ``arrival`` ordering key."""
    return read_table(spark, data_dir, "staged_postings").withColumn(
        "arrival", legacy_arrival_key()
    )


def stored_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the ``topic_messages`` table as a topic."""
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


def create_scratch_staging(spark: SparkSession, data_dir: str) -> KeywordStore:
    """Create a staging store in a new scratch directory, seeded with the existing staged postings."""
    return staging_store(
        spark,
        new_scratch_path(spark, "staging"),
        initial=staged_postings(spark, data_dir),
    )


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = STAR_TABLES,
    in_catalog: bool = False,
) -> Warehouse:
    """Create a scratch warehouse seeded with the stored ``tables``, with its own database if ``in_catalog`` is set."""
    database = f"job_market_{uuid.uuid4().hex}" if in_catalog else None
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), database)
    warehouse.create_tables(copy_from=Warehouse(spark, data_dir), tables=tables)
    return warehouse
