"""Queries that run the pipeline end to end and return the run summaries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jobmart.plans import runs
from jobmart.plans.loading import manual_run_id
from jobmart.plans.validation import GateFailure
from jobmart.queries.inputs import (
    RULES,
    create_scratch_staging,
    create_scratch_warehouse,
)
from jobmart.sources.raw_files import read_raw_files
from jobmart.sources.scratch import new_scratch_path
from jobmart.sources.tables import read_table, table_path
from jobmart.sources.topic import FolderTopic

_STAGE_COUNTS = ("raw_jobs", "published", "cleaned", "staging_files")

logger = logging.getLogger(__name__)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline over all result pages and return its summary.

    The run uses a file-backed topic and starts from the existing staging and warehouse data.
    """
    scratch_dir = new_scratch_path(spark, "daily")
    staging = create_scratch_staging(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, in_catalog=True)
    mart = runs.Mart(f"{scratch_dir}/raw", staging, warehouse, f"{scratch_dir}/runs")
    pages_df = read_table(spark, data_dir, "result_pages")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    try:
        runs.run_daily_pipeline(
            pages_df, mart, manual_run_id(), topic=topic, rules=RULES
        )
    except GateFailure as exc:
        logger.warning("The run stopped at the quality gate: %s", exc)
    return mart.summaries().select(
        "run_date", *_STAGE_COUNTS, "transport", "warehouse_loaded"
    )


def catch_up_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty staging store and warehouse from all raw files and return one summary per run."""
    mart = runs.Mart.under(spark, new_scratch_path(spark, "backlog"))
    summaries_df = runs.backfill_runs(
        read_raw_files(spark, table_path(data_dir, "raw_files")), mart, RULES
    )
    return summaries_df.select("run_date", "passed", *_STAGE_COUNTS, "warehouse_loaded")
