"""Queries on the scraper's raw files."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import file_quality
from jobmart.plans import publishing, validation
from jobmart.sources.raw_files import explode_postings, read_raw_files
from jobmart.sources.scratch import new_scratch_path
from jobmart.sources.tables import table_path
from jobmart.sources.topic import FolderTopic


def _raw_files_path(data_dir: str) -> str:
    return table_path(data_dir, "raw_files")


def read_raw_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings from all readable files, each with its source file and position."""
    return validation.unpack_raw_files(
        spark, _raw_files_path(data_dir), new_scratch_path(spark, "unpack")
    )


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed file as missing, unreadable, empty or ok, and compare its actual and declared job counts."""
    return file_quality.build_file_inventory(
        read_raw_files(spark, _raw_files_path(data_dir))
    )


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's posting count, duplicate IDs, postings without skills and missing required fields."""
    report_df = validation.validate_raw_files(
        spark, _raw_files_path(data_dir), new_scratch_path(spark, "validate")
    )
    return report_df.drop("top_location", "top_company")


def missing_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each file's missing required fields, most frequent first, with a percentage and a text bar."""
    files_df = read_raw_files(spark, _raw_files_path(data_dir))
    return file_quality.rank_missing_fields(
        explode_postings(files_df, file_quality.REQUIRED_FIELDS)
    )


def top_values_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent locations and companies in each file."""
    fields = file_quality.RANKED_FIELDS
    return file_quality.get_top_values(
        explode_postings(
            read_raw_files(spark, _raw_files_path(data_dir)), fields, absent=fields
        )
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quality check failure that blocks a file's pipeline run."""
    return validation.run_file_quality_gate(
        spark, _raw_files_path(data_dir), new_scratch_path(spark, "gate")
    ).failures


def publish_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all raw files to a directory-backed topic and return the keyed messages."""
    scratch_dir = new_scratch_path(spark, "publish")
    return publishing.publish_raw_files(
        spark,
        _raw_files_path(data_dir),
        FolderTopic(spark, f"{scratch_dir}/topic"),
        scratch_dir,
    )
