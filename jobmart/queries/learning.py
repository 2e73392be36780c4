"""Machine learning queries on the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.plans import learning
from jobmart.sources.scratch import new_scratch_path
from jobmart.sources.warehouse import Warehouse


def predict_experience_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-sample seniority prediction for each posting, alongside its stated level."""
    return learning.predict_levels(
        Warehouse(spark, data_dir), new_scratch_path(spark, "levels")
    )


def predict_missing_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-sample search keyword prediction for each posting, alongside its original keyword."""
    return learning.predict_keywords(
        Warehouse(spark, data_dir), new_scratch_path(spark, "keywords")
    )


def role_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings that list at least one skill into 24 role segments."""
    return learning.segment_roles(
        Warehouse(spark, data_dir), new_scratch_path(spark, "segments")
    )
