"""Detect corrupt files in a Parquet table so that jobs can skip them.

Jobs read without ``ignoreCorruptFiles`` because it would silently drop rows. Files are checked on the executors, and
only after a read has failed.
"""

import logging
from collections.abc import Callable, Collection

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    nullifzero,
    substring_index,
    xxhash64,
)

from jobmart.schemas import Columns, to_ddl
from jobmart.sources.tables import create_string_df

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)
_PARQUET_MAGIC = b"PAR1"
# A Parquet file with no rows contains little more than its schema.
_MAX_EMPTY_FILE_BYTES = 1 << 16

logger = logging.getLogger(__name__)


def is_read_failure(exc: Exception) -> bool:
    """Return whether a Spark job failed because of an unreadable file."""
    return "FAILED_READ_FILE" in str(exc)


def find_corrupt_files(
    spark: SparkSession,
    path: str,
    columns: Columns,
    report_path: str,
    partition_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> list[str]:
    """Report and return the files that have no footer or fewer readable rows than the footer declares.

    ``partition_filter`` restricts a table scan to the partitions to check.
    """

    def read_ignoring_corrupt(file_format: str, schema: str | None = None) -> DataFrame:
        df = spark.read.load(
            path, file_format, schema, ignoreCorruptFiles=True
        ).withColumn("file", _relative_file_path())
        return partition_filter(df) if partition_filter else df

    rows_df = read_ignoring_corrupt("parquet", to_ddl(columns))
    files_df = read_ignoring_corrupt("binaryFile")
    footer_counts_df = rows_df.groupBy("file").count()
    # Count an expression that depends on every column to force Spark to decode them all.
    readable_counts_df = rows_df.groupBy("file").agg(
        count(nullifzero(xxhash64(*columns).bitwiseOR(1))).alias("count")
    )
    has_magic_bytes = col("content").startswith(lit(_PARQUET_MAGIC)) & col(
        "content"
    ).endswith(lit(_PARQUET_MAGIC))
    empty_files_df = files_df.filter(
        (col("length") <= _MAX_EMPTY_FILE_BYTES) & has_magic_bytes
    ).join(footer_counts_df, "file", "left_anti")
    valid_files_df = (
        footer_counts_df.join(readable_counts_df, ["file", "count"])
        .select("file")
        .union(empty_files_df.select("file"))
    )

    corrupt_files = (
        files_df.select("file").subtract(valid_files_df).toArrow()["file"].to_pylist()
    )
    if corrupt_files:
        report_corrupt_files(
            create_string_df(spark, "path", corrupt_files), "unreadable", report_path
        )
    return corrupt_files


def exclude_files(df: DataFrame, corrupt_files: Collection[str]) -> DataFrame:
    """Filter a file scan so that it does not open the files returned by ``find_corrupt_files``."""
    return (
        df.filter(~_relative_file_path().isin(*corrupt_files)) if corrupt_files else df
    )


def report_corrupt_files(
    paths_df: DataFrame, reason: str | Column, report_path: str
) -> None:
    """Warn that the outputs in the ``path`` column are treated as empty, and append them to the report table."""
    logger.warning(
        "Treating missing or unreadable outputs as empty; they are listed in %s",
        report_path,
    )
    report_cols = [
        lit(reason).alias("problem"),
        current_timestamp().alias("noticed_at"),
    ]
    paths_df.select("path", *report_cols).write.mode("append").parquet(report_path)


def _relative_file_path() -> Column:
    """Return a file's parent directory and name, which stay the same when the table is moved."""
    return substring_index("_metadata.file_path", "/", -2)
