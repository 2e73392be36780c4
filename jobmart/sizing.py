"""Helpers for choosing partition counts based on cluster and data size."""

import math

from pyspark.sql import DataFrame, SparkSession

_MIN_TASKS = 8
_BYTES_PER_TASK = 8 << 20


def parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``.

    The estimate is based on file sizes and is very large when Spark has no statistics.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def choose_num_partitions(df: DataFrame) -> int:
    """Choose the partition count for a shuffle that adaptive query execution must not change.

    Large inputs use full parallelism; smaller inputs use fewer partitions to avoid small files.
    """
    return min(
        max(math.ceil(estimated_bytes(df) / _BYTES_PER_TASK), _MIN_TASKS),
        parallelism(df.sparkSession),
    )


def spread(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition ``df`` across all cores if it has fewer partitions than cores. ``key_cols`` should not be skewed."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *key_cols)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )
