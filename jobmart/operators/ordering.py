"""Row numbering and ranking without moving an entire group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from jobmart.operators.joins import join_lookup
from jobmart.sizing import parallelism, choose_num_partitions
from jobmart.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33
POSITIONS_PER_PARTITION = 1 << _ROW_BITS


def sort_with_position(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort globally and add ``place``, a monotonically increasing position with gaps only between partitions.

    Range boundaries are resampled on every action, so write the result before using ``place`` more than once.
    """
    sorted_df = df.repartitionByRange(
        choose_num_partitions(df), *order_by
    ).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("place", monotonically_increasing_id())


def sum_preceding(
    value_col: str, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``value_col`` over a group's preceding rows. Each group runs in one task, so its size must be bounded."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)


def with_group_row_number(
    sorted_df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group.

    ``sorted_df`` must be the written output of ``sort_with_position`` with ``group_col`` as the leading sort key.
    The window processes only one count per group and partition; the resulting offsets are joined back to the rows.
    """
    df = sorted_df.withColumn("_slice", shiftright("place", _ROW_BITS))
    partition_stats = df.groupBy(group_col, "_slice").agg(
        count("*").alias("rows"), F.min("place").alias("first_place")
    )
    first_row_number = sum_preceding("rows", [group_col], ["_slice"]) + 1
    offsets = partition_stats.select(
        group_col, "_slice", (first_row_number - col("first_place")).alias("_shift")
    )
    # Materialize the offsets so Spark knows their size up front. Otherwise it shuffles the rows, switches to a broadcast
    # join and reads the shuffle back in ranges of scan tasks, the first of which contains all the largest files.
    with_offsets = join_lookup(
        df, materialize(offsets), [group_col, "_slice"], spread_by="place"
    )
    return with_offsets.withColumn(output_col, col("place") + col("_shift")).drop(
        "_slice", "_shift"
    )


def with_surrogate_keys(
    df: DataFrame, key_cols: Sequence[str], id_col: str, max_existing_id: int
) -> DataFrame:
    """Assign each row a unique surrogate key greater than ``max_existing_id``, without a shuffle.

    IDs are interleaved across partitions, so gaps stay small enough for any number of loads. Each partition is sorted
    by ``key_cols`` first, so a retried task assigns the same IDs.
    """
    num_partitions = parallelism(df.sparkSession)
    row_index = monotonically_increasing_id() % POSITIONS_PER_PARTITION
    new_id = max_existing_id + 1 + row_index * num_partitions + spark_partition_id()
    return (
        df.coalesce(num_partitions)
        .sortWithinPartitions(*key_cols)
        .withColumn(id_col, new_id)
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group with ``rank_no``. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col("rank_no") <= limit)
