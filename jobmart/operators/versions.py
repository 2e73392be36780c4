"""Rebuild each job's version history from its observations.

A window partitioned by job would send all observations of a hot job id to one task. To avoid that skew, observations
are range-partitioned into even slices by job and arrival, versions are computed within each slice, and only the few
jobs that span a slice boundary are merged afterwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from jobmart.operators.sightings import filter_with_job_id
from jobmart.sizing import choose_num_partitions
from jobmart.sources.scratch import materialize

VERSIONED_FIELDS = ("title", "company", "location", "job_type", "experience")

_SLICES_PER_TASK = 4
_VERSION_COLUMNS = (
    "job_id",
    "version_no",
    "content",
    "from_arrival_id",
    "until_arrival_id",
    "sightings",
)


def build_change_history(raw: DataFrame) -> DataFrame:
    """Return one row per job version: a maximal sequence of consecutive observations with equal versioned fields."""
    slice_versions = materialize(_versions_within_slices(raw))
    # Only the first and last job of a slice can span a boundary, so at most two rows per slice are broadcast.
    slice_bounds = slice_versions.groupBy("slice").agg(
        array(F.min("job_id"), F.max("job_id")).alias("jobs")
    )
    boundary_jobs = broadcast(slice_bounds.select(explode("jobs").alias("job_id")))
    interior_versions = slice_versions.join(
        boundary_jobs, "job_id", "left_anti"
    ).select(*_VERSION_COLUMNS)
    merged_versions = _merge_slice_versions(
        slice_versions.join(boundary_jobs, "job_id", "left_semi")
    ).select(*_VERSION_COLUMNS)
    return interior_versions.union(merged_versions).select(
        *["content.*" if name == "content" else name for name in _VERSION_COLUMNS]
    )


def _versions_within_slices(raw: DataFrame) -> DataFrame:
    slice_window = Window.partitionBy("job_id", "slice")
    arrival_window = slice_window.orderBy("arrival_id")
    has_changed = ~col("content").eqNullSafe(lag("content").over(arrival_window))
    return (
        filter_with_job_id(raw)
        .select("job_id", "arrival_id", struct(*VERSIONED_FIELDS).alias("content"))
        .repartitionByRange(
            choose_num_partitions(raw) * _SLICES_PER_TASK, "job_id", "arrival_id"
        )
        .withColumn("slice", spark_partition_id())
        .withColumn("differs", has_changed)
        .withColumn("version_no", count_if("differs").over(arrival_window))
        .groupBy("job_id", "slice", "version_no", "content")
        .agg(
            F.min("arrival_id").alias("from_arrival_id"), count("*").alias("sightings")
        )
        .withColumn(
            "until_arrival_id",
            lead("from_arrival_id").over(slice_window.orderBy("version_no")),
        )
    )


def _merge_slice_versions(slice_versions: DataFrame) -> DataFrame:
    job_window = Window.partitionBy("job_id").orderBy("slice")
    continues_previous = (
        col("opening").eqNullSafe(lag("closing").over(job_window)).cast("int")
    )
    slice_offsets = (
        slice_versions.groupBy("job_id", "slice")
        .agg(
            count("*").alias("pieces"),
            F.min("from_arrival_id").alias("start"),
            min_by("content", "version_no").alias("opening"),
            max_by("content", "version_no").alias("closing"),
        )
        .withColumn("begun", col("pieces") - continues_previous)
        .select(
            "job_id",
            "slice",
            (F.sum("begun").over(job_window) - col("pieces")).alias("shift"),
            lead("start").over(job_window).alias("next_start"),
        )
    )
    return (
        slice_versions.join(broadcast(slice_offsets), ["job_id", "slice"])
        .groupBy(
            "job_id", (col("version_no") + col("shift")).alias("version_no"), "content"
        )
        .agg(
            F.min("from_arrival_id").alias("from_arrival_id"),
            max_by(coalesce("until_arrival_id", "next_start"), "slice").alias(
                "until_arrival_id"
            ),
            F.sum("sightings").alias("sightings"),
        )
    )
