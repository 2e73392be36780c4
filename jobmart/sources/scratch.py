"""Intermediate results and work folders, kept in the shared folder ``spark.checkpoint.dir``."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from jobmart.session import is_local
from jobmart.sources import folders
from jobmart.sources.tables import save

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialized_in_scope: ContextVar[list[DataFrame]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to ``JOBMART_SCRATCH_DIR`` and then to a subdirectory
    of the Spark warehouse.
    """
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return (
        os.environ.get("JOBMART_SCRATCH_DIR")
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path for one job's output."""
    return f"{get_checkpoint_dir(spark)}/jobmart-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them.

    This truncates the lineage, survives executor loss, enables column pruning and gives the planner accurate size
    statistics. The files are kept until ``discard`` is called, the enclosing ``scratch_scope`` exits or the application ends.
    """
    spark = rows.sparkSession
    temp_dir = folders.create_temp_dir(spark, get_checkpoint_dir(spark))
    materialized_df = save(rows, f"{temp_dir}/rows")
    _materialized_paths[materialized_df] = temp_dir
    _materialized_in_scope.get([]).append(materialized_df)
    return materialized_df


def materialize_and_measure(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """Materialize ``rows`` and compute the aggregate ``metric`` during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, metric.alias("measure"))),
        observation.get["measure"],
    )


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count, which loops use as a termination check."""
    return materialize_and_measure(rows, count("*"))


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if temp_dir := _materialized_paths.pop(df, None):
            folders.remove_temp_dir(df.sparkSession, temp_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Discard all DataFrames materialized inside the ``with`` block on exit."""
    materialized_dfs: list[DataFrame] = []
    token = _materialized_in_scope.set(materialized_dfs)
    try:
        yield
    finally:
        _materialized_in_scope.reset(token)
        discard(*materialized_dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
