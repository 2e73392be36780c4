"""Raw and staging stores: one record per keyword and job, stored as Parquet partitioned by keyword.

::

    <folder>/postings/output=<keyword slug>/    records inserted or updated by each store ``version``
    <folder>/ledger/                            commit log of active versions
    <folder>/counters/batch_id=<batch id>/      per-keyword metrics for each batch
    <folder>/damage/                            corrupt files that are treated as empty

A batch writes only its own jobs, with the superseded version of each record in ``replaces``, and is then recorded in the
commit log. Data files are immutable, so a crash at any point leaves the batch either fully applied or not applied at all.
A store supports only one writer at a time.
"""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    desc,
    length,
    lit,
    map_from_arrays,
    md5,
    when,
)

from jobmart.functions.text import string_array_literal
from jobmart.operators.key_filter import KeyBloomFilter, bloom_anti_join
from jobmart.operators.merge import (
    RECORD_COLUMNS,
    RECORD_KEY,
    to_records,
    compute_merge_metrics,
    count_received,
    merge_records,
)
from jobmart.operators.ordering import (
    POSITIONS_PER_PARTITION,
    sort_with_position,
    with_group_row_number,
    top_per_group,
)
from jobmart.schemas import RAW_POSTING, STAGED_POSTING, Columns
from jobmart.session import run_concurrently, set_defaults
from jobmart.sizing import parallelism
from jobmart.sources import folders
from jobmart.sources.damage import (
    SPARK_EXCEPTIONS,
    find_corrupt_files,
    is_read_failure,
    exclude_files,
)
from jobmart.sources.ledger import CommitLog
from jobmart.sources.scratch import materialize
from jobmart.sources.tables import (
    empty_table,
    partition_path,
    read_parquet,
    overwrite_table,
)

COUNTER_COLUMNS: Columns = {
    "keyword_slug": "string",
    "keyword": "string",
    "received": "bigint",
    "total_jobs": "bigint",
    "appended_count": "bigint",
    "updated_count": "bigint",
    "stage": "string",
    "last_updated": "timestamp",
    "metadata": "map<string, string>",
    "batch_id": "string",
}

# File systems limit a name to 255 bytes, so longer slugs are stored under their hash.
_MAX_OUTPUT_NAME_LENGTH = 200


@dataclass(frozen=True)
class UpsertResult:
    """The result of upserting a batch. ``counters`` has one row per affected keyword."""

    store: "KeywordStore"
    counters: DataFrame

    @property
    def records(self) -> DataFrame:
        """All current records for the affected keywords."""
        return self.store.read(self.counters)


@dataclass(frozen=True)
class KeywordStore:
    """A versioned store of postings. Open one with ``raw_store`` or ``staging_store``.

    ``initial`` holds seed postings for a new store, each with an ``arrival``. They are written with the first batch to
    avoid an extra pass, and are ignored once the store exists.
    """

    spark: SparkSession
    folder: str
    fields: Columns
    stage: str
    requires_job_id: bool
    initial: DataFrame | None = None

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return "versions" in self._ledger.latest()

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the current records, optionally limited to the keywords in ``touched_by`` (rows from ``counters``)."""
        versions = self._ledger.latest().get("versions")
        if not versions:
            initial_df = self._initial_records()
            merged_df = merge_records(
                initial_df, initial_df.limit(0), "initial", self.fields
            )
            return _filter_affected_outputs(
                materialize(_sort_for_write(merged_df, 0)), touched_by
            ).drop("output")
        df = _filter_affected_outputs(self._committed(), touched_by)
        if len(versions) > 1:
            # Unlike ``dropna``, this filter is pushed down to Parquet, which skips files that contain only inserts.
            superseded_df = df.filter(col("replaces").isNotNull()).select(
                "place", col("replaces").alias("version")
            )
            df = bloom_anti_join(df, materialize(superseded_df))
        return df.select(*self.fields, *RECORD_COLUMNS)

    def counters(self) -> DataFrame:
        """Return the counters for all batches."""
        path = f"{self.folder}/counters"
        if not folders.exists(self.spark, path):
            return empty_table(self.spark, COUNTER_COLUMNS)
        return read_parquet(self.spark, path, COUNTER_COLUMNS)

    def upsert(
        self,
        batch_df: DataFrame,
        batch_id: str | None = None,
        refreshed: Collection[str] | None = None,
        metadata: Mapping[str, str] | None = None,
    ) -> UpsertResult:
        """Upsert postings with an ``arrival`` column into the store. Only jobs in the batch are shuffled and written.

        The ``refreshed`` fields (by default, all batch columns) come from each job's latest arrival. Replaying the last
        batch with the same ``batch_id`` is idempotent for records and counters. Unreadable files for the affected keywords
        are treated as empty from then on. The batch is evaluated more than once, so materialize it if it is expensive.
        """
        update_fields = batch_df.columns if refreshed is None else refreshed
        run_upsert = partial(
            self._upsert,
            batch_df,
            batch_id or uuid.uuid4().hex,
            update_fields,
            metadata or {},
        )
        try:
            return run_upsert()
        except SPARK_EXCEPTIONS as exc:
            if not (
                is_read_failure(exc)
                and self.exists()
                and self._give_up_unreadable(count_received(batch_df))
            ):
                raise
        return run_upsert()

    def compact(self) -> DataFrame:
        """Compact all records into one version and return the ``path`` of each file that is now safe to delete."""
        self._commit(
            self.read().withColumn("version", lit(None).cast("int")), replace_all=True
        )
        is_current = col("version").isin(self._ledger.latest()["versions"])
        return (
            self._scan()
            .filter(~is_current)
            .select(col("_metadata.file_path").alias("path"))
            .distinct()
        )

    def _upsert(
        self,
        batch_df: DataFrame,
        batch_id: str,
        refreshed: Collection[str],
        metadata: Mapping[str, str],
    ) -> UpsertResult:
        incoming_df = self._as_records(batch_df)

        def count_batch() -> DataFrame:
            return materialize(count_received(batch_df))

        def merge_with(existing_df: DataFrame) -> DataFrame:
            return merge_records(existing_df, incoming_df, batch_id, refreshed)

        if self.exists():
            keys_df = incoming_df.select(*RECORD_KEY)
            received_df, bloom_filter = run_concurrently(
                self.spark, count_batch, partial(KeyBloomFilter, keys_df)
            )
            candidates_df = bloom_filter.hits(
                _filter_affected_outputs(self._committed(), received_df), *RECORD_KEY
            )
            matched_df = candidates_df.join(
                keys_df.distinct(), list(RECORD_KEY), "left_semi"
            )
            self._commit(
                materialize(
                    merge_with(
                        top_per_group(matched_df, RECORD_KEY, [desc("version")], 1)
                    )
                )
            )
        else:
            first_version_df = merge_with(self._initial_records())
            received_df, _ = run_concurrently(
                self.spark, count_batch, partial(self._commit, first_version_df)
            )

        state = self._ledger.latest()
        committed_df = _filter_affected_outputs(self._committed(), received_df)
        if state.get("unreadable"):
            # A job's original insert may be in an unreadable file, so count current records instead of inserts.
            committed_df = self.read(received_df).withColumn("replaces", lit(None))
        metrics_df = compute_merge_metrics(committed_df, state["versions"][-1])
        audit_columns = {
            "stage": lit(self.stage),
            "last_updated": current_timestamp(),
            "metadata": map_from_arrays(
                string_array_literal(metadata), string_array_literal(metadata.values())
            ),
        }
        counters_df = (
            received_df.join(metrics_df, "keyword_slug", "left")
            .fillna(0)
            .withColumns(audit_columns)
        )
        return UpsertResult(
            self,
            overwrite_table(
                counters_df,
                partition_path(f"{self.folder}/counters", "batch_id", batch_id),
            ),
        )

    def _commit(self, records_df: DataFrame, replace_all: bool = False) -> None:
        """Commit records as a new version. The number is reserved first so that data from a failed write is never read."""
        state = self._ledger.latest()
        version = state.get("begun", 0) + 1
        start_position = state.get("next_place", 0)
        self._ledger.update(begun=version)
        df = _sort_for_write(records_df, start_position).withColumns(
            {"replaces": col("version"), "version": lit(version)}
        )
        df.write.mode("append").partitionBy("output").parquet(self._path)
        retained_versions = [] if replace_all else state.get("versions", [])
        next_position = (
            start_position + parallelism(self.spark) * POSITIONS_PER_PARTITION
        )
        self._ledger.update(
            versions=[*retained_versions, version], next_place=next_position
        )

    def _give_up_unreadable(self, received_df: DataFrame) -> bool:
        excluded_files = self._ledger.latest().get("unreadable", [])
        received_df = materialize(received_df)

        def filter_candidates(scan_df: DataFrame) -> DataFrame:
            return _filter_affected_outputs(
                exclude_files(scan_df, excluded_files), received_df
            )

        corrupt_files = find_corrupt_files(
            self.spark,
            self._path,
            self._columns,
            f"{self.folder}/damage",
            filter_candidates,
        )
        self._ledger.update(unreadable=excluded_files + corrupt_files)
        return bool(corrupt_files)

    @property
    def _path(self) -> str:
        return f"{self.folder}/postings"

    @property
    def _ledger(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/ledger")

    @property
    def _columns(self) -> Columns:
        return {**self.fields, **RECORD_COLUMNS, "replaces": "int", "output": "string"}

    def _scan(self) -> DataFrame:
        # By default, Spark launches one task per partition directory just to list the store's files.
        listing_parallelism = str(parallelism(self.spark))
        set_defaults(
            self.spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
            },
        )
        scan_df = read_parquet(self.spark, self._path, self._columns)
        return exclude_files(scan_df, self._ledger.latest().get("unreadable", []))

    def _committed(self) -> DataFrame:
        return self._scan().filter(
            f"version IN ({', '.join(map(str, self._ledger.latest()['versions']))})"
        )

    def _as_records(self, postings_df: DataFrame) -> DataFrame:
        valid_df = (
            postings_df.filter(col("job_id") != "")
            if self.requires_job_id
            else postings_df
        )
        return to_records(valid_df, self.fields)

    def _initial_records(self) -> DataFrame:
        if self.initial is None:
            return empty_table(self.spark, {**self.fields, **RECORD_COLUMNS})
        return self._as_records(self.initial)


def raw_store(
    spark: SparkSession, folder: str, initial: DataFrame | None = None
) -> KeywordStore:
    """Open the store of raw scraped postings. An empty job id is treated as a valid key."""
    return KeywordStore(
        spark, folder, RAW_POSTING, "raw", requires_job_id=False, initial=initial
    )


def staging_store(
    spark: SparkSession, folder: str, initial: DataFrame | None = None
) -> KeywordStore:
    """Open the store of cleaned postings. Postings without a job id are dropped."""
    return KeywordStore(
        spark, folder, STAGED_POSTING, "cleaned", requires_job_id=True, initial=initial
    )


def with_job_no(records_df: DataFrame) -> DataFrame:
    """Number each keyword's stored records from 1 in first-seen order, so updated records keep their position."""
    return with_group_row_number(records_df, "keyword_slug", "job_no")


def output_name() -> Column:
    """Return the ``output`` partition value for ``keyword_slug``."""
    slug = col("keyword_slug")
    return when(length(slug).between(1, _MAX_OUTPUT_NAME_LENGTH), slug).otherwise(
        concat(lit("-"), md5(slug))
    )


def _sort_for_write(records_df: DataFrame, start_position: int) -> DataFrame:
    """Sort records for writing and assign new records a ``place`` after all existing ones.

    Range partitioning splits a large keyword across many write tasks, while a small keyword stays in a single file.
    """
    output_df = records_df.withColumn("output", output_name()).withColumnRenamed(
        "place", "stored_place"
    )
    sorted_df = sort_with_position(output_df, "output", "stored_place", "first_arrival")
    return sorted_df.withColumn(
        "place", coalesce("stored_place", col("place") + start_position)
    ).drop("stored_place")


def _filter_affected_outputs(
    records_df: DataFrame, received_df: DataFrame | None
) -> DataFrame:
    if received_df is None:
        return records_df
    # Joining a filtered table on the partition column enables dynamic partition pruning, skipping other keywords' files.
    partitions_df = received_df.filter(col("received") > 0).select(
        output_name().alias("output")
    )
    return records_df.join(partitions_df, "output", "left_semi")
