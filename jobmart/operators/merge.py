"""Merge job observations into one record per keyword and job."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from jobmart.functions.arrival import ARRIVAL_KEY_TYPE
from jobmart.functions.postings import keyword_or_unknown, keyword_slug
from jobmart.schemas import Columns

RECORD_KEY = ("keyword_slug", "job_id")

# Metadata stored alongside the posting fields. The latest batch's observations are counted separately, so replaying a
# batch after a crash does not double count them. ``version`` and ``place`` are null until the record is stored.
RECORD_COLUMNS: Columns = {
    "keyword_slug": "string",
    "first_arrival": ARRIVAL_KEY_TYPE,
    "last_arrival": ARRIVAL_KEY_TYPE,
    "batch_id": "string",
    "earlier_sightings": "bigint",
    "batch_sightings": "bigint",
    "version": "int",
    "place": "bigint",
}
# Optional column listing the names of the fields that are absent from an observation.
MISSING_FIELDS_COLUMN = "lacking"

# Raw fields that may change while a job is listed. The remaining fields identify the job.
MUTABLE_FIELDS = ("scraped_at", "posted_date", "skills", "experience", "job_type")


def to_records(observations: DataFrame, fields: Columns) -> DataFrame:
    """Convert each posting with an ``arrival`` to a record. Absent fields become null and a null job ID becomes ''."""
    null_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in fields.items()
        if name not in observations.columns
    }
    metadata_cols = {
        "job_id": coalesce("job_id", lit("")),
        "keyword_slug": keyword_slug(col("keyword")),
        "first_arrival": col("arrival"),
        "last_arrival": col("arrival"),
        **{
            name: lit(None).cast(RECORD_COLUMNS[name])
            for name in ("batch_id", "version", "place")
        },
        "earlier_sightings": lit(0).cast("bigint"),
        "batch_sightings": lit(1).cast("bigint"),
    }
    optional_cols = (
        [MISSING_FIELDS_COLUMN] if MISSING_FIELDS_COLUMN in observations.columns else []
    )
    return observations.withColumns(null_cols | metadata_cols).select(
        *fields, *RECORD_COLUMNS, *optional_cols
    )


def merge_records(
    existing: DataFrame, batch: DataFrame, batch_id: str, update_fields: Collection[str]
) -> DataFrame:
    """Upsert ``batch`` by key, taking ``update_fields`` from the last arrival and all other fields from the first.

    Nulls are treated like any other value. The merge is a plain aggregation, so hot keys are partially aggregated
    before the shuffle, and the result does not depend on how observations are split into batches.
    """
    prior_batch_count = when(col("batch_id") == batch_id, 0).otherwise(
        col("batch_sightings")
    )
    prior_records = existing.withColumns(
        {
            "earlier_sightings": col("earlier_sightings") + prior_batch_count,
            "batch_sightings": lit(0),
        }
    )
    columns = [name for name in batch.columns if name != MISSING_FIELDS_COLUMN]
    fields = [
        name
        for name in columns
        if name not in RECORD_COLUMNS and name not in RECORD_KEY
    ]
    mutable_fields = [name for name in fields if name in update_fields]
    immutable_fields = [name for name in fields if name not in update_fields]
    latest_row = max_by(struct(*mutable_fields, "last_arrival"), "last_arrival")
    latest_values = (
        _latest_present_values(mutable_fields)
        if MISSING_FIELDS_COLUMN in batch.columns
        else latest_row
    )
    return (
        prior_records.select(*columns)
        .unionByName(batch, allowMissingColumns=True)
        .groupBy(*RECORD_KEY)
        .agg(
            min_by(struct(*immutable_fields, "first_arrival"), "first_arrival").alias(
                "first"
            ),
            latest_values.alias("last"),
            *[
                F.sum(name).alias(name)
                for name in ("earlier_sightings", "batch_sightings")
            ],
            *[F.max(name).alias(name) for name in ("version", "place")],
        )
        .select("*", "first.*", "last.*", lit(batch_id).alias("batch_id"))
        .select(*columns)
    )


def _latest_present_values(fields: Collection[str]) -> Column:
    """Return a struct with each field's value from the latest arrival in which it is present."""

    def arrival_if_present(name: str) -> Column:
        return when(array_contains(MISSING_FIELDS_COLUMN, name), None).otherwise(
            col("last_arrival")
        )

    values = [max_by(name, arrival_if_present(name)).alias(name) for name in fields]
    return struct(*values, F.max("last_arrival").alias("last_arrival"))


def merged_observation_count() -> Column:
    """Return the total number of observations merged into a record."""
    return col("earlier_sightings") + col("batch_sightings")


def count_received(observations: DataFrame) -> DataFrame:
    """Return each keyword slug's most frequent ``keyword`` and ``received`` count, including rows without a job ID."""
    keyword_counts = observations.groupBy(
        keyword_or_unknown(col("keyword")).alias("keyword")
    ).count()
    return keyword_counts.groupBy(
        keyword_slug(col("keyword")).alias("keyword_slug")
    ).agg(
        max_by("keyword", struct("count", "keyword")).alias("keyword"),
        F.sum("count").alias("received"),
    )


def compute_merge_metrics(stored_records: DataFrame, version: int) -> DataFrame:
    """Return total, appended and updated counts per keyword slug for the merge that wrote ``version``.

    ``stored_records`` must contain every row in the store, including superseded ones. A new job observed twice counts
    as one append and one update.
    """
    in_batch = col("version") == version
    appended_count = count_if(in_batch & (col("earlier_sightings") == 0))
    return stored_records.groupBy("keyword_slug").agg(
        count_if(col("replaces").isNull()).alias("total_jobs"),
        appended_count.alias("appended_count"),
        (F.sum(when(in_batch, col("batch_sightings"))) - appended_count).alias(
            "updated_count"
        ),
    )
