"""Detect reposts: openings advertised under multiple job ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, substring, when

from jobmart.functions.postings import is_missing, posting_slug
from jobmart.operators.components import connected_components
from jobmart.operators.joins import join_lookup
from jobmart.operators.sightings import filter_with_job_id
from jobmart.sources.scratch import materialize

SLUG_FIELDS = ("title", "company", "location")
SHORT_SLUG_LENGTH = 60


def find_repost_groups(raw: DataFrame) -> DataFrame:
    """Return the truncated slugs shared by two or more jobs, using each job's first observation."""
    first_observations = (
        filter_with_job_id(raw)
        .groupBy("job_id")
        .agg(
            min_by(struct("arrival_id", "run_date", *SLUG_FIELDS), "arrival_id").alias(
                "first"
            )
        )
        .select("job_id", "first.*")
    )
    slug = substring(posting_slug(*map(col, SLUG_FIELDS)), 1, SHORT_SLUG_LENGTH)
    return (
        first_observations.groupBy(slug.alias("posting_slug"))
        .agg(
            count("*").alias("jobs"),
            min_by("job_id", "arrival_id").alias("first_job_id"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
        .filter((col("jobs") > 1) & (col("posting_slug") != ""))
    )


def find_repost_clusters(raw: DataFrame) -> DataFrame:
    """Return each job with its cluster's first job and size. Clusters are connected components over shared slugs."""
    title, company, location = map(col, SLUG_FIELDS)
    is_complete = ~(is_missing(title) | is_missing(company) | is_missing(location))
    slug = when(is_complete, posting_slug(title, company, location)).alias("slug")
    slugs = materialize(
        filter_with_job_id(raw)
        .groupBy("job_id", slug)
        .agg(F.min("arrival_id").alias("arrival_id"))
    )
    components = connected_components(slugs.filter(col("slug") != ""), "job_id", "slug")
    jobs = materialize(
        slugs.groupBy("job_id")
        .agg(F.min("arrival_id").alias("arrival_id"))
        .join(components, "job_id", "left")
        .withColumn("component", coalesce("component", "job_id"))
    )
    clusters = jobs.groupBy("component").agg(
        min_by("job_id", "arrival_id").alias("first_job_id"),
        count("*").alias("cluster_size"),
    )
    return join_lookup(jobs, clusters, ["component"], spread_by="job_id").select(
        "job_id", "first_job_id", "cluster_size"
    )
