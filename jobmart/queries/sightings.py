"""Queries on the history of the raw postings feed."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import reposts, sightings, sketches, versions
from jobmart.plans.reporting import update_distinct_counts
from jobmart.queries.inputs import raw_postings
from jobmart.sources.scratch import new_scratch_path
from jobmart.sources.tables import read_table


def _read_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_postings")


def keyword_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage slug of each keyword, showing any slug collisions."""
    return sightings.keyword_slugs(_read_raw_postings(spark, data_dir))


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs shared by each pair of search keywords."""
    return sightings.keyword_overlap(_read_raw_postings(spark, data_dir))


def strip_skill_artefacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill demand after stripping bullets from tags and dropping company names scraped as skills."""
    return sightings.cleaned_skill_demand(raw_postings(spark, data_dir))


def field_completeness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing rate of each required field per run, to help detect broken scraper selectors."""
    return sightings.completeness_trend(_read_raw_postings(spark, data_dir))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose current record is a late-arriving replay of an older scrape."""
    return sightings.find_stale_overwrites(raw_postings(spark, data_dir))


def posting_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each job."""
    return versions.build_change_history(_read_raw_postings(spark, data_dir))


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's listing duration, its longest gap and whether it is still listed."""
    return sightings.compute_job_lifetimes(_read_raw_postings(spark, data_dir))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find openings posted under multiple job ids, based on the first observation of each id."""
    return reposts.find_repost_groups(_read_raw_postings(spark, data_dir))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each job id to a repost cluster, linking reposts transitively across edits."""
    return reposts.find_repost_clusters(raw_postings(spark, data_dir))


def approx_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct jobs and companies per keyword, per run and overall from persisted sketches."""
    return update_distinct_counts(
        _read_raw_postings(spark, data_dir), new_scratch_path(spark, "sketches")
    )


def approx_frequent_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent skill tags in the feed without counting every distinct tag."""
    return sketches.estimate_frequent_skills(raw_postings(spark, data_dir))
