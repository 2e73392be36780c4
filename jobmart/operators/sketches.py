"""Approximate aggregations using fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from jobmart.functions.postings import keyword_or_unknown, skill_names
from jobmart.functions.text import default_if_empty

# 2**14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# A frequent-items sketch with this many counters has a maximum error of 3.5 / 16384, or 0.022 percent, of all mentions.
MAX_TRACKED_SKILLS = 12_000
_MERGE_GROUPS = 256

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_run_sketches(raw: DataFrame) -> DataFrame:
    """Build the posting count and mergeable HLL sketches of job ids and companies for each run and keyword."""
    return raw.groupBy(
        "run_date", keyword_or_unknown(col("keyword")).alias("keyword")
    ).agg(
        count("*").alias("postings"),
        hll_sketch_agg(default_if_empty(col("job_id"), None), HLL_PRECISION).alias(
            "job_sketch"
        ),
        hll_sketch_agg(default_if_empty(col("company"), None), HLL_PRECISION).alias(
            "company_sketch"
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Return posting counts and estimated distinct jobs and companies per keyword, per run and overall.

    ``sketches`` is the output of ``build_run_sketches``.
    """
    aggregates = [
        coalesce(F.sum("postings"), lit(0)).alias("postings"),
        hll_sketch_estimate(hll_union_agg("job_sketch")).alias("jobs"),
        hll_sketch_estimate(hll_union_agg("company_sketch")).alias("companies"),
    ]
    scopes = create_map(
        lit("keyword"), col("keyword"), lit("run"), col("run_date").cast("string")
    )
    scoped = sketches.select("*", explode(scopes).alias("scope", "scope_value"))
    overall = sketches.agg(
        lit("all").alias("scope"), lit("").alias("scope_value"), *aggregates
    )
    return scoped.groupBy("scope", "scope_value").agg(*aggregates).unionByName(overall)


def estimate_frequent_skills(raw: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Estimate counts for the skills that account for roughly ``min_share`` or more of all mentions.

    Only sketches are shuffled, and they are merged in two stages so that no single task reads a sketch from every task.
    """
    task_group = (spark_partition_id() % _MERGE_GROUPS).alias("task_group")
    mentions = raw.select(
        task_group, explode(skill_names(col("skills"))).alias("skill_name")
    )
    partial_sketches = mentions.groupBy("task_group").agg(
        expr(f"approx_top_k_accumulate(skill_name, {MAX_TRACKED_SKILLS})").alias(
            "sketch"
        ),
        count("*").alias("mentions"),
    )
    top_k = min(int(1 / min_share) + 1, MAX_TRACKED_SKILLS)
    top_skills = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_SKILLS}), {top_k})"
    )
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(top_skills.alias("commonest"), F.sum("mentions").alias("total_mentions"))
        .select(inline("commonest").alias("skill_name", "mentions"), "total_mentions")
        .filter(col("mentions") >= col("total_mentions") * min_share)
    )


def estimate_age_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of posting age at scrape time for each ``city``."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "days_ago", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        facts.filter(col("days_ago").isNotNull())
        .groupBy("city")
        .agg(
            count("*").alias("postings"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
