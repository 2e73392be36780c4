"""Job market reports that combine facts, dimensions and skills."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    sort_array,
    struct,
    when,
)

from jobmart.functions.numbers import percent
from jobmart.functions.postings import keyword_or_unknown
from jobmart.functions.times import week_start
from jobmart.operators.ordering import top_per_group
from jobmart.operators.star_joins import (
    join_dimensions,
    get_named_skill_links,
    collect_skill_sets,
)
from jobmart.operators.star_rows import SMALLINT_RANGE
from jobmart.schemas import COMPANY, DATE, EXPERIENCE, FACT, LOCATION, SKILL
from jobmart.sources.warehouse import Warehouse

DISPLAY_ATTRIBUTES = {
    COMPANY: ["company_name"],
    LOCATION: ["city"],
    EXPERIENCE: ["label", "level"],
    DATE: ["full_date"],
}
SENIOR_LEVELS = ("senior", "lead")


def denormalize_postings(warehouse: Warehouse) -> DataFrame:
    """Return each fact row with its dimension attributes and a sorted ``skills`` array."""
    skills = (
        get_named_skill_links(warehouse)
        .groupBy("posting_id")
        .agg(sort_array(collect_set("skill_name")).alias("skills"))
    )
    facts = join_dimensions(warehouse, DISPLAY_ATTRIBUTES)
    return facts.join(skills, "posting_id", "left").withColumn(
        "skills", _coalesce_to_empty_array("skills")
    )


def build_flat_postings(warehouse: Warehouse) -> DataFrame:
    """Flatten the star schema into one table for dashboard tools and derive each job's posting date."""
    days_ago = col("days_ago")
    posted_on = when(
        days_ago.between(0, max(SMALLINT_RANGE)), date_sub("full_date", days_ago)
    )
    dim_cols = [
        name for attributes in DISPLAY_ATTRIBUTES.values() for name in attributes
    ]
    fact_cols = ["posting_id", "job_id", "title", "job_type", "keyword", "days_ago"]
    return denormalize_postings(warehouse).select(
        *fact_cols, *dim_cols, posted_on.alias("posted_on"), "skills"
    )


def _count_skill_demand(
    postings: DataFrame, group_col: str, warehouse: Warehouse
) -> DataFrame:
    """Return the ``job_count`` per ``group_col`` value and skill name. Skill names are joined after aggregating."""
    links = (
        collect_skill_sets(warehouse)
        .join(postings, "posting_id")
        .select(group_col, explode("skill_ids").alias(SKILL.id))
    )
    counts_by_id = links.groupBy(group_col, SKILL.id).count()
    named_counts = counts_by_id.join(warehouse.table(SKILL.table), SKILL.id)
    return named_counts.groupBy(group_col, "skill_name").agg(
        F.sum("count").alias("job_count")
    )


def _with_posting_pct(
    demand: DataFrame, postings: DataFrame, group_col: str
) -> DataFrame:
    with_totals = demand.join(postings.groupBy(group_col).count(), group_col)
    return with_totals.withColumn(
        "pct_of_postings", percent(col("job_count"), col("count"))
    )


def top_skills_per_keyword(warehouse: Warehouse, limit: int = 10) -> DataFrame:
    """Return the most requested skills per search keyword, with their percentage of that keyword's postings."""
    postings = warehouse.table(FACT).select(
        "posting_id", keyword_or_unknown(col("keyword")).alias("keyword")
    )
    ranked = top_per_group(
        _count_skill_demand(postings, "keyword", warehouse),
        ["keyword"],
        [desc("job_count"), "skill_name"],
        limit,
    )
    with_pct = _with_posting_pct(ranked, postings, "keyword")
    return with_pct.select(
        "keyword", "rank_no", "skill_name", "job_count", "pct_of_postings"
    )


def weekly_skill_trend(warehouse: Warehouse) -> DataFrame:
    """Return each skill's weekly posting count, percentage of that week's postings and week-over-week change."""
    facts = join_dimensions(warehouse, {DATE: ["full_date"]}, "inner")
    postings = facts.withColumn("week_start", week_start(col("full_date")))
    skill_window = Window.partitionBy("skill_name").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(skill_window)) == 7
    )
    return (
        _with_posting_pct(
            _count_skill_demand(postings, "week_start", warehouse),
            postings,
            "week_start",
        )
        .select("skill_name", "week_start", "job_count", "pct_of_postings")
        .withColumn(
            "previous_count",
            when(is_consecutive_week, lag("job_count").over(skill_window)).otherwise(0),
        )
        .withColumn("count_change", col("job_count") - col("previous_count"))
    )


def company_profiles(warehouse: Warehouse, num_top_skills: int = 3) -> DataFrame:
    """Return each company's date range, top skills and counts of postings, cities, senior roles and skills."""
    hiring_stats = (
        join_dimensions(warehouse, DISPLAY_ATTRIBUTES)
        .filter(col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            count("*").alias("job_count"),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            count_distinct("city").alias("cities"),
            count_if(col("level").isin(*SENIOR_LEVELS)).alias("senior_jobs"),
        )
    )
    postings = join_dimensions(warehouse, {COMPANY: ["company_name"]}, "inner")
    demand = _count_skill_demand(postings, "company_name", warehouse)
    skill_counts = demand.groupBy("company_name").agg(
        count("job_count").alias("skills")
    )
    top_skills = (
        top_per_group(
            demand, ["company_name"], [desc("job_count"), "skill_name"], num_top_skills
        )
        .groupBy("company_name")
        .agg(
            sort_array(collect_list(struct("rank_no", "skill_name")))[
                "skill_name"
            ].alias("top_skills")
        )
    )
    profiles = hiring_stats.join(skill_counts, "company_name", "left").join(
        top_skills, "company_name", "left"
    )
    return profiles.fillna(0, "skills").withColumn(
        "top_skills", _coalesce_to_empty_array("top_skills")
    )


def _coalesce_to_empty_array(array_col: str) -> Column:
    return coalesce(array_col, array().cast("array<string>"))
