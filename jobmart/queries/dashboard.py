"""Dashboard and reporting queries on the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators import dashboard, market, sketches, skills
from jobmart.operators.star_joins import join_dimensions, get_named_skill_links
from jobmart.plans import reporting
from jobmart.schemas import LOCATION, SKILL
from jobmart.sources.scratch import new_scratch_path
from jobmart.sources.warehouse import Warehouse

PREVIEW_DATABASE = "job_market_preview"


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's posting count and percentage of all skill mentions."""
    return dashboard.view("top_skills", Warehouse(spark, data_dir).table)


def jobs_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per city."""
    return dashboard.view("jobs_by_city", Warehouse(spark, data_dir).table)


def jobs_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per experience label, in ascending order of minimum years."""
    return dashboard.view("jobs_by_experience", Warehouse(spark, data_dir).table)


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies ordered by posting count."""
    return dashboard.view("top_companies", Warehouse(spark, data_dir).table)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per scrape date."""
    return dashboard.view("daily_trend", Warehouse(spark, data_dir).table)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's summary metrics."""
    return dashboard.compute_summary_metrics(Warehouse(spark, data_dir))


def level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of postings by seniority level."""
    return dashboard.compute_level_distribution(Warehouse(spark, data_dir))


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings and companies for every combination of the keyword, city and level filters."""
    return dashboard.compute_filter_totals(Warehouse(spark, data_dir))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five views to the ``job_market_preview`` database and report how many source rows each excludes."""
    return reporting.refresh_dashboard(
        Warehouse(spark, data_dir),
        new_scratch_path(spark, "dashboard"),
        PREVIEW_DATABASE,
    )


def flat_postings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a single denormalized postings table."""
    return reporting.export_flat_postings(
        Warehouse(spark, data_dir), new_scratch_path(spark, "export")
    )


def top_skills_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent skills for each search keyword."""
    return market.top_skills_per_keyword(Warehouse(spark, data_dir))


def weekly_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week demand for each skill."""
    return market.weekly_skill_trend(Warehouse(spark, data_dir))


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hiring profile for each company."""
    return market.company_profiles(Warehouse(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of posting age at first scrape for each city."""
    return sketches.estimate_age_quantiles(
        join_dimensions(Warehouse(spark, data_dir), {LOCATION: ["city"]}, "inner")
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs with their lift."""
    return skills.skill_pairs(get_named_skill_links(Warehouse(spark, data_dir)))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three to five skills across postings."""
    return skills.find_frequent_skill_sets(
        get_named_skill_links(Warehouse(spark, data_dir))
    )


def spread_skill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate manually assigned categories to connected skills in the co-occurrence graph."""
    warehouse = Warehouse(spark, data_dir)
    return skills.propagate_categories(
        get_named_skill_links(warehouse), warehouse.table(SKILL.table)
    )
