"""Dashboard views and summary metrics.

Facts are pre-aggregated by foreign key before joining a dimension, so a skewed company or city key contributes
only one row to the join.
"""

from collections.abc import Callable
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    when,
)

from jobmart.functions.experience import UNKNOWN_LEVEL
from jobmart.functions.numbers import grand_total, rounded_percent
from jobmart.functions.postings import UNKNOWN, keyword_or_unknown
from jobmart.operators.star_joins import join_dimensions
from jobmart.schemas import (
    BRIDGE,
    COMPANY,
    DATE,
    EXPERIENCE,
    FACT,
    LOCATION,
    SKILL,
    Dimension,
)
from jobmart.sources.warehouse import Warehouse

# Spark SQL templates with {table} placeholders, so catalog views and the DataFrame API can share the same queries.
VIEWS = {
    "top_skills": """
        WITH demand AS (
            SELECT skill_name, sum(links) AS job_count
            FROM (SELECT skill_id, count(*) AS links FROM {bridge_job_skill} GROUP BY skill_id)
            JOIN {dim_skill} USING (skill_id)
            GROUP BY skill_name
        )
        SELECT *, double(round(100.0 * job_count / (SELECT sum(job_count) FROM demand), 2)) AS pct
        FROM demand
        ORDER BY job_count DESC, skill_name
    """,
    "jobs_by_city": """
        SELECT city, sum(facts) AS job_count
        FROM (SELECT location_id, count(*) AS facts FROM {fact_job_postings} GROUP BY location_id)
        JOIN {dim_location} USING (location_id)
        GROUP BY city
        ORDER BY job_count DESC, city
    """,
    "jobs_by_experience": """
        SELECT level, label, min_years, sum(facts) AS job_count
        FROM (SELECT experience_id, count(*) AS facts FROM {fact_job_postings} GROUP BY experience_id)
        JOIN {dim_experience} USING (experience_id)
        GROUP BY level, label, min_years
        ORDER BY min_years NULLS LAST, label
    """,
    "top_companies": """
        SELECT company_name, sum(facts) AS job_count
        FROM (SELECT company_id, count(*) AS facts FROM {fact_job_postings} GROUP BY company_id)
        JOIN {dim_company} USING (company_id)
        GROUP BY company_name
        ORDER BY job_count DESC, company_name
    """,
    "daily_trend": """
        SELECT full_date, day_name, sum(facts) AS jobs_scraped
        FROM (SELECT scraped_date_id AS date_id, count(*) AS facts FROM {fact_job_postings} GROUP BY scraped_date_id)
        JOIN {dim_date} USING (date_id)
        GROUP BY full_date, day_name
        ORDER BY full_date
    """,
}

FILTER_COLUMNS = ("keyword", "city", "level")
ALL_VALUES = "(all)"


def get_view_source_tables(name: str) -> list[str]:
    """Return a view's source table names: the fact or bridge table, then the dimension."""
    return [table for _, table, _, _ in Formatter().parse(VIEWS[name]) if table]


def view(name: str, load_table: Callable[[str], DataFrame]) -> DataFrame:
    """Build the named view, resolving its source tables with ``load_table`` (e.g. ``Warehouse.table``)."""
    fact_table, dim_table = get_view_source_tables(name)
    tables = {fact_table: load_table(fact_table), dim_table: load_table(dim_table)}
    return tables[fact_table].sparkSession.sql(VIEWS[name], **tables)


def count_facts_per_member(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return the dimension members referenced by the fact table, each with its row count in ``facts``."""
    counts = (
        warehouse.table(FACT)
        .groupBy(dimension.foreign_key)
        .count()
        .toDF(dimension.id, "facts")
    )
    return counts.join(warehouse.table(dimension.table), dimension.id)


def compute_summary_metrics(warehouse: Warehouse) -> DataFrame:
    """Return one row with the posting, company, skill and city counts, the top city and the date range."""
    facts = warehouse.table(FACT)
    linked_skill_ids = (
        warehouse.table(BRIDGE)
        .join(facts, "posting_id", "left_semi")
        .select(SKILL.id)
        .distinct()
    )
    skill_count = (
        warehouse.table(SKILL.table)
        .join(linked_skill_ids, SKILL.id, "left_semi")
        .agg(count("*"))
    )
    company_count = count_facts_per_member(warehouse, COMPANY).agg(
        count_distinct("company_name")
    )
    city_counts = (
        count_facts_per_member(warehouse, LOCATION)
        .groupBy("city")
        .agg(F.sum("facts").alias("facts"))
    )
    city_metrics = city_counts.agg(
        struct(
            count("*").alias("cities"),
            min_by("city", struct(-col("facts"), "city")).alias("top_city"),
            F.max("facts").alias("top_city_postings"),
        )
    )
    date_range = count_facts_per_member(warehouse, DATE).agg(
        struct(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )
    metrics = {
        "companies": company_count,
        "skills": skill_count,
        "city_figures": city_metrics,
        "period": date_range,
    }
    return (
        facts.agg(count("*").alias("total_postings"))
        .withColumns({name: metric.scalar() for name, metric in metrics.items()})
        .select("total_postings", "companies", "skills", "city_figures.*", "period.*")
    )


def compute_level_distribution(warehouse: Warehouse) -> DataFrame:
    """Return the count and percentage of postings for each seniority level."""
    level = coalesce("level", lit(UNKNOWN_LEVEL)).alias("level")
    counts = (
        count_facts_per_member(warehouse, EXPERIENCE)
        .groupBy(level)
        .agg(F.sum("facts").alias("job_count"))
    )
    return counts.withColumn(
        "pct", rounded_percent(col("job_count"), grand_total(counts, "job_count"), 1)
    )


def compute_filter_totals(warehouse: Warehouse) -> DataFrame:
    """Return posting counts and exact distinct company counts for every keyword, city and level filter combination."""
    facts = join_dimensions(warehouse, {LOCATION: ["city"], EXPERIENCE: ["level"]})
    # Pre-aggregate at the finest grain so the cube does not expand every fact row eight times.
    base_counts = facts.groupBy(
        keyword_or_unknown(col("keyword")).alias("keyword"),
        coalesce("city", lit(UNKNOWN)).alias("city"),
        coalesce("level", lit(UNKNOWN_LEVEL)).alias("level"),
        COMPANY.id,
    ).count()
    company_count = count_distinct(COMPANY.id)
    totals = base_counts.cube(*FILTER_COLUMNS).agg(
        F.sum("count").alias("job_count"), company_count.alias("companies")
    )
    active_filters = concat_ws(
        ",", *[when(col(name).isNotNull(), name) for name in FILTER_COLUMNS]
    )
    return totals.select(active_filters.alias("filters"), "*").fillna(
        ALL_VALUES, list(FILTER_COLUMNS)
    )
