"""Queries that load, audit and purge the warehouse. Loads run on a scratch copy of the stored tables."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from jobmart.operators import audit, star_rows
from jobmart.operators.joins import join_lookup
from jobmart.plans import dimensions, loading, retention
from jobmart.queries.inputs import (
    RULES,
    RUN_ID,
    staged_postings,
    create_scratch_warehouse,
)
from jobmart.schemas import (
    BRIDGE,
    COMPANY,
    DATE,
    EXPERIENCE,
    FACT,
    LOCATION,
    SKILL,
    STAR_TABLES,
    Dimension,
)
from jobmart.sources.scratch import materialize, new_scratch_path
from jobmart.sources.tables import read_table
from jobmart.sources.warehouse import Warehouse

PURGE_CUTOFF = datetime(2025, 9, 1, tzinfo=timezone.utc)

_LABEL_COLUMNS = ("label", "experience_id", "min_years", "max_years", "level", "added")


def _read_dimension_with_added_flag(
    warehouse: Warehouse, dimension: Dimension, data_dir: str
) -> DataFrame:
    """Read the current dimension, with ``added`` flagging members that are not in the table under ``data_dir``."""
    existing_df = read_table(warehouse.spark, data_dir, dimension.table).select(
        dimension.id, lit(False).alias("added")
    )
    return (
        warehouse.table(dimension.table)
        .join(existing_df, dimension.id, "left")
        .fillna(True, "added")
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, [dimension.table])
    natural_keys_df = dimensions.extract_natural_keys(
        staged_postings(spark, data_dir), dimension, RULES
    )
    dimensions.add_members(warehouse, dimension, natural_keys_df, RULES)
    return _read_dimension_with_added_flag(warehouse, dimension, data_dir)


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the warehouse and return the existing experience labels plus the newly seeded standard ones."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, [EXPERIENCE.table], in_catalog=True
    )
    dimensions.init_warehouse(warehouse, RULES)
    return _read_dimension_with_added_flag(warehouse, EXPERIENCE, data_dir).select(
        *_LABEL_COLUMNS
    )


def load_company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company dimension and return the inserted companies with their surrogate keys."""
    return (
        _load_dimension(spark, data_dir, COMPANY)
        .filter("added")
        .select("company_name", "company_id", "created_at")
    )


def load_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location dimension and return the inserted (city, raw location) pairs with their surrogate keys."""
    inserted_df = _load_dimension(spark, data_dir, LOCATION).filter("added")
    return inserted_df.select("city", "location_raw", "country", "location_id")


def load_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension and return the inserted scrape dates with their calendar attributes."""
    other_columns = [name for name in STAR_TABLES[DATE.table] if name != "full_date"]
    return (
        _load_dimension(spark, data_dir, DATE)
        .filter("added")
        .select("full_date", *other_columns)
    )


def load_experience_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the experience dimension and return each staged label with its years and level, inferred if it is new."""
    labels_df = dimensions.extract_natural_keys(
        staged_postings(spark, data_dir), EXPERIENCE, RULES
    ).distinct()
    return (
        _load_dimension(spark, data_dir, EXPERIENCE)
        .join(labels_df, "label", "left_semi")
        .select(*_LABEL_COLUMNS)
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rows that violate the warehouse's column constraints and return their validation errors."""
    validated_df = star_rows.with_validation_errors(
        read_table(spark, data_dir, "staged_postings")
    )
    quarantined_df = loading.quarantine_rows(
        validated_df, f"{new_scratch_path(spark, 'rejects')}/quarantine"
    )
    return quarantined_df.select(
        "staged_id", explode("problems").alias("column_name", "problem")
    )


def load_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a load would insert, skip and reject per keyword, without writing anything."""
    validated_df = star_rows.with_validation_errors(staged_postings(spark, data_dir))
    accepted_df = validated_df.filter(~star_rows.is_rejected()).select(
        "job_id", "keyword", "arrival"
    )
    return star_rows.compute_load_metrics(
        validated_df,
        star_rows.select_new_jobs(accepted_df, Warehouse(spark, data_dir).table(FACT)),
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged postings and return the inserted fact rows with their dimension attributes and skills."""
    warehouse = create_scratch_warehouse(spark, data_dir, in_catalog=True)
    load = loading.load_warehouse(
        warehouse, staged_postings(spark, data_dir), RUN_ID, RULES
    )
    dimension_columns = ("company_name", "city", "label", "level", "full_date")
    fact_columns = (
        "title",
        "job_type",
        "keyword",
        "skills_count",
        "days_ago",
        "url",
        "posted_date_raw",
        "location_raw",
    )
    inserted_df = loading.inserted_postings(warehouse, load.number)
    return inserted_df.select(
        "job_id",
        "posting_id",
        *dimension_columns,
        *fact_columns,
        "scraped_at",
        "skills",
        "run_id",
    )


def load_skill_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged postings and return the inserted bridge rows, flagging new skills."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load = loading.load_warehouse(
        warehouse, staged_postings(spark, data_dir), RUN_ID, RULES
    )
    skills_df = materialize(
        _read_dimension_with_added_flag(warehouse, SKILL, data_dir).withColumnRenamed(
            "added", "new_skill"
        )
    )
    links_df = join_lookup(
        warehouse.table(BRIDGE), skills_df, [SKILL.id], "posting_id"
    ).join(load.new_jobs, "posting_id")
    return links_df.select(
        "job_id", "skill_name", "new_skill", "posting_id", "skill_id"
    )


def load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load that fails before the bridge write; return row counts before it and after each of two reruns."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    staged_df = staged_postings(spark, data_dir)
    counts_by_stage = {"stored_rows": _count_table_rows(warehouse)}
    dimensions.init_warehouse(warehouse, RULES)
    loading.write_facts(
        loading.prepare_load(warehouse, loading.validate_rows(staged_df), RUN_ID, RULES)
    )
    for stage in ("rows_after_resume", "rows_after_repeat"):
        loading.load_warehouse(
            Warehouse(spark, warehouse.folder), staged_df, RUN_ID, RULES
        )
        counts_by_stage[stage] = _count_table_rows(warehouse)
    counts_df = reduce(
        DataFrame.union,
        [df.withColumn("stage", lit(stage)) for stage, df in counts_by_stage.items()],
    )
    return (
        counts_df.groupBy("table_name")
        .pivot("stage", list(counts_by_stage))
        .sum("rows")
    )


def _count_table_rows(warehouse: Warehouse) -> DataFrame:
    count_dfs = [
        warehouse.table(name).agg(lit(name), count("*")) for name in STAR_TABLES
    ]
    return materialize(reduce(DataFrame.union, count_dfs).toDF("table_name", "rows"))


def purge_old_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete postings loaded before September 2025 and return the remaining bridge rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, [FACT, BRIDGE])
    retention.purge_old_postings(warehouse, PURGE_CUTOFF)
    return warehouse.table(BRIDGE)


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each unique and foreign key constraint in the star schema."""
    return audit.audit_key_constraints(Warehouse(spark, data_dir))


def warehouse_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each column's not-null, length and range constraints."""
    return audit.audit_column_constraints(Warehouse(spark, data_dir))


def experience_level_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels whose predefined or manually set level conflicts with their years, shifting the level distribution."""
    return audit.find_level_conflicts(Warehouse(spark, data_dir))


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members that no fact or bridge row references."""
    return audit.find_unused_members(Warehouse(spark, data_dir))


def staging_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job fields whose latest staged value differs from the value loaded into the warehouse."""
    return audit.detect_staging_drift(
        staged_postings(spark, data_dir), Warehouse(spark, data_dir)
    )
