"""Data quality checks for the star schema. Parquet does not enforce constraints, so these queries validate them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    max_by,
    struct,
    when,
)

from jobmart.functions import experience
from jobmart.operators.dashboard import count_facts_per_member
from jobmart.operators.star_joins import join_dimensions
from jobmart.operators.star_rows import (
    TRUNCATION_LENGTHS,
    MUST_FIT,
    MAX_SKILL_LENGTH,
    SMALLINT_RANGE,
    company_name,
    cut_text,
)
from jobmart.schemas import (
    BRIDGE,
    COMPANY,
    DIMENSIONS,
    EXPERIENCE,
    FACT,
    STAR_TABLES,
    Dimension,
)
from jobmart.sources.warehouse import Warehouse

UNIQUE_KEYS = {
    FACT: [("posting_id",), ("job_id",)],
    BRIDGE: [("posting_id", "skill_id")],
    **{
        dimension.table: [(dimension.id,), dimension.natural_key]
        for dimension in DIMENSIONS
    },
}

# Each entry is (table, column, referenced table, referenced column).
FOREIGN_KEYS = [
    *(
        (dimension.used_by, dimension.foreign_key, dimension.table, dimension.id)
        for dimension in DIMENSIONS
    ),
    (BRIDGE, "posting_id", FACT, "posting_id"),
]

# Column constraints that a SQL warehouse would enforce: NOT NULL, maximum string length and SMALLINT range.
NOT_NULL_COLUMNS = {
    FACT: ("posting_id", "job_id", "title"),
    BRIDGE: ("posting_id", "skill_id"),
    "dim_company": ("company_id", "company_name"),
    "dim_location": ("location_id", "city"),
    "dim_experience": ("experience_id", "label"),
    "dim_skill": ("skill_id", "skill_name"),
    "dim_date": tuple(STAR_TABLES["dim_date"]),
}
MAX_COLUMN_LENGTHS = {
    FACT: {"job_id": MUST_FIT["job_id"], **TRUNCATION_LENGTHS, "run_id": 100},
    "dim_company": {"company_name": MUST_FIT["company"]},
    "dim_location": {
        "city": MUST_FIT["location_city"],
        "location_raw": MUST_FIT["location_raw"],
        "country": 100,
    },
    "dim_experience": {"label": MUST_FIT["experience_label"], "level": 20},
    "dim_skill": {"skill_name": MAX_SKILL_LENGTH, "category": 50},
    "dim_date": {"month_name": 10, "day_name": 10},
}
SMALLINT_COLUMNS = {
    FACT: ("skills_count", "days_ago"),
    "dim_experience": ("min_years", "max_years"),
    "dim_date": ("year", "quarter", "month", "week", "day_of_month", "day_of_week"),
}

DRIFT_TEXT_COLUMNS = ("title", "job_type", "keyword", "location_raw")


def audit_key_constraints(warehouse: Warehouse) -> DataFrame:
    """Return one row per unique key and foreign key in the star schema, with its violation count."""
    tables = {name: warehouse.table(name) for name in UNIQUE_KEYS}
    checks = []
    for table, keys in UNIQUE_KEYS.items():
        for key in keys:
            is_duplicate = (col("count") > 1).cast("int")
            checks.append(
                _summarize_violations(
                    tables[table].groupBy(*key).count(),
                    table,
                    "unique",
                    key,
                    is_duplicate,
                )
            )
    for table, column, target_table, target_column in FOREIGN_KEYS:
        # Aggregate before the join so that a hot key is looked up only once.
        targets = (
            tables[target_table].groupBy(target_column).count().toDF(column, "matches")
        )
        counts = tables[table].groupBy(column).count().join(targets, column, "left")
        checks.append(
            _summarize_violations(
                counts,
                table,
                "reference",
                [column],
                when(col("matches").isNull(), col("count")),
            )
        )
    return reduce(DataFrame.union, checks)


def _summarize_violations(
    key_counts: DataFrame,
    table: str,
    rule: str,
    key_columns: Sequence[str],
    violations: Column,
) -> DataFrame:
    has_null = expr(" OR ".join(f"{column} IS NULL" for column in key_columns))
    metrics = {
        "checked_rows": col("count"),
        "null_rows": when(has_null, col("count")),
        "violations": when(~has_null, violations),
    }
    return key_counts.agg(
        lit(table).alias("table_name"),
        lit(rule).alias("rule_name"),
        lit(",".join(key_columns)).alias("column_names"),
        *[
            coalesce(F.sum(value), lit(0)).alias(name)
            for name, value in metrics.items()
        ],
    )


def audit_column_constraints(warehouse: Warehouse) -> DataFrame:
    """Return one row per column constraint, with its violation count. Each table is scanned once."""

    def audit_table(table: str) -> DataFrame:
        violation_predicates = {
            **{
                ("not_null", name): col(name).isNull()
                for name in NOT_NULL_COLUMNS[table]
            },
            **{
                ("width", name): length(name) > max_length
                for name, max_length in MAX_COLUMN_LENGTHS.get(table, {}).items()
            },
            **{
                ("range", name): ~col(name).between(*SMALLINT_RANGE)
                for name in SMALLINT_COLUMNS.get(table, ())
            },
        }
        results = [
            struct(*map(lit, rule), count("*"), count_if(predicate))
            for rule, predicate in violation_predicates.items()
        ]
        return (
            warehouse.table(table)
            .agg(array(*results).alias("found"))
            .select(lit(table), inline("found"))
        )

    audits = reduce(DataFrame.union, map(audit_table, STAR_TABLES))
    return audits.toDF(
        "table_name", "rule_name", "column_name", "checked_rows", "violations"
    )


def find_level_conflicts(warehouse: Warehouse) -> DataFrame:
    """Return experience labels in use whose stored level differs from the one their years imply, with fact counts."""
    implied_level = experience.infer_seniority_level(
        experience.min_years(experience.extract_years_range(col("label")))
    )
    conflicts = count_facts_per_member(warehouse, EXPERIENCE).filter(
        ~col("level").eqNullSafe(implied_level)
    )
    return conflicts.select("label", "level", implied_level, "facts").toDF(
        "label", "stored_level", "implied_level", "job_count"
    )


def find_unused_members(warehouse: Warehouse) -> DataFrame:
    """Return the unreferenced members of all five dimensions."""

    def find_unused(dimension: Dimension) -> DataFrame:
        referenced_ids = (
            warehouse.table(dimension.used_by)
            .select(col(dimension.foreign_key).alias(dimension.id))
            .distinct()
        )
        unused_members = warehouse.table(dimension.table).join(
            referenced_ids, dimension.id, "left_anti"
        )
        return unused_members.select(
            lit(dimension.table).alias("table_name"),
            col(dimension.id).alias("member_id"),
            col(dimension.natural_key[-1]).cast("string").alias("member_name"),
        )

    return reduce(DataFrame.union, map(find_unused, DIMENSIONS))


def detect_staging_drift(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the fields that differ between each job's latest staged row (by ``arrival``) and its insert-only fact."""
    normalized_fields = struct(
        *map(cut_text, DRIFT_TEXT_COLUMNS), company_name().alias("company")
    )
    latest = staged.groupBy("job_id").agg(
        max_by(normalized_fields, "arrival").alias("staged")
    )
    facts = join_dimensions(warehouse, {COMPANY: ["company_name"]}).withColumnRenamed(
        "company_name", "company"
    )
    joined = latest.join(facts, "job_id")
    fields = [
        struct(
            lit(name).alias("field_name"),
            col("staged")[name].alias("staged_value"),
            col(name).alias("fact_value"),
        )
        for name in (*DRIFT_TEXT_COLUMNS, "company")
    ]
    has_drift = ~col("staged_value").eqNullSafe(col("fact_value"))
    return joined.select("job_id", inline(array(*fields))).filter(has_drift)
