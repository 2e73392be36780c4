"""Jobs that write tables for dashboards."""

from functools import cache, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from jobmart.operators.dashboard import VIEWS, view, get_view_source_tables
from jobmart.operators.market import build_flat_postings
from jobmart.operators.sketches import estimate_distinct_counts, build_run_sketches
from jobmart.session import run_concurrently
from jobmart.sources import folders
from jobmart.sources.tables import (
    create_database,
    overwrite_table,
    overwrite_partitions,
)
from jobmart.sources.warehouse import Warehouse


def refresh_dashboard(
    warehouse: Warehouse, dashboard_dir: str, database: str
) -> DataFrame:
    """Overwrite the five dashboard tables in ``database`` and reconcile each against its source row count.

    Each warehouse table is opened once, so all views read the same file snapshot even during a concurrent load.
    """
    spark = warehouse.spark
    location = folders.qualify_path(spark, dashboard_dir)
    create_database(spark, database, location)
    read_table = cache(warehouse.table)

    def publish_view(name: str, df: DataFrame) -> DataFrame:
        df.write.saveAsTable(
            f"`{database}`.{name}",
            format="parquet",
            mode="overwrite",
            path=f"{location}/{name}",
        )
        measure = "jobs_scraped" if "jobs_scraped" in df.columns else "job_count"
        view_totals = spark.table(f"`{database}`.{name}").agg(
            lit(name).alias("view_name"),
            count("*").alias("view_rows"),
            coalesce(F.sum(measure), lit(0)).alias("counted"),
        )
        return view_totals.withColumn(
            "source_rows",
            read_table(get_view_source_tables(name)[0]).agg(count("*")).scalar(),
        )

    totals = run_concurrently(
        spark, *[partial(publish_view, name, view(name, read_table)) for name in VIEWS]
    )
    return reduce(DataFrame.union, totals).withColumn(
        "left_out", col("source_rows") - col("counted")
    )


def export_flat_postings(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Export the star schema as the denormalized ``flat_postings`` table, overwriting the previous export."""
    return overwrite_table(
        build_flat_postings(warehouse), f"{export_dir}/flat_postings"
    )


def update_distinct_counts(raw_postings: DataFrame, sketch_dir: str) -> DataFrame:
    """Store sketches for the runs in ``raw_postings`` and return approximate distinct counts for all stored runs.

    Pass only new, complete runs. Reprocessing a run overwrites its sketches.
    """
    sketches = build_run_sketches(raw_postings)
    path = f"{sketch_dir}/run_sketches"
    overwrite_partitions(sketches.hint("rebalance", "run_date"), path, "run_date")
    return estimate_distinct_counts(
        raw_postings.sparkSession.read.schema(sketches.schema).parquet(path)
    )
