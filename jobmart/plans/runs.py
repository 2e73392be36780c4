"""End-to-end pipelines: daily runs from search pages and backfills from raw files into the warehouse."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from jobmart.functions.arrival import backfill_arrival_key, file_arrival_key
from jobmart.functions.postings import keyword_slug
from jobmart.functions.selectors import BOARD_LAYOUT, Layout
from jobmart.operators.cleaning import clean_postings
from jobmart.operators.joins import join_lookup
from jobmart.operators.messages import build_record_messages
from jobmart.operators.sightings import filter_with_job_id
from jobmart.operators.star_rows import LoadRules
from jobmart.plans.loading import with_load_order, load_warehouse
from jobmart.plans.scraping import scrape_to_raw_store
from jobmart.plans.validation import run_posting_quality_gate
from jobmart.schemas import FACT, STAGED_POSTING, Columns
from jobmart.session import run_concurrently
from jobmart.sources.keyword_store import KeywordStore, staging_store
from jobmart.sources.raw_files import explode_postings
from jobmart.sources.scratch import materialize
from jobmart.sources.tables import (
    conform_to_schema,
    partition_path,
    read_parquet,
    overwrite_partitions,
)
from jobmart.sources.topic import Topic
from jobmart.sources.warehouse import Warehouse
from jobmart.streaming.consumer import StagingConsumer

DAILY_PAGE_LIMIT = 3
DIRECT = "direct"

SUMMARY_COLUMNS: Columns = {
    "run_date": "date",
    "passed": "boolean",
    "completed": "boolean",
    "raw_jobs": "bigint",
    "published": "bigint",
    "cleaned": "bigint",
    "staging_files": "bigint",
    "transport": "string",
    "warehouse_loaded": "bigint",
    "run_id": "string",
}


@dataclass(frozen=True)
class Mart:
    """The pipeline's output locations. ``runs_dir`` holds run summaries, quality gate reports and consumer progress."""

    raw_dir: str
    staging: KeywordStore
    warehouse: Warehouse
    runs_dir: str

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        warehouse_dir: str | None = None,
    ) -> "Mart":
        """Create a mart using the ``raw``, ``staging``, ``warehouse`` and ``runs`` subdirectories of ``folder``."""
        warehouse = Warehouse(spark, warehouse_dir or f"{folder}/warehouse", database)
        return cls(
            f"{folder}/raw",
            staging_store(spark, f"{folder}/staging"),
            warehouse,
            f"{folder}/runs",
        )

    def consumer_dir(self, topic: Topic, group: str = "staging") -> str:
        """Return the state directory for a topic's consumer group."""
        return f"{self.runs_dir}/consumers/{topic.transport}-{topic.name}/{group}"

    def summaries(self) -> DataFrame:
        """Return one summary row per recorded run."""
        return read_parquet(
            self.warehouse.spark, f"{self.runs_dir}/summaries", SUMMARY_COLUMNS
        )

    def record(self, summaries: DataFrame) -> None:
        """Write run summaries. A retried run overwrites the summary of its previous attempt."""
        overwrite_partitions(
            conform_to_schema(summaries, SUMMARY_COLUMNS),
            f"{self.runs_dir}/summaries",
            "run_id",
        )


@dataclass
class _RunSummary:
    """Status and metrics of a run. Fields for stages that were not reached keep their defaults."""

    run_id: str
    run_date: date | None = None
    passed: bool = False
    completed: bool = False
    raw_jobs: int = 0
    published: int = 0
    cleaned: int = 0
    staging_files: int = 0
    transport: str = "unknown"
    warehouse_loaded: int = 0


def run_daily_pipeline(
    pages: DataFrame,
    mart: Mart,
    run_id: str,
    page_limit: int = DAILY_PAGE_LIMIT,
    topic: Topic | None = None,
    rules: LoadRules | None = None,
    layout: Layout = BOARD_LAYOUT,
) -> None:
    """Scrape, validate, publish, stage and load postings, recording a summary even if a stage fails.

    Raises ``GateFailure`` before publishing if a keyword's raw output fails validation or no page has jobs.
    Without a reachable ``topic``, postings are written directly to staging. Every stage is keyed by ``run_id``, so a
    retry with the same id adds no duplicates and reports the same metrics.
    """
    summary = _RunSummary(run_id)
    try:
        summary.run_date = pages.agg(F.max("run_date")).first()[0]
        records = scrape_to_raw_store(
            pages, mart.raw_dir, page_limit, layout, batch_id=run_id
        ).records
        postings = _as_file_postings(records, summary.run_date)
        gate_result = run_posting_quality_gate(
            postings, partition_path(f"{mart.runs_dir}/gates", "run_id", run_id)
        )
        summary.raw_jobs, summary.passed = gate_result.enforce(), True

        if topic and topic.is_reachable():
            summary.published, summary.transport = (
                topic.publish(build_record_messages(records), run_id),
                topic.transport,
            )
            StagingConsumer(
                topic, mart.staging, mart.consumer_dir(topic), {"run_id": run_id}
            ).consume()
        else:
            summary.published, summary.transport = postings.count(), DIRECT
            mart.staging.upsert(
                clean_postings(postings, file_arrival_key()),
                run_id,
                metadata={"run_id": run_id},
            )

        # The stored counters also include rows that a previous attempt of this run staged but did not load.
        counters = mart.staging.counters().filter(col("metadata")["run_id"] == run_id)
        totals = counters.agg(F.sum("received"), count_distinct("keyword_slug"))
        summary.cleaned, summary.staging_files = totals.fillna(0).first()

        load_warehouse(
            mart.warehouse,
            with_load_order(mart.staging.read(touched_by=counters)),
            run_id,
            rules,
        )
        summary.warehouse_loaded = (
            mart.warehouse.table(FACT).filter(col("run_id") == run_id).count()
        )
        summary.completed = True
    finally:
        summary_columns = {name: lit(value) for name, value in asdict(summary).items()}
        mart.record(
            pages.sparkSession.range(1, numPartitions=1).withColumns(summary_columns)
        )


def _as_file_postings(records: DataFrame, run_date: date | None) -> DataFrame:
    return records.withColumns(
        {
            "file_name": col("keyword_slug"),
            "run_date": lit(run_date).cast("date"),
            "status": lit("ok"),
        }
    ).withColumnRenamed("place", "job_no")


def backfill_runs(
    files: DataFrame, mart: Mart, rules: LoadRules | None = None
) -> DataFrame:
    """Backfill from raw files, treating each ``run_date`` as one run, and return a summary per run.

    All runs are processed in a single batch. The staging state after each run is that run's latest posting per keyword
    and job, and the load keeps the earliest valid one of those, so one upsert and one load cover any number of runs.
    Runs that fail the quality gate are skipped and do not block later runs.
    """
    postings = materialize(explode_postings(files))
    verdicts = run_posting_quality_gate(
        postings, f"{mart.runs_dir}/backlog_gate"
    ).verdicts
    passed_runs = verdicts.filter("passed").select("run_date")
    passed_postings = join_lookup(
        postings.filter(col("job_no").isNotNull()),
        passed_runs,
        ["run_date"],
        spread_by="file_name",
    )
    cleaned = materialize(
        clean_postings(passed_postings, "run_date", backfill_arrival_key())
    )

    slug = keyword_slug(col("keyword"))
    latest_per_run = (
        filter_with_job_id(cleaned)
        .groupBy("run_date", slug, "job_id")
        .agg(
            F.min("arrival").alias("arrival"),
            max_by(struct(*STAGED_POSTING), "arrival").alias("last"),
        )
        .select("run_date", "arrival", "last.*")
    )
    run_concurrently(
        files.sparkSession,
        lambda: mart.staging.upsert(cleaned),
        lambda: load_warehouse(
            mart.warehouse, latest_per_run, _backfill_run_id(), rules
        ),
    )

    published_counts = passed_postings.groupBy("run_date").agg(
        count("*").alias("published")
    )
    staging_counts = cleaned.groupBy("run_date").agg(
        count("*").alias("cleaned"), count_distinct(slug).alias("staging_files")
    )
    loaded_counts = (
        mart.warehouse.table(FACT)
        .groupBy("run_id")
        .agg(count("*").alias("warehouse_loaded"))
    )
    summaries = materialize(
        verdicts.withColumn("run_id", _backfill_run_id())
        .join(published_counts, "run_date", "left")
        .join(staging_counts, "run_date", "left")
        .join(loaded_counts, "run_id", "left")
        .fillna(0)
        .withColumn("completed", col("passed"))
        .withColumn(
            "transport", when(col("passed"), DIRECT).otherwise(_RunSummary.transport)
        )
        .select(*SUMMARY_COLUMNS)
    )
    mart.record(summaries)
    return summaries


def _backfill_run_id() -> Column:
    return concat(lit("backlog_"), col("run_date").cast("string"))
