"""Jobs that unpack, profile and validate raw files. ``path`` accepts anything that ``read_raw_files`` does."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, when

from jobmart.operators import file_quality
from jobmart.schemas import RAW_POSTING
from jobmart.session import run_concurrently
from jobmart.sources.raw_files import explode_postings, read_raw_files
from jobmart.sources.scratch import materialize
from jobmart.sources.tables import save, save_report

MAX_FAILURES_IN_MESSAGE = 10


class GateFailure(Exception):
    """Raised when raw files fail the quality gate."""


@dataclass(frozen=True)
class QualityGateResult:
    """Quality gate output: validation failures per file and a pass/fail result per run."""

    failures: DataFrame
    verdicts: DataFrame

    def enforce(self) -> int:
        """Return the number of accepted postings. Raises ``GateFailure`` if a run failed or no files were listed."""
        all_passed, posting_count = self.verdicts.agg(
            bool_and("passed"), F.sum("raw_jobs")
        ).first()
        if all_passed is None:
            raise GateFailure("No raw files were listed.")
        if not all_passed:
            first_failures = self.failures.orderBy("file_name", "problem").head(
                MAX_FAILURES_IN_MESSAGE
            )
            examples = ", ".join(
                f"{failure.file_name} ({failure.problem})" for failure in first_failures
            )
            raise GateFailure(
                f"{self.failures.count()} checks failed, among them: {examples}"
            )
        return posting_count


def unpack_raw_files(
    spark: SparkSession, path: str | Sequence[str], output_dir: str
) -> DataFrame:
    """Return every posting with its source file and position in that file.

    Writes ``unpacked`` in a single pass, partitioned by file status, so unreadable files are isolated in their own
    partition with their raw text.
    """
    rows = save(
        explode_postings(read_raw_files(spark, path)),
        f"{output_dir}/unpacked",
        partition_by=["status"],
    )
    return rows.filter(col("status") == "ok").select(
        "file_name", "job_no", "file_keyword", *RAW_POSTING
    )


def validate_raw_files(
    spark: SparkSession, path: str | Sequence[str], report_dir: str
) -> DataFrame:
    """Write and return ``quality_report``: one row per file, valid or not, with its most frequent values."""
    postings = materialize(
        explode_postings(read_raw_files(spark, path), absent=file_quality.RANKED_FIELDS)
    )
    report = file_quality.build_quality_report(postings).join(
        file_quality.collect_top_values(postings), "file_name", "left"
    )
    return save_report(report, f"{report_dir}/quality_report")


def run_file_quality_gate(
    spark: SparkSession,
    path: str | Sequence[str],
    report_dir: str,
    run_date: date | None = None,
) -> QualityGateResult:
    """Validate every file and write the reports. Call ``enforce`` on the result to abort a failed run."""
    return run_posting_quality_gate(
        explode_postings(
            read_raw_files(spark, path, run_date), file_quality.CRITICAL_FIELDS
        ),
        report_dir,
    )


def run_posting_quality_gate(postings: DataFrame, report_dir: str) -> QualityGateResult:
    """Validate rows with the ``explode_postings`` schema; write ``gate_failures`` and ``gate_verdicts``."""
    file_results = materialize(file_quality.validate_files(postings))
    raw_jobs = when(col("passed"), col("postings")).otherwise(0)
    verdicts = file_quality.summarize_run_validation(file_results).withColumn(
        "raw_jobs", raw_jobs
    )
    return QualityGateResult(
        *run_concurrently(
            postings.sparkSession,
            lambda: save_report(
                file_quality.explode_validation_failures(file_results),
                f"{report_dir}/gate_failures",
            ),
            lambda: save_report(verdicts, f"{report_dir}/gate_verdicts"),
        )
    )
