"""End-to-end tests for pipeline runs through the library API and the CLI."""

import duckdb
import pytest

from jobmart import cli
from jobmart.operators.market import denormalize_postings
from jobmart.plans import runs
from jobmart.plans.validation import GateFailure
from jobmart.queries import runs as queries
from jobmart.queries.common_sql import IS_LOADABLE
from jobmart.queries.stores_sql import MERGED_STAGING
from jobmart.schemas import FACT, TABLES
from jobmart.sources.topic import FolderTopic, KafkaTopic
from tests import page_model
from tests.support import (
    BASE_DATE,
    make_arrow_table,
    make_card,
    fail_once,
    make_df,
    append_parquet_file,
    make_page,
    make_posting,
    make_raw_file,
    collect_tuples,
)

METRIC_COLUMNS = (
    "completed",
    "raw_jobs",
    "published",
    "cleaned",
    "staging_files",
    "transport",
    "warehouse_loaded",
)

PAGES = [
    make_page(1, make_card("a") + make_card("b") + make_card("")),
    make_page(2, make_card("past the limit"), page_no=4),
    make_page(
        3,
        make_card("a") + make_card("unloadable", company="x" * 300),
        scrape_id=2,
        keyword="other",
    ),
]


@pytest.fixture
def mart(spark, tmp_path):
    return runs.Mart.under(spark, str(tmp_path / "mart"))


def test_daily_run_matches_reference_model(spark, data_dir, database, modelled_pages):
    records_by_slug = page_model.build_raw_records(modelled_pages, 3)
    raw_records = [
        record
        for slug_records in records_by_slug.values()
        for record in slug_records.values()
    ]
    with duckdb.connect() as connection:
        indexed_records = [
            record | {"arrival_id": i} for i, record in enumerate(raw_records)
        ]
        connection.register(
            "raw_postings", make_arrow_table(TABLES["raw_postings"], indexed_records)
        )
        connection.register(
            "staged_postings", database.sql("FROM staged_postings").to_arrow_table()
        )
        loadable_keys = connection.sql(
            f"SELECT keyword_slug, job_id FROM ({MERGED_STAGING}) WHERE {IS_LOADABLE}"
        ).fetchall()
    existing_job_ids = {
        job_id for (job_id,) in database.sql(f"SELECT job_id FROM {FACT}").fetchall()
    }
    new_job_ids = {
        job_id for slug, job_id in loadable_keys if slug in records_by_slug
    } - existing_job_ids
    latest_run_date = max(page["run_date"] for page in modelled_pages)

    expected = (
        latest_run_date,
        len(raw_records),
        len(raw_records),
        len(raw_records),
        len(records_by_slug),
        "folder",
        len(new_job_ids),
    )
    assert collect_tuples(queries.daily_run(spark, data_dir)) == [expected]


def test_failed_run_writes_summary_and_retry_is_idempotent(
    spark, mart, tmp_path, monkeypatch
):
    pages_df = make_df(spark, "result_pages", PAGES)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    run_id = "scheduled 2026-01-11T06:00:00+00:00"

    fail_once(monkeypatch, runs, "load_warehouse")
    with pytest.raises(RuntimeError, match="staged crash"):
        runs.run_daily_pipeline(pages_df, mart, run_id, topic=topic)
    assert collect_tuples(mart.summaries(), *METRIC_COLUMNS) == [
        (False, 5, 5, 5, 2, "folder", 0)
    ]
    runs.run_daily_pipeline(pages_df, mart, run_id, topic=topic)

    assert collect_tuples(mart.summaries(), "run_id", *METRIC_COLUMNS) == [
        (run_id, True, 5, 5, 5, 2, "folder", 2)
    ]
    assert topic.read().count() == 5 and mart.staging.read().count() == 4
    assert collect_tuples(
        denormalize_postings(mart.warehouse),
        "job_id",
        "keyword",
        "city",
        "level",
        "skills",
    ) == [
        (job_id, "data engineer", "Cairo", "mid", ["python", "sql"]) for job_id in "ab"
    ]


def test_run_falls_back_to_direct_transport_when_broker_is_unreachable(spark, mart):
    runs.run_daily_pipeline(
        make_df(spark, "result_pages", PAGES),
        mart,
        "run",
        topic=KafkaTopic(spark, "broker.invalid:9092"),
    )
    assert collect_tuples(mart.summaries(), *METRIC_COLUMNS) == [
        (True, 5, 5, 5, 2, "direct", 2)
    ]


@pytest.mark.parametrize(
    "pages",
    [
        [*PAGES, make_page(9, make_card("z", title=""), scrape_id=9, keyword="bad")],
        [make_page(1, None)],
    ],
)
def test_quality_gate_failure_prevents_publishing(spark, mart, tmp_path, pages):
    with pytest.raises(GateFailure):
        topic = FolderTopic(spark, str(tmp_path / "topic"))
        runs.run_daily_pipeline(
            make_df(spark, "result_pages", pages), mart, "run", topic=topic
        )

    assert collect_tuples(mart.summaries(), "run_date", *METRIC_COLUMNS) == [
        (BASE_DATE, False, 0, 0, 0, 0, "unknown", 0)
    ]
    assert not (tmp_path / "topic").exists() and mart.staging.read().isEmpty()


def test_backfill_loads_staging_state_as_of_each_run(spark, mart):
    oversized_company = {"company": "x" * 300}
    files = [
        make_raw_file(
            "z",
            [
                make_posting("a", title="Overwritten in its run"),
                make_posting("b"),
                make_posting("a", title="First run"),
            ],
        ),
        make_raw_file(
            "zz",
            [make_posting("b", **oversized_company), make_posting("", keyword="other")],
        ),
        make_raw_file("good in a failed run", [make_posting("never")], day=1),
        make_raw_file("empty", [], day=1),
        make_raw_file(
            "a",
            [
                make_posting("a", title="Third run"),
                make_posting("b", title="Third run"),
            ],
            day=2,
        ),
        make_raw_file("gone", [], day=3) | {"body": None},
    ]

    summaries_df = runs.backfill_runs(make_df(spark, "raw_files", files), mart)

    summary_rows = collect_tuples(
        summaries_df,
        "run_date",
        "passed",
        "raw_jobs",
        "staging_files",
        "warehouse_loaded",
    )
    metrics = [row[1:] for row in summary_rows]
    assert metrics == [
        (True, 5, 2, 1),
        (False, 0, 0, 0),
        (True, 2, 1, 1),
        (True, 0, 0, 0),
    ]
    assert collect_tuples(mart.summaries()) == collect_tuples(summaries_df)
    assert collect_tuples(mart.staging.read(), "job_id", "title") == [
        ("a", "Third run"),
        ("b", "Third run"),
    ]
    assert collect_tuples(mart.warehouse.table(FACT), "job_id", "title", "run_id") == [
        ("a", "First run", "backlog_2026-01-11"),
        ("b", "Third run", "backlog_2026-01-13"),
    ]


def test_cli_runs_each_stage_from_scrape_to_dashboard(spark, tmp_path, capsys):
    def run_cli(command):
        return cli.main(command.replace("@", f"{tmp_path}/").split(), spark)

    append_parquet_file(tmp_path / "pages", "result_pages", PAGES)
    assert (
        run_cli("gate --files @files --output @reports")
        == run_cli("load --mart @mart")
        == 1
    )
    for command in (
        "scrape --pages @pages --mart @mart --page-limit 3",
        "export-json --mart @mart --store raw --output @files",
        "gate --files @files --output @reports",
        "publish --files @files --topic @topic --output @reports",
        "consume --topic @topic --mart @mart",
        "load --mart @mart --database command_line",
    ):
        assert run_cli(command) == 0
    capsys.readouterr()

    assert run_cli("query dashboard.jobs_by_city --data-dir @mart/warehouse") == 0
    assert "|Cairo|2 " in capsys.readouterr().out
