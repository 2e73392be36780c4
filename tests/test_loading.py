"""Tests for warehouse initialization, loading, crash recovery and retention."""

import uuid
from datetime import date, datetime, timedelta, timezone

import pytest

from jobmart.functions.arrival import legacy_arrival_key
from jobmart.operators import audit, dashboard, market
from jobmart.operators.star_rows import LoadRules, with_validation_errors
from jobmart.plans import dimensions, loading, reporting, retention
from jobmart.queries import dashboard as dashboard_queries
from jobmart.queries.inputs import RULES, staged_postings, create_scratch_warehouse
from jobmart.schemas import BRIDGE, FACT, STAR_TABLES
from jobmart.sources.warehouse import Warehouse
from tests.support import (
    fail_once,
    make_df,
    append_parquet_file,
    settings,
    make_staged_posting,
    collect_tuples,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def load(warehouse, *rows, run_id="run", rules=RULES):
    batch_df = make_df(warehouse.spark, "staged_postings", rows).withColumn(
        "arrival", legacy_arrival_key()
    )
    return loading.load_warehouse(warehouse, batch_df, run_id, rules)


def append_rows(warehouse, table, *rows):
    warehouse.append(table, make_df(warehouse.spark, table, rows))


def count_table_rows(warehouse):
    return {name: warehouse.table(name).count() for name in STAR_TABLES}


def get_integrity_violations(warehouse):
    return collect_tuples(
        audit.audit_key_constraints(warehouse).filter("violations > 0"),
        "table_name",
        "column_names",
        "violations",
    )


def test_validation_rules(spark):
    cases = [
        (
            {
                "job_id": "🚀" * 255,
                "title": "x" * 999,
                "skills": [None, " " * 9 + "é" * 100],
                "days_ago": -32768,
            },
            [],
        ),
        (
            {
                "company": None,
                "skills": None,
                "experience_label": "0032767 years ٩٩٩٩٩٩",
                "scraped_at": "never",
            },
            [],
        ),
        ({"job_id": "", "title": None}, [("job_id", "missing"), ("title", "missing")]),
        (
            {"job_id": "x" * 256, "skills": ["x" * 101]},
            [("job_id", "too_long"), ("skills", "too_long")],
        ),
        ({"experience_label": "9" * 101}, [("experience_label", "too_long")]),
        ({"experience_label": "1-32768 years"}, [("experience_label", "out_of_range")]),
        ({"skills_count": 32768}, [("skills_count", "out_of_range")]),
    ]
    df = make_df(
        spark,
        "staged_postings",
        [make_staged_posting(i, "a") | fields for i, (fields, _) in enumerate(cases)],
    )
    assert collect_tuples(with_validation_errors(df), "staged_id", "problems") == [
        (i, case[1]) for i, case in enumerate(cases)
    ]


def test_first_valid_row_per_job_is_loaded_and_never_updated(warehouse):
    first_load = load(
        warehouse,
        make_staged_posting(1, "a", title=None, company="Rejected"),
        make_staged_posting(
            2, "a", title="t" * 300, skills=[" Go", "go", None, ""], scraped_at="never"
        ),
        make_staged_posting(
            3, "a", keyword="other", company="Only On A Duplicate", skills=["unlinked"]
        ),
    )
    load(
        warehouse,
        make_staged_posting(0, "a", title="Changed"),
        make_staged_posting(1, "b", company="", skills=None),
        run_id="later",
    )

    postings_df = market.denormalize_postings(warehouse)
    assert collect_tuples(
        postings_df, "job_id", "title", "company_name", "full_date", "skills", "run_id"
    ) == [
        ("a", "t" * 255, "Acme", RULES.load_date, ["go"], "run"),
        ("b", "Data Engineer", "Unknown", date(2026, 1, 11), [], "later"),
    ]
    assert collect_tuples(first_load.counters()) == [
        ("data_engineer", 2, 1, 0, 1),
        ("other", 1, 0, 1, 0),
    ]
    assert collect_tuples(first_load.quarantine(), "staged_id", "company") == [
        (1, "Rejected")
    ]
    unused_df = audit.find_unused_members(warehouse).filter(
        "table_name <> 'dim_experience'"
    )
    assert collect_tuples(unused_df, "member_name") == [("Only On A Duplicate",)]


def test_surrogate_keys_are_unique_without_broadcast_and_reload_is_idempotent(
    spark, data_dir
):
    warehouse = create_scratch_warehouse(spark, data_dir)
    initial_violations = get_integrity_violations(warehouse)
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    with settings(spark, shuffle_conf):
        first_load = loading.load_warehouse(
            warehouse, staged_postings(spark, data_dir), "run", RULES
        )
    counts_after_first_load = count_table_rows(warehouse)
    loading.load_warehouse(warehouse, staged_postings(spark, data_dir), "again", RULES)

    assert count_table_rows(warehouse) == counts_after_first_load
    assert get_integrity_violations(warehouse) == initial_violations
    resolved_df = loading.inserted_postings(warehouse).dropna(
        subset=["company_name", "city", "label", "full_date"]
    )
    assert resolved_df.count() == first_load.new_jobs.count() > 0


def test_new_rows_do_not_reuse_orphaned_foreign_keys(warehouse):
    append_rows(
        warehouse,
        FACT,
        {"posting_id": 1, "job_id": "old", "title": "Old", "company_id": 1},
    )
    append_rows(warehouse, BRIDGE, {"posting_id": 2, "skill_id": 1})
    load(warehouse, make_staged_posting(1, "new"))
    assert get_integrity_violations(warehouse) == [
        (BRIDGE, "posting_id", 1),
        (BRIDGE, "skill_id", 1),
        (FACT, "company_id", 1),
    ]


@pytest.mark.parametrize(
    ("table", "after"),
    [("dim_company", True), (FACT, False), (BRIDGE, False), (BRIDGE, True)],
)
def test_next_load_recovers_from_partial_failure(warehouse, monkeypatch, table, after):
    def adds_rows_to_table(_, name, df, *args):
        return name == table and not df.isEmpty()

    fail_once(monkeypatch, Warehouse, "append", after, when=adds_rows_to_table)
    with pytest.raises(RuntimeError, match="staged crash"):
        load(warehouse, make_staged_posting(1, "a"))

    load(
        warehouse,
        make_staged_posting(1, "a"),
        make_staged_posting(2, "b", skills=["go"]),
        run_id="another",
    )

    assert collect_tuples(
        market.denormalize_postings(warehouse), "job_id", "skills"
    ) == [("a", ["python", "sql"]), ("b", ["go"])]
    assert [warehouse.table(name).count() for name in (BRIDGE, "dim_company")] == [3, 1]


def test_temporary_files_from_failed_write_are_not_committed(warehouse, tmp_path):
    stale_task_dir = (
        tmp_path
        / "warehouse"
        / f"{BRIDGE}.parquet"
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
    )
    append_parquet_file(stale_task_dir, BRIDGE, [{"posting_id": 1, "skill_id": 1}])
    append_rows(warehouse, BRIDGE, {"posting_id": 2, "skill_id": 2})
    assert collect_tuples(warehouse.table(BRIDGE)) == [(2, 2)]


def test_levels_are_inferred_when_standard_labels_are_disabled(warehouse):
    rows = [
        make_staged_posting(1, "a", experience_label="2 years"),
        make_staged_posting(2, "b", experience_label="1-7 years"),
    ]
    load(warehouse, *rows, rules=LoadRules(standard_labels=False))
    assert collect_tuples(warehouse.table("dim_experience"), "label", "level") == [
        ("1-7 years", "entry"),
        ("2 years", "mid"),
    ]


def test_views_reflect_each_load_and_refresh_overwrites_published_tables(
    spark, tmp_path
):
    database = f"test_{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"), database)

    def refresh_and_get_top_skills():
        report_df = reporting.refresh_dashboard(
            warehouse, str(tmp_path / "dashboard"), f"{database}_published"
        )
        assert {
            excluded_count
            for (excluded_count,) in collect_tuples(report_df, "left_out")
        } == {0}
        published_df = spark.table(f"{database}_published.top_skills")
        assert collect_tuples(published_df) == collect_tuples(
            spark.table(f"{database}.vw_top_skills")
        )
        return collect_tuples(spark.table(f"{database}.vw_top_skills"))

    dimensions.init_warehouse(warehouse)
    assert refresh_and_get_top_skills() == []
    assert collect_tuples(dashboard.compute_summary_metrics(warehouse)) == [
        (0, 0, 0, 0, None, None, None, None)
    ]

    load(
        warehouse,
        make_staged_posting(1, "a"),
        make_staged_posting(2, "b", skills=["sql"]),
    )
    assert refresh_and_get_top_skills() == [("python", 1, 33.33), ("sql", 2, 66.67)]
    assert warehouse.table("dim_experience").count() == 31


def test_views_are_sorted(spark, data_dir):
    def collect_column(query, name):
        return query(spark, data_dir).toArrow()[name].to_pylist()

    for ranking in (
        dashboard_queries.top_skills,
        dashboard_queries.jobs_by_city,
        dashboard_queries.top_companies,
    ):
        counts = collect_column(ranking, "job_count")
        assert counts == sorted(counts, reverse=True)
    min_years = collect_column(dashboard_queries.jobs_by_experience, "min_years")
    dates = collect_column(dashboard_queries.daily_trend, "full_date")
    assert min_years == sorted(
        min_years, key=lambda years: (years is None, years)
    ) and dates == sorted(dates)


def test_purge_deletes_expired_fact_and_bridge_rows_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    cutoff = datetime(2025, 9, 1, tzinfo=timezone.utc)
    database = f"test_{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, str(tmp_path), database)
    loaded_at_by_id = {1: cutoff - timedelta(microseconds=1), 2: cutoff, 3: None}
    append_rows(
        warehouse,
        FACT,
        *[{"posting_id": key, "loaded_at": ts} for key, ts in loaded_at_by_id.items()],
    )
    append_rows(
        warehouse, BRIDGE, *[{"posting_id": key, "skill_id": 7} for key in (1, 2, 3, 4)]
    )
    dimensions.init_warehouse(warehouse)

    fail_once(
        monkeypatch, Warehouse, "append", when=lambda _, name, *args: name == BRIDGE
    )
    with pytest.raises(RuntimeError, match="staged crash"):
        retention.purge_old_postings(warehouse, cutoff)
    assert (
        spark.table(f"{database}.{FACT}").count() == warehouse.table(FACT).count() == 3
    )
    assert retention.purge_old_postings(warehouse, cutoff) == [
        warehouse.path(FACT),
        warehouse.path(BRIDGE),
    ]

    assert collect_tuples(spark.table(f"{database}.{FACT}"), "posting_id") == [
        (2,),
        (3,),
    ]
    assert collect_tuples(warehouse.table(BRIDGE), "posting_id") == [(2,), (3,), (4,)]
    assert retention.purge_old_postings(warehouse, cutoff) == []


def test_purging_whole_days_writes_no_data_files_and_is_visible_to_later_loads(
    spark, tmp_path
):
    database = f"test_{uuid.uuid4().hex}"
    load(Warehouse(spark, str(tmp_path), database), make_staged_posting(1, "purged"))
    files_before_purge = set(tmp_path.rglob("part-*"))

    retention.purge_old_postings(
        Warehouse(spark, str(tmp_path)), datetime.now(timezone.utc) + timedelta(days=1)
    )
    assert set(tmp_path.rglob("part-*")) == files_before_purge
    load(
        Warehouse(spark, str(tmp_path), database),
        make_staged_posting(1, "new", skills=["go"]),
    )

    assert collect_tuples(
        market.denormalize_postings(Warehouse(spark, str(tmp_path))), "job_id", "skills"
    ) == [("new", ["go"])]
    assert collect_tuples(spark.table(f"{database}.{FACT}"), "job_id") == [("new",)]
    assert collect_tuples(spark.table(f"{database}.vw_top_skills")) == [
        ("go", 1, 100.0)
    ]
