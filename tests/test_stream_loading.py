"""Tests for streaming loads into a populated warehouse: surrogate key assignment and table scan counts."""

import pytest

from jobmart.plans.loading import inserted_postings
from jobmart.queries.inputs import RULES
from jobmart.schemas import BRIDGE, COMPANY, DATE, FACT, LOCATION, SKILL
from jobmart.sources.topic import FolderTopic
from jobmart.sources.warehouse import Warehouse
from jobmart.streaming.facts import load_facts
from tests.support import (
    make_message,
    make_df,
    append_parquet_file,
    make_posting,
    get_pushed_filters,
    record_calls,
    settings,
    collect_tuples,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a star schema with no commit logs, seeded with synthetic null, negative and orphaned keys."""
    rows_by_table = {
        FACT: [
            {"posting_id": 7, "job_id": "old", "company_id": 500},
            {"posting_id": 8, "job_id": "bare"},
        ],
        BRIDGE: [{"posting_id": 900, "skill_id": 300}] * 2
        + [{"posting_id": None, "skill_id": None}],
        COMPANY.table: [{"company_id": 3, "company_name": "Acme"}],
        LOCATION.table: [{"location_id": -4, "city": "Giza", "location_raw": "Giza"}],
        SKILL.table: [{"skill_id": 400, "skill_name": "sql"}],
    }
    seeded_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for table, rows in rows_by_table.items():
        seeded_warehouse.append(table, make_df(spark, table, rows))
    return seeded_warehouse


@pytest.fixture
def stream(spark, tmp_path, warehouse):
    def publish_and_load(*messages):
        append_parquet_file(tmp_path / "topic", "topic_messages", messages)
        load_facts(
            FolderTopic(spark, str(tmp_path / "topic")),
            warehouse,
            str(tmp_path / "job"),
            RULES,
        )

    return publish_and_load


def test_id_high_water_marks_include_orphaned_keys_and_never_decrease(warehouse):
    warehouse.create_tables()
    warehouse.use_ids(SKILL.table, 1000)
    warehouse.note_highest_ids()

    expected = {
        FACT: 900,
        COMPANY.table: 500,
        LOCATION.table: 0,
        DATE.table: 0,
        SKILL.table: 1000,
    }
    assert {table: warehouse.highest_id(table) for table in expected} == expected


def test_load_avoids_redundant_fact_and_bridge_scans(
    spark, warehouse, stream, monkeypatch
):
    table_calls = record_calls(monkeypatch, Warehouse, "table")
    payloads = [
        make_posting("old"),
        make_posting("new", company=None),
        make_posting("new"),
        make_posting(None),
        None,
        "",
    ]
    stream(
        *[make_message(offset, payload) for offset, payload in enumerate(payloads)] * 2
    )
    scanned_tables = [name for _, name in table_calls]

    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with settings(spark, no_broadcast_conf):
        inserted_df = inserted_postings(warehouse)
        actual_df = inserted_df.selectExpr(
            "job_id", "posting_id > 900", "company_name", "city", "skills"
        )
        assert collect_tuples(actual_df) == [
            ("new", True, "Unknown", "Cairo", ["python", "sql"])
        ]
        pushed_filters = [
            filters
            for location, filters in get_pushed_filters(inserted_df)
            if FACT in location or BRIDGE in location
        ]

    # Both tables are scanned for their max IDs, and the fact table once more to find existing jobs.
    assert (scanned_tables.count(FACT), scanned_tables.count(BRIDGE)) == (2, 1)
    assert pushed_filters and all(
        "GreaterThanOrEqual(posting_id" in filters for filters in pushed_filters
    )


def test_existing_jobs_are_not_reinserted(warehouse, stream):
    stream(make_message(0, make_posting("old")))
    assert collect_tuples(inserted_postings(warehouse), "job_id") == []
