"""Tests for streaming jobs with out-of-order input, multiple micro-batches, redeliveries, crashes and restarts."""

import random
from functools import partial

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, udf

from jobmart.functions.arrival import extract_partition_and_offset
from jobmart.operators.merge import merged_observation_count
from jobmart.operators.messages import clean_messages
from jobmart.plans.loading import inserted_postings
from jobmart.queries import topic_sql
from jobmart.queries.inputs import RULES
from jobmart.schemas import FACT, TABLES
from jobmart.sources import keyword_store
from jobmart.sources.keyword_store import KeywordStore, staging_store
from jobmart.sources.topic import FolderTopic
from jobmart.sources.warehouse import Warehouse
from jobmart.streaming import consumer, facts, monitors
from jobmart.streaming.batches import BatchTable
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_message,
    fail_once,
    append_parquet_file,
    make_posting,
    get_pushed_filters,
    make_raw_file,
    record_calls,
    collect_tuples,
)

# Synthetic payloads that cannot be decoded into a posting.
UNDECODABLE_PAYLOADS = [None, "", '{"job_id": "cut', "[]"]


@pytest.fixture(scope="module")
def parts():
    rng = random.Random(7)
    choice = rng.choice
    payloads = [
        make_posting(
            choice([None, "", 5, *"abcdefgh"]),
            title=f"Title {i}",
            keyword=choice(["one", "two", None]),
            company=choice(["Acme", "Acme", "x" * 300]),
            skills=choice([[f"Only {i}", " Go"], ["go", "SQL", 1], "no list"]),
            scraped_at=choice(["2026-01-10T23:30:00-05:00", "2026-01-12", "never"]),
        )
        for i in range(60)
    ]
    messages = [
        make_message(i, payload, i % 3, minute=i // 2 * 90)
        for i, payload in enumerate(UNDECODABLE_PAYLOADS + payloads)
    ]
    deliveries = messages + rng.sample(messages, 20)
    rng.shuffle(deliveries)
    return [deliveries[start::3] for start in range(3)]


@pytest.fixture
def assert_equals_sql(spark, parts):
    def assert_matches(actual_df, sql):
        with duckdb.connect() as connection:
            for table, columns in TABLES.items():
                connection.register(
                    table,
                    make_arrow_table(
                        columns, sum(parts, []) if table == "topic_messages" else []
                    ),
                )
            expected = connection.sql(sql).to_arrow_table()
        assert expected.num_rows > 0
        assert_same_rows(actual_df.select(*expected.column_names).toArrow(), expected)

    return assert_matches


@pytest.fixture
def run_interrupted(spark, parts, tmp_path, monkeypatch):
    """Return a runner that takes a streaming job through a crash and recovery.

    The runner publishes two batches and injects a failure after the second call to the patched
    method completes. It then restarts the job, publishes the last batch and runs the job again.
    """

    def run_with_restart(job, patch_target, method_name):
        topic = FolderTopic(spark, str(tmp_path / "topic"), max_files_per_batch=1)
        job_dir = str(tmp_path / "job")
        for batch in parts[:2]:
            append_parquet_file(tmp_path / "topic", "topic_messages", batch)
        call_counter = iter(range(1000))
        fail_once(
            monkeypatch,
            patch_target,
            method_name,
            after=True,
            when=lambda *args, **kwargs: next(call_counter) == 1,
        )
        with pytest.raises(StreamingQueryException, match="staged crash"):
            job(topic, job_dir)
        job(topic, job_dir)
        append_parquet_file(tmp_path / "topic", "topic_messages", parts[2])
        return job(topic, job_dir)

    return run_with_restart


def test_consumer_applies_each_message_exactly_once(
    spark, tmp_path, run_interrupted, assert_equals_sql
):
    store = staging_store(spark, str(tmp_path / "staging"))

    def consume(topic, job_dir):
        consumer.StagingConsumer(topic, store, job_dir).consume()

    run_interrupted(consume, KeywordStore, "upsert")

    assert_equals_sql(store.read(), topic_sql.STAGING_AFTER_CONSUMING)
    valid_count_sql = f"SELECT count(*) AS applied FROM ({topic_sql.DECODED_MESSAGES}) WHERE job_id <> ''"
    assert_equals_sql(
        store.read().agg(F.sum(merged_observation_count()).alias("applied")),
        valid_count_sql,
    )
    assert_equals_sql(
        store.counters().selectExpr("sum(appended_count + updated_count) AS applied"),
        valid_count_sql,
    )
    dead_letters_df = consumer.dead_letter_table(spark, str(tmp_path / "job")).read()
    assert collect_tuples(dead_letters_df, "message_offset", "payload") == list(
        enumerate(UNDECODABLE_PAYLOADS)
    )


def test_restarted_consumer_cleans_each_message_once(spark, tmp_path, monkeypatch):
    # Use a session that has not parsed any JSON yet to simulate a newly started consumer.
    session = spark.newSession()
    cleaned_count = spark.sparkContext.accumulator(0)
    topic = FolderTopic(session, str(tmp_path / "topic"))
    store = staging_store(session, str(tmp_path / "staging"))

    @udf("string")
    def count_cleaned_row(job_id):
        cleaned_count.add(1)
        return job_id

    def publish_and_consume(*deliveries):
        append_parquet_file(tmp_path / "topic", "topic_messages", deliveries)
        consumer.StagingConsumer(topic, store, str(tmp_path / "job")).consume()

    monkeypatch.setattr(
        consumer,
        "clean_messages",
        lambda messages: clean_messages(messages).withColumn(
            "job_id", count_cleaned_row("job_id")
        ),
    )
    publish_and_consume(
        make_message(0, make_posting("a")),
        make_message(0, make_posting("a")),
        make_message(1, None),
        make_message(2, make_posting(None)),
    )
    pre_restart_counts_df = consumer.count_applied_messages(store)
    # Synthetic payload with a duplicate job_id key.
    duplicate_key_payload = '{"job_id": "x", "job_id": "b", "keyword": null}'
    publish_and_consume(
        make_message(0, make_posting("a")),
        make_message(3, make_posting("a")),
        make_message(4, duplicate_key_payload),
        make_message(5, make_posting("")),
    )

    reconciliation_df = consumer.reconcile_restart(store, pre_restart_counts_df)
    assert collect_tuples(reconciliation_df) == [
        ("data_engineer", "a", 1, 1, 0, 3),
        ("unknown", "b", 0, 1, 0, 4),
    ]
    assert cleaned_count.value == 6


def test_applied_counts_are_read_in_place_and_unaffected_by_later_batches(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    store = staging_store(spark, str(tmp_path / "staging"))
    snapshots = []
    for offset in range(2):
        snapshots.append(consumer.count_applied_messages(store))
        append_parquet_file(
            tmp_path / "topic",
            "topic_messages",
            [make_message(offset, make_posting("a"))],
        )
        consumer.StagingConsumer(topic, store, str(tmp_path / "job")).consume()
    materialize_calls = record_calls(monkeypatch, keyword_store, "materialize")
    snapshots.append(consumer.count_applied_messages(store))

    assert [
        collect_tuples(snapshot_df, "job_id", "applied") for snapshot_df in snapshots
    ] == [[], [("a", 1)], [("a", 2)]]
    [(superseded_df,)] = materialize_calls
    [(_, filters)] = get_pushed_filters(superseded_df)
    assert "IsNotNull(replaces)" in filters
    assert all(store.folder in path for path in snapshots[1].inputFiles())


def test_each_message_is_written_to_exactly_one_cleaned_batch(
    spark, tmp_path, run_interrupted, assert_equals_sql
):
    cleaned_df = run_interrupted(consumer.clean_to_batches, BatchTable, "write")

    assert_equals_sql(cleaned_df, topic_sql.CLEANED_MESSAGES)
    manifest = collect_tuples(
        spark.read.parquet(str(tmp_path / "job" / "manifest")), "batch_no", "job_count"
    )
    assert (
        manifest == collect_tuples(cleaned_df.groupBy("batch_no").count())
        and len(manifest) == 3
    )


def test_progress_counts_redeliveries_across_batches(
    spark, tmp_path, parts, run_interrupted, assert_equals_sql
):
    assert_equals_sql(
        run_interrupted(monitors.track_progress, BatchTable, "write"),
        topic_sql.PARTITION_PROGRESS,
    )
    consumed_df = spark.read.parquet(str(tmp_path / "job" / "consumed"))
    assert collect_tuples(consumed_df, "batch_no", "rows") == list(
        enumerate(map(len, parts))
    )


def test_daily_scrapes_count_late_messages(run_interrupted, assert_equals_sql):
    assert_equals_sql(
        run_interrupted(monitors.track_daily_scrapes, BatchTable, "write"),
        topic_sql.DAILY_SCRAPES,
    )


def test_skill_demand_retracts_superseded_skills(run_interrupted, assert_equals_sql):
    track_demand = partial(monitors.track_skill_demand, compact_every=2)
    assert_equals_sql(
        run_interrupted(track_demand, BatchTable, "write"),
        topic_sql.CURRENT_SKILL_DEMAND,
    )


def test_fact_load_uses_earliest_message_across_batches(
    spark, tmp_path, parts, monkeypatch, assert_equals_sql
):
    for batch in parts:
        append_parquet_file(tmp_path / "topic", "topic_messages", batch)
    topic = FolderTopic(spark, str(tmp_path / "topic"), max_files_per_batch=1)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    fail_once(monkeypatch, facts, "complete_load", after=True)
    with pytest.raises(StreamingQueryException, match="staged crash"):
        facts.load_facts(topic, warehouse, str(tmp_path / "job"), RULES)
    facts.load_facts(topic, warehouse, str(tmp_path / "job"), RULES)

    assert_equals_sql(
        inserted_postings(warehouse).select(
            "*", *extract_partition_and_offset(col("arrival"))
        ),
        topic_sql.STREAMED_FACTS,
    )

    for processed_file in (tmp_path / "topic").iterdir():
        processed_file.write_text(
            "corrupted for the test, since a restart must not read it again"
        )
    append_parquet_file(
        tmp_path / "topic", "topic_messages", [make_message(999, make_posting("late"))]
    )
    facts.load_facts(topic, warehouse, str(tmp_path / "job"), RULES)
    assert ("late",) in collect_tuples(warehouse.table(FACT), "job_id")


def test_bounded_consumer_resumes_after_last_consumed_message(spark, tmp_path):
    messages = [
        make_message(3, make_posting("c")),
        make_message(0, "[]"),
        make_message(1, make_posting("a")),
        make_message(2, make_posting("")),
    ]
    append_parquet_file(tmp_path / "topic", "topic_messages", messages * 2)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    store = staging_store(spark, str(tmp_path / "staging"))

    def consume_up_to(limit):
        bounded_consumer = consumer.StagingConsumer(topic, store, str(tmp_path / "job"))
        bounded_consumer.consume(limit)
        return collect_tuples(
            bounded_consumer.last_session(), "message_no", "message_offset", "staged"
        ), collect_tuples(store.read(), "job_id")

    assert consume_up_to(2) == ([(1, 0, False), (2, 1, True)], [("a",)])
    assert consume_up_to(5) == ([(1, 2, False), (2, 3, True)], [("a",), ("c",)])
    assert consume_up_to(5) == ([], [("a",), ("c",)])


def test_bounded_and_draining_sessions_share_progress_with_late_partitions(
    spark, tmp_path, monkeypatch
):
    store = staging_store(spark, str(tmp_path / "staging"))
    staging_consumer = consumer.StagingConsumer(
        FolderTopic(spark, str(tmp_path / "topic")), store, str(tmp_path / "job")
    )
    initial_messages = [
        make_message(10, make_posting("a")),
        make_message(11, "[]"),
        make_message(12, make_posting("b")),
    ]
    append_parquet_file(tmp_path / "topic", "topic_messages", initial_messages)
    staging_consumer.consume(1)
    pre_restart_counts_df = consumer.count_applied_messages(store)

    append_parquet_file(
        tmp_path / "topic",
        "topic_messages",
        [
            make_message(9, make_posting("a"), partition=1),
            make_message(10, make_posting("a")),
        ],
    )
    fail_once(monkeypatch, KeywordStore, "upsert")
    with pytest.raises(RuntimeError, match="staged crash"):
        staging_consumer.consume(1)
    staging_consumer.consume()
    append_parquet_file(
        tmp_path / "topic",
        "topic_messages",
        [make_message(10, make_posting("a")), make_message(13, make_posting("b"))],
    )
    staging_consumer.consume(5)
    staging_consumer.consume()

    assert collect_tuples(staging_consumer.outcomes()) == [
        (0, 10, 1, "appended", True),
        (0, 11, 3, "dropped", False),
        (0, 12, 3, "appended", False),
        (0, 13, 4, "updated", True),
        (1, 9, 2, "updated", False),
    ]
    reconciliation_df = consumer.reconcile_restart(store, pre_restart_counts_df).drop(
        "keyword_slug"
    )
    assert collect_tuples(reconciliation_df) == [("a", 1, 1, 0, 10), ("b", 0, 2, 0, 13)]


def test_draining_after_bounded_session_does_not_materialize_backlog(
    spark, tmp_path, monkeypatch
):
    store = staging_store(spark, str(tmp_path / "staging"))
    staging_consumer = consumer.StagingConsumer(
        FolderTopic(spark, str(tmp_path / "topic")), store, str(tmp_path / "job")
    )
    payloads = [
        make_posting("a", keyword=None),
        None,
        make_posting(None),
        "",
        make_posting("a", keyword=""),
    ]
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(payloads)
    ]
    append_parquet_file(tmp_path / "topic", "topic_messages", messages * 2)
    staging_consumer.consume(2)

    materialize_calls = record_calls(monkeypatch, consumer, "materialize")
    staging_consumer.consume()
    # The stream must also deduplicate messages it skipped because the bounded session had already consumed them.
    append_parquet_file(tmp_path / "topic", "topic_messages", messages)
    staging_consumer.consume()
    drain_materialize_count = len(materialize_calls)

    assert collect_tuples(staging_consumer.outcomes()) == [
        (0, 0, 1, "appended", False),
        (0, 1, 1, "dropped", False),
        (0, 2, 2, "dropped", False),
        (0, 3, 2, "dropped", False),
        (0, 4, 2, "updated", True),
    ]
    assert drain_materialize_count == 0


def test_empty_topic_returns_empty_result(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "absent"))
    assert (
        collect_tuples(monitors.track_skill_demand(topic, str(tmp_path / "job"))) == []
    )


def test_raw_file_monitor_updates_validation_results_and_counts_each_file_once(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "raw").mkdir()

    def write_and_monitor(*files):
        for file in files:
            (tmp_path / "raw" / file["file_name"]).write_text(file["body"])
        validation_df = monitors.monitor_raw_files(
            spark, str(tmp_path / "raw"), str(tmp_path / "job")
        )
        return collect_tuples(
            validation_df.selectExpr(
                "sum(files)", "sum(postings)", "sum(failed_files)", "bool_and(passed)"
            )
        )

    assert write_and_monitor(
        make_raw_file("good.json", [make_posting("a"), make_posting("b")])
    ) == [(1, 2, 0, True)]
    fail_once(
        monkeypatch,
        BatchTable,
        "write",
        after=True,
        when=lambda table, *_: table.path.endswith("result"),
    )
    with pytest.raises(StreamingQueryException, match="staged crash"):
        write_and_monitor(
            make_raw_file("bad.json", [make_posting("c", title="", url="")]),
            {"file_name": "blank.json", "body": ""},
        )
    assert write_and_monitor() == write_and_monitor() == [(3, 3, 2, False)]
    failures_df = spark.read.parquet(str(tmp_path / "job" / "failures"))
    expected_failures = [
        ("bad.json", "title"),
        ("bad.json", "url"),
        ("blank.json", "unreadable"),
    ]
    assert collect_tuples(failures_df, "file_name", "problem") == expected_failures
