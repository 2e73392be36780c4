"""Test raw file reading, validation, quality gates and publishing. The malformed JSON is synthetic test data."""

import json
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, repeat

from jobmart.operators.file_quality import build_file_inventory
from jobmart.operators.messages import decode, build_file_messages
from jobmart.plans import publishing, validation
from jobmart.queries import raw_files as queries
from jobmart.sources.ledger import CommitLog
from jobmart.sources.raw_files import explode_postings, read_raw_files
from jobmart.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from jobmart.streaming.monitors import monitor_raw_files
from tests.support import (
    BASE_DATE,
    BASE_TIMESTAMP,
    make_message,
    collect_dicts,
    fail_once,
    make_df,
    make_posting,
    make_raw_file,
    collect_tuples,
)


def write_files(folder, *files):
    folder.mkdir(parents=True, exist_ok=True)
    for file in files:
        (folder / file["file_name"]).write_text(file["body"], encoding="utf-8")
    return str(folder)


def make_text_file_row(name, body):
    return {"file_name": name, "run_date": BASE_DATE, "body": body}


def test_decode_requires_exactly_one_json_object(spark):
    malformed = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\n"}',
    ]
    malformed += ['{"a":"x', "[{}]", "null", '"{}"', "7", " ", "{} // note"]
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\t', '{"a":1,"a":2}', '{"a":1e999}']
    long_number = "1" * 1001
    valid.append(f'{{"a":{long_number},"skills":3}}')
    suffixes = ("} x", "},{}", ",}", ',"b":"\n"}', ',"title":"\\x"}', ',"b":NaN}')
    malformed += [f'{{"a":{long_number}{suffix}' for suffix in suffixes]
    expected = (
        dict.fromkeys(malformed, "malformed")
        | dict.fromkeys(valid, "ok")
        | {"": "empty", None: "empty"}
    )
    messages_df = make_df(
        spark,
        "topic_messages",
        [make_message(offset, payload) for offset, payload in enumerate(expected)],
    )
    assert (
        dict(
            zip(
                expected,
                (
                    row[1]
                    for row in collect_tuples(
                        decode(messages_df), "message_offset", "status"
                    )
                ),
            )
        )
        == expected
    )


def test_file_exceeding_variant_size_limit_yields_all_postings(spark):
    job_json = json.dumps(make_posting("a", title="x" * 100_000))
    jobs = repeat(lit(f"{job_json},"), col("id").cast("int"))
    body = concat(lit('{"metadata": {"keyword": "k"}, "jobs": ['), jobs, lit("7]}"))
    file_columns = {"file_name": lit("big"), "run_date": lit(BASE_DATE), "body": body}
    files_df = spark.range(1400, 1401, numPartitions=1).withColumns(file_columns)
    counts_df = (
        explode_postings(files_df)
        .groupBy("status", "file_keyword", "company", "skills")
        .count()
    )
    assert collect_tuples(counts_df) == [
        ("ok", "k", "", None, 1),
        ("ok", "k", "Acme", ["Python", "SQL"], 1400),
    ]


def test_file_status_is_unchanged_when_variant_parsing_fails(spark):
    statuses = {
        '{"a": [1]}': "empty",
        '"x"': "empty",
        '""': "empty",
        "3": "empty",
        "null": "empty",
        "[{}]": "ok",
    }
    other_fields = f'"metadata": {{"keyword": "k"}}, "padding": {"1" * 1001}'
    files_df = make_df(
        spark,
        "raw_files",
        [
            make_text_file_row(jobs, f'{{"jobs": {jobs}, {other_fields}}}')
            for jobs in statuses
        ],
    )
    actual = collect_tuples(
        explode_postings(files_df), "file_name", "status", "file_keyword"
    )
    assert actual == sorted((jobs, status, "k") for jobs, status in statuses.items())


def test_explode_postings_distinguishes_missing_null_and_mistyped_fields(spark):
    jobs = [
        {"job_id": 7, "title": None, "url": "7", "skills": ["a", 1, None, ["b"]]},
        {"skills": '["a"]'},
        3,
        None,
    ]
    postings_df = explode_postings(
        make_df(spark, "raw_files", [make_raw_file("a", jobs, keyword=5)])
    )
    assert collect_tuples(
        postings_df,
        "job_no",
        "file_keyword",
        "job_id",
        "title",
        "company",
        "url",
        "skills",
    ) == [
        (1, None, None, None, "", "7", ["a", None, None, None]),
        *[(job_no, None, "", "", "", "", None) for job_no in (2, 3, 4)],
    ]


def test_build_file_inventory(spark):
    files = [
        make_raw_file("a", [{}], total_jobs=1),
        make_raw_file("b", [], total_jobs=2),
        make_raw_file("c", {"not": "a list"}, total_jobs="1"),
        make_raw_file("d", [{}], total_jobs=1.0),
        make_raw_file("e", [{}], total_jobs=2**63),
        make_text_file_row("f", '{"metadata": 3, "jobs": [1, 2]}'),
        make_text_file_row("g", ""),
        make_text_file_row("h", None),
    ]
    assert collect_tuples(
        build_file_inventory(make_df(spark, "raw_files", files)),
        "file_name",
        "status",
        "jobs",
        "count_matches",
    ) == [
        ("a", "ok", 1, True),
        ("b", "empty", 0, False),
        ("c", "empty", 0, None),
        ("d", "ok", 1, None),
        ("e", "ok", 1, None),
        ("f", "ok", 2, None),
        ("g", "unreadable", 0, None),
        ("h", "gone", 0, None),
    ]


def test_unpack_quarantines_malformed_and_blank_files(spark, tmp_path):
    valid_file = make_raw_file(
        "c++ 100% é.json", [make_posting("a"), make_posting("b")]
    )
    truncated_file = make_text_file_row("cut.json", '{"jobs": [{}')
    folder = write_files(
        tmp_path / "raw",
        valid_file,
        truncated_file,
        make_text_file_row("blank.json", ""),
        make_text_file_row("notes.txt", "x"),
    )

    postings_df = validation.unpack_raw_files(spark, folder, str(tmp_path))

    assert collect_tuples(postings_df, "job_no", "job_id") == [(1, "a"), (2, "b")]
    assert collect_tuples(postings_df, "file_name") == [(valid_file["file_name"],)] * 2
    quarantined_df = spark.read.parquet(
        str(tmp_path / "unpacked" / "status=unreadable")
    )
    assert collect_tuples(quarantined_df, "file_name", "unreadable_body") == [
        ("blank.json", ""),
        ("cut.json", truncated_file["body"]),
    ]
    assert collect_tuples(
        read_raw_files(spark, [f"{folder}/cut.json", f"{folder}/gone.json"]),
        "file_name",
        "body",
    ) == [
        ("cut.json", truncated_file["body"]),
        ("gone.json", None),
    ]


def test_backlog_run_dates_come_from_partition_directories(spark, tmp_path):
    backlog_dir = tmp_path / "backlog"
    second_day = BASE_DATE.replace(day=12)
    write_files(
        backlog_dir / f"run_date={BASE_DATE}",
        make_raw_file("same.json", [make_posting("a")]),
    )
    write_files(
        backlog_dir / f"run_date={second_day}", make_text_file_row("same.json", "")
    )

    batch_verdicts_df = validation.run_file_quality_gate(
        spark, str(backlog_dir), str(tmp_path / "reports")
    ).verdicts
    stream_verdicts_df = monitor_raw_files(
        spark, str(backlog_dir), str(tmp_path / "watch")
    )

    expected = [(BASE_DATE, 1, 1, 0, True), (second_day, 1, 0, 1, False)]
    assert (
        collect_tuples(batch_verdicts_df.drop("raw_jobs"))
        == collect_tuples(stream_verdicts_df)
        == expected
    )


def test_single_file_report_lists_most_frequent_values(spark, tmp_path):
    without_company = {
        name: value for name, value in make_posting("").items() if name != "company"
    }
    jobs = [
        without_company,
        make_posting("", company=None),
        make_posting(None, skills=[]),
        make_posting(None, skills=None),
    ]
    folder = write_files(
        tmp_path / "raw", make_raw_file("a.json", jobs), make_raw_file("other.json", [])
    )

    (report,) = collect_dicts(
        validation.validate_raw_files(spark, f"{folder}/a.json", str(tmp_path))
    )

    counts = [
        report[name]
        for name in (
            "keyword",
            "duplicates",
            "empty_skills",
            "missing_skills",
            "missing_company",
        )
    ]
    assert counts == ["?", 2, 2, 1, 2]
    assert [tuple(entry.values()) for entry in report["top_company"]] == [
        (1, "Acme", 2),
        (2, "Unknown", 1),
        (3, None, 1),
    ]


def test_quality_gate_passes_at_exactly_half_and_reports_all_failures(spark, tmp_path):
    half_valid_file = make_raw_file(
        "half.json", [make_posting("a"), make_posting("b", title="Unknown")]
    )
    folder = write_files(tmp_path / "raw", half_valid_file)
    assert validation.run_file_quality_gate(spark, folder, str(tmp_path)).enforce() == 2

    write_files(
        tmp_path / "raw",
        make_raw_file("bad.json", [make_posting("a", title="", url=5)]),
        make_raw_file("none.json", []),
    )
    with pytest.raises(
        validation.GateFailure,
        match=r"3 checks.*bad.json \(title\).*\(url\).*none.json \(no_jobs\)",
    ):
        validation.run_file_quality_gate(spark, folder, str(tmp_path)).enforce()
    verdicts_df = spark.read.parquet(str(tmp_path / "gate_verdicts"))
    assert collect_tuples(verdicts_df, "edition", "passed", "raw_jobs") == [
        (1, True, 2),
        (2, False, 0),
    ]


@pytest.mark.parametrize("name", ["empty", "absent"])
def test_quality_gate_fails_without_files(spark, tmp_path, name):
    write_files(tmp_path / "empty")
    with pytest.raises(validation.GateFailure, match="No raw files"):
        validation.run_file_quality_gate(
            spark, str(tmp_path / name), str(tmp_path)
        ).enforce()


def test_published_payloads_round_trip_to_postings(spark, data_dir, database):
    expected = {}
    for name, body in database.sql(
        "SELECT file_name, body FROM raw_files WHERE json_valid(body)"
    ).fetchall():
        envelope = json.loads(body)
        for job_no, job in enumerate(
            (isinstance(envelope, dict) and envelope.get("jobs")) or [], 1
        ):
            expected[name, job_no] = job.get("job_id") or None, job | {
                "_source_file": name,
                "_pipeline_stage": "raw",
            }

    sent = collect_tuples(queries.publish_raw_files(spark, data_dir))

    assert len(sent) == len(expected)
    assert {
        (name, job_no): (key, json.loads(payload))
        for name, job_no, key, payload in sent
    } == expected


def test_publish_preserves_per_key_order_and_is_idempotent(spark, tmp_path):
    edge_case_job = {
        "title": "é🚀",
        "extra": {"a": [None, 1.5]},
        "none": None,
        "_source_file": "old",
    }
    edge_case_job |= {"job_id": int("1" * 45), "text": '\\", 1e5]', "tiny": [-1.5e-300]}
    files = [
        make_raw_file(
            f"{i}.json",
            [make_posting("same", title=f"{i}{suffix}") for suffix in "abc"],
        )
        for i in range(6)
    ]
    folder = write_files(
        tmp_path / "raw",
        *files,
        make_raw_file("odd.json", ["text", edge_case_job]),
        make_raw_file("none.json", []),
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))

    for path, publication_id in [
        (f"{folder}/5.json", "first"),
        (folder, "second"),
        (folder, "second"),
    ]:
        publishing.publish_raw_files(spark, path, topic, str(tmp_path), publication_id)

    same_key_rows = collect_tuples(
        decode(topic.read()).filter("message_key = 'same'"),
        "message_offset",
        "topic_partition",
        "title",
    )
    assert [title for _, _, title in same_key_rows] == [
        f"{i}{suffix}" for i in (5, *range(6)) for suffix in "abc"
    ]
    assert len({partition for _, partition, _ in same_key_rows}) == 1
    ((payload,),) = collect_tuples(
        topic.read().filter("message_key IS NULL"), "payload"
    )
    assert "é🚀" in payload and json.loads(payload) == edge_case_job | {
        "_source_file": "odd.json",
        "_pipeline_stage": "raw",
    }
    report_df = spark.read.parquet(str(tmp_path / "sent_per_file")).filter(
        "sent < 3 AND edition = 3"
    )
    assert collect_tuples(report_df.drop("edition")) == [
        ("none.json", "empty", 0),
        ("odd.json", "ok", 1),
    ]


def test_extreme_numbers_are_published_verbatim(spark):
    numbers = f"[1e400,0.{'3' * 60},-{'9' * 2000},7]"
    files_df = make_df(
        spark, "raw_files", [make_text_file_row("a", f'{{"jobs":[{{"n":{numbers}}}]}}')]
    )
    ((payload,),) = collect_tuples(build_file_messages(files_df), "payload")
    assert numbers in payload


@pytest.mark.parametrize("after", [False, True])
def test_publish_is_atomic_and_retry_does_not_scan_topic(
    spark, tmp_path, monkeypatch, after
):
    topic = FolderTopic(spark, str(tmp_path))
    messages_df = build_file_messages(
        make_df(
            spark,
            "raw_files",
            [make_raw_file("a", [make_posting("a"), make_posting("b")])],
        )
    )
    topic.publish(messages_df, "first")
    fail_once(monkeypatch, CommitLog, "update", after)
    with pytest.raises(RuntimeError, match="staged crash"):
        topic.publish(messages_df, "second")
    assert topic.read().count() == 2

    with monkeypatch.context() as patched:
        patched.delattr(FolderTopic, "read")
        assert (
            topic.publish(messages_df, "second")
            == topic.publish(messages_df.limit(0), "second")
            == 2
        )
    assert (
        topic.read().count()
        == topic.read().select("message_offset").distinct().count()
        == 4
    )


def test_messages_round_trip_through_kafka_records(spark):
    schema = {
        "source_file": "string",
        "job_no": "int",
        "message_key": "string",
        "payload": "string",
    }
    sent = [
        ("b", 1, "é", "third"),
        ("a", 10, "é", "second"),
        ("a", 2, "é", "first"),
        ("a", 3, None, "🚀"),
    ]
    records_df = to_kafka_records(
        make_df(spark, schema, [dict(zip(schema, row)) for row in sent])
    )
    kafka_metadata = {
        "offset": monotonically_increasing_id(),
        "partition": lit(0),
        "timestamp": lit(BASE_TIMESTAMP),
    }

    received = collect_tuples(
        from_kafka_records(records_df.withColumns(kafka_metadata)),
        "message_key",
        "message_offset",
        "payload",
    )

    assert [row[::2] for row in received] == [
        ("é", "first"),
        ("é", "second"),
        ("é", "third"),
        (None, "🚀"),
    ]


def test_only_broker_timeout_or_missing_connector_counts_as_unreachable(
    spark, monkeypatch
):
    def mock_load_error(message):
        monkeypatch.setattr(
            DataFrameReader, "load", Mock(side_effect=PySparkException(message))
        )

    topic = KafkaTopic(spark, "broker.invalid:9092")
    assert not topic.is_reachable()
    mock_load_error("org.apache.kafka.common.errors.TimeoutException: no node answered")
    assert not topic.is_reachable()
    mock_load_error("SaslAuthenticationException: wrong password")
    with pytest.raises(PySparkException, match="wrong password"):
        topic.is_reachable()
