"""Tests for upserts into the raw and staging stores."""

import json
import random

import pytest
from pyspark.sql import DataFrameWriter

from jobmart.functions.arrival import raw_posting_arrival_key, legacy_arrival_key
from jobmart.operators.merge import MUTABLE_FIELDS
from jobmart.plans import exchange, staging
from jobmart.schemas import RAW_POSTING, STAGED_POSTING
from jobmart.sources.keyword_store import raw_store, staging_store, with_job_no
from jobmart.sources.ledger import CommitLog
from tests.page_model import slugify
from tests.support import (
    assert_same_rows,
    fail_once,
    make_df,
    append_parquet_file,
    make_posting,
    make_raw_file,
    settings,
    make_staged_posting,
    collect_tuples,
)

COUNTERS = ("keyword_slug", "total_jobs", "appended_count", "updated_count")


def make_raw_postings_df(spark, *postings):
    rows = [posting | {"arrival_id": i} for i, posting in enumerate(postings)]
    return make_df(spark, "raw_postings", rows).withColumn(
        "arrival", raw_posting_arrival_key()
    )


def make_staged_postings_df(spark, *rows):
    return make_df(spark, "staged_postings", rows).withColumn(
        "arrival", legacy_arrival_key()
    )


def list_partition_files(store_dir, slug):
    return sorted((store_dir / "postings" / f"output={slug}").glob("*.parquet"))


@pytest.mark.parametrize(
    "refreshed", [tuple(RAW_POSTING), MUTABLE_FIELDS], ids=["whole", "partial"]
)
def test_batched_upserts_match_row_by_row_merge(spark, tmp_path, refreshed):
    choice = random.Random(1).choice
    keywords = [
        "C++",
        "c#",
        None,
        "",
        "محاسب",
        "007",
        "7",
        "long " * 100,
        "hot",
        "hot",
        "hot",
    ]
    postings = [
        make_posting(choice([None, "", *"abcdefghij"]), keyword=choice(keywords))
        | {"title": choice([None, str(i)]), "job_type": choice([None, str(i)])}
        for i in range(400)
    ]
    expected = {}
    for posting in postings:
        records = expected.setdefault(slugify(posting["keyword"]), {})
        merged_record = records.setdefault(
            posting["job_id"] or "", posting | {"job_no": len(records) + 1}
        )
        merged_record.update(
            {name: posting[name] for name in refreshed}, job_id=posting["job_id"] or ""
        )

    store = raw_store(spark, str(tmp_path))
    for batch in (postings[:30], postings[30:33], postings[33:]):
        store.upsert(make_raw_postings_df(spark, *batch), refreshed=refreshed)

    assert_same_rows(
        with_job_no(store.read())
        .select(*RAW_POSTING, "job_no", "keyword_slug")
        .toArrow(),
        [
            record | {"keyword_slug": slug}
            for slug, records in expected.items()
            for record in records.values()
        ],
    )


def test_upsert_writes_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    initial_df = make_staged_postings_df(
        spark,
        make_staged_posting(1, "a"),
        make_staged_posting(2, "z", keyword="other"),
        make_staged_posting(3, ""),
    )
    store = staging_store(spark, str(tmp_path), initial_df)
    assert collect_tuples(store.read(), "job_id") == [("a",), ("z",)]
    staging.stage_raw_postings(make_raw_postings_df(spark, make_posting("b")), store)
    unaffected_files = list_partition_files(tmp_path, "other")
    batch_df = make_raw_postings_df(
        spark,
        make_posting("c"),
        make_posting("a", title=" New "),
        make_posting("c"),
        make_posting(None, keyword="no ids"),
    )

    for _ in range(2):
        result = staging.stage_raw_postings(batch_df, store, batch_id="run/2")
        assert collect_tuples(result.counters, *COUNTERS) == [
            ("data_engineer", 3, 1, 2),
            ("no_ids", 0, 0, 0),
        ]

    assert (
        unaffected_files and list_partition_files(tmp_path, "other") == unaffected_files
    )
    assert collect_tuples(with_job_no(result.records), "job_no", "job_id", "title")[
        0
    ] == (1, "a", "New")
    assert collect_tuples(store.read().filter("job_id = 'z'"), "cleaned_at") == [
        (make_staged_posting(2, "z")["cleaned_at"],)
    ]
    assert store.counters().filter("batch_id = 'run/2'").count() == 2


def test_upsert_preserves_columns_missing_from_batch(spark, tmp_path):
    store = raw_store(spark, str(tmp_path))
    store.upsert(make_raw_postings_df(spark, make_posting("a")))
    result = store.upsert(
        make_raw_postings_df(
            spark, make_posting("a", title="New"), make_posting("b")
        ).drop("company")
    )
    assert collect_tuples(result.records, "job_id", "title", "company") == [
        ("a", "New", "Acme"),
        ("b", "Data Engineer", None),
    ]


def test_empty_batch_leaves_store_empty(spark, tmp_path):
    store = raw_store(spark, str(tmp_path))
    assert (
        collect_tuples(store.upsert(make_raw_postings_df(spark)).counters)
        == collect_tuples(with_job_no(store.read()))
        == []
    )


def test_skewed_keyword_is_written_by_multiple_tasks(spark, tmp_path):
    raw_store(spark, str(tmp_path)).upsert(
        make_raw_postings_df(
            spark, *[make_posting(str(i), keyword="hot") for i in range(400)]
        )
    )
    assert len(list_partition_files(tmp_path, "hot")) >= 4


def overwrite_whole(file):
    file.write_text("corrupted for the test")


def overwrite_data_pages(file):
    content = file.read_bytes()
    file.write_bytes(content[:4] + b"\xff" * 196 + content[200:])


@pytest.mark.parametrize("damage", [overwrite_whole, overwrite_data_pages])
def test_corrupt_partition_is_treated_as_empty_and_reported(spark, tmp_path, damage):
    store_dir = tmp_path / "a store"
    store = raw_store(spark, str(store_dir))
    store.upsert(
        make_raw_postings_df(
            spark,
            make_posting("lost", keyword="broken"),
            make_posting("kept", keyword="sound"),
        )
    )
    (corrupt_file,) = list_partition_files(store_dir, "broken")
    damage(corrupt_file)

    result = store.upsert(
        make_raw_postings_df(
            spark,
            make_posting("new", keyword="broken"),
            make_posting("new", keyword="sound"),
        )
    )

    assert collect_tuples(result.counters, *COUNTERS) == [
        ("broken", 1, 1, 0),
        ("sound", 2, 1, 0),
    ]
    assert collect_tuples(store.read(), "job_id") == [("kept",), ("new",), ("new",)]
    ((path, problem),) = collect_tuples(
        spark.read.parquet(str(store_dir / "damage")), "path", "problem"
    )
    assert path.endswith(corrupt_file.name) and problem == "unreadable"


def test_small_batch_writes_only_upserted_rows_and_compaction_preserves_records(
    spark, tmp_path
):
    store = raw_store(spark, str(tmp_path))
    store.upsert(
        make_raw_postings_df(spark, *[make_posting(str(i)) for i in range(300)])
    )
    files_before = set(list_partition_files(tmp_path, "data_engineer"))
    store.upsert(
        make_raw_postings_df(
            spark, make_posting("new"), make_posting("7", title="Changed")
        )
    )
    files_after = set(list_partition_files(tmp_path, "data_engineer"))
    assert collect_tuples(
        spark.read.parquet(*map(str, files_after - files_before)), "job_id"
    ) == [("7",), ("new",)]

    records = collect_tuples(with_job_no(store.read()), "job_no", "job_id", "title")
    assert (
        len(records) == 301
        and records[7] == (8, "7", "Changed")
        and records[-1][:2] == (301, "new")
    )
    assert store.compact().count() == len(files_after)
    assert (
        collect_tuples(with_job_no(store.read()), "job_no", "job_id", "title")
        == records
    )


@pytest.mark.parametrize(
    ("field", "after", "title"),
    [("begun", True, "Old"), ("versions", False, "Old"), ("versions", True, "New")],
)
def test_crash_during_commit_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, field, after, title
):
    store = raw_store(spark, str(tmp_path))
    batch = [make_posting("a", title="New"), make_posting("c")]
    store.upsert(
        make_raw_postings_df(
            spark, make_posting("a", title="Old"), make_posting("b", title="Old")
        )
    )
    fail_once(
        monkeypatch,
        CommitLog,
        "update",
        after,
        when=lambda _, **changes: field in changes,
    )
    with pytest.raises(RuntimeError, match="staged crash"):
        store.upsert(make_raw_postings_df(spark, *batch), "second")
    assert collect_tuples(store.read().filter("job_id < 'c'"), "job_id", "title") == [
        ("a", title),
        ("b", "Old"),
    ]

    result = store.upsert(make_raw_postings_df(spark, *batch), "second")

    assert collect_tuples(result.counters, *COUNTERS) == [("data_engineer", 3, 1, 1)]
    assert collect_tuples(with_job_no(store.read()), "job_no", "title") == [
        (1, "New"),
        (2, "Old"),
        (3, "Data Engineer"),
    ]


def test_compaction_handles_corrupt_and_missing_input(spark, tmp_path):
    source_dir = tmp_path / "staged"
    append_parquet_file(
        source_dir,
        "staged_postings",
        [
            make_staged_posting(2, "a", skills=None),
            make_staged_posting(1, "a"),
            make_staged_posting(3, None),
            make_staged_posting(4, "b"),
        ],
    )
    append_parquet_file(source_dir, "staged_postings", [])
    append_parquet_file(source_dir, "staged_postings", [make_staged_posting(5, "lost")])
    overwrite_data_pages(source_dir / "part-2.parquet")
    overwrite_whole(source_dir / "broken.parquet")

    report_df = staging.compact_staging(spark, str(source_dir), str(tmp_path / "one"))
    empty_report_df = staging.compact_staging(
        spark, str(tmp_path / "absent"), str(tmp_path / "two")
    )

    assert (
        collect_tuples(report_df) == [("data_engineer", 4, 1, 1, 2, 2)]
        and collect_tuples(empty_report_df) == []
    )
    file_errors_df = spark.read.parquet(
        str(tmp_path / "one" / "damage"), str(tmp_path / "two" / "damage")
    )
    assert collect_tuples(file_errors_df, "problem") == [
        ("missing",),
        ("unreadable",),
        ("unreadable",),
    ]


def test_json_export_import_round_trip_preserves_records(spark, tmp_path):
    rows = [
        make_staged_posting(
            i, f"job {-i}", keyword="ab"[i % 2], days_ago=None, skills=["é", None]
        )
        for i in range(25)
    ]
    source, target = (
        staging_store(spark, str(tmp_path / name)) for name in ("source", "target")
    )
    source.upsert(make_staged_postings_df(spark, *rows))

    exchange.export_json_files(source, str(tmp_path / "files"), jobs_per_file=2)
    source.upsert(
        make_staged_postings_df(
            spark, make_staged_posting(99, "job -1", keyword="b", title="Changed")
        )
    )
    exchange.export_json_files(source, str(tmp_path / "files"))
    (latest_file,) = (tmp_path / "files" / "output=b" / "edition=000000002").glob(
        "*.json"
    )
    expected_metadata = {
        "keyword": "b",
        "total_jobs": 12,
        "appended_count": 0,
        "updated_count": 1,
        "stage": "cleaned",
    }
    assert (
        expected_metadata.items()
        <= json.loads(latest_file.read_text())["metadata"].items()
    )
    (tmp_path / "files" / "broken.json").write_text("corrupted for the test")
    exchange.import_json_files(target, str(tmp_path / "files"))

    exported, imported = (
        collect_tuples(with_job_no(store.read()), "job_no", *STAGED_POSTING)
        for store in (source, target)
    )
    assert imported == exported and len(imported) == 25
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "target" / "damage")), "path"
    ) == [("broken.json",)]


def test_export_joins_are_salted_to_avoid_keyword_skew(
    spark, tmp_path, monkeypatch, capsys
):
    store = staging_store(spark, str(tmp_path / "store"))
    store.upsert(
        make_staged_postings_df(
            spark, make_staged_posting(1, "a"), make_staged_posting(2, "b")
        )
    )
    monkeypatch.setattr(
        DataFrameWriter, "json", lambda writer, *args, **options: writer._df.explain()
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exchange.export_json_files(store, str(tmp_path / "files"))

    joins = [
        line for line in capsys.readouterr().out.splitlines() if "LeftOuter" in line
    ]
    assert joins and all("_salt" in join for join in joins)


def test_import_overwrites_only_provided_fields_and_is_idempotent(spark, tmp_path):
    files = [
        make_raw_file(
            "b",
            [
                {"job_id": "a", "keyword": "K", "title": "Last", "days_ago": 1.0},
                7,
                {"job_id": 5},
            ],
        ),
        make_raw_file(
            "a",
            [
                {
                    "job_id": "a",
                    "keyword": "k",
                    "title": "First",
                    "company": None,
                    "skills": ["x", 1],
                }
            ],
        ),
        make_raw_file(
            "c",
            [
                {"job_id": "a", "skills": "x", "days_ago": 2**31},
                {"job_id": "new", "days_ago": -3},
            ],
        ),
        make_raw_file("gone", []) | {"body": None},
    ]
    append_parquet_file(tmp_path / "files.parquet", "staging_files", files)
    store = staging_store(
        spark,
        str(tmp_path / "store"),
        make_staged_postings_df(spark, make_staged_posting(1, "a", keyword="k")),
    )

    for expected_counters in (
        [("k", 1, 0, 2), ("unknown", 2, 2, 0)],
        [("k", 1, 0, 2), ("unknown", 2, 0, 2)],
    ):
        result = exchange.import_json_files(store, str(tmp_path / "files.parquet"))
        assert collect_tuples(result.counters, *COUNTERS) == expected_counters
        assert collect_tuples(
            store.read(),
            "keyword_slug",
            "job_id",
            "title",
            "company",
            "job_type",
            "skills",
            "days_ago",
        ) == [
            ("k", "a", "Last", None, "Full Time", ["x", None], None),
            ("unknown", "a", None, None, None, None, None),
            ("unknown", "new", None, None, None, None, -3),
        ]
    assert set(
        collect_tuples(
            spark.read.parquet(str(tmp_path / "store" / "damage")), "path", "problem"
        )
    ) == {("gone", "gone")}
