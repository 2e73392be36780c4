"""Test the physical plan and scratch storage properties required to run at scale."""

import re
from types import SimpleNamespace

import pytest

from jobmart.functions.arrival import raw_posting_arrival_key
from jobmart.operators.key_filter import (
    KeyBloomFilter,
    bloom_semi_join,
    bloom_anti_join,
)
from jobmart.operators.messages import clean_messages, is_decoded
from jobmart.queries import cleaning, dashboard, raw_files, sightings, stores
from jobmart.session import run_concurrently
from jobmart.sizing import spread
from jobmart.sources import folders
from jobmart.sources.keyword_store import raw_store
from jobmart.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from jobmart.sources.tables import read_table
from tests.support import make_df, make_posting, settings, collect_tuples


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_messages_runs_in_jvm_without_shuffle_and_parses_json_once(
    spark, data_dir
):
    cleaned_df = (
        clean_messages(read_table(spark, data_dir, "topic_messages"))
        .filter(is_decoded())
        .filter("job_id <> ''")
    )
    plan = get_physical_plan(cleaned_df)
    assert not re.search("Exchange|Python|Arrow", plan) and plan.count("parseJson") == 1


def test_large_scan_is_not_repartitioned(spark):
    large_df = spark.range(10, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(large_df, "id") is large_df


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (cleaning.extract_city, "arrival_id:bigint,location:string"),
        (dashboard.top_skills, "skill_id:bigint"),
        (dashboard.top_companies, "company_id:bigint"),
        (sightings.posting_lifetimes, "run_date:date,job_id:string,keyword:string"),
    ],
)
def test_scans_prune_unused_columns(spark, data_dir, query, columns):
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        dashboard.top_skills,
        dashboard.dashboard_kpis,
        dashboard.level_shares,
        dashboard.company_profiles,
        dashboard.weekly_skill_trend,
        dashboard.skill_pairs,
        raw_files.top_values_per_file,
        sightings.keyword_slugs,
        stores.upsert_counters,
    ],
)
def test_no_forced_broadcast_or_unaggregated_single_partition_shuffle(
    spark, data_dir, query
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(query(spark, data_dir))
    assert not re.search("Broadcast|Cartesian", plan)
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )


def test_read_by_keyword_prunes_other_partitions(spark, tmp_path):
    rows = [
        make_posting("a", keyword=keyword, arrival_id=0)
        for keyword in ("wanted", "other")
    ]
    store = raw_store(spark, str(tmp_path))
    counters_df = store.upsert(
        make_df(spark, "raw_postings", rows).withColumn(
            "arrival", raw_posting_arrival_key()
        )
    ).counters
    (other_file,) = (tmp_path / "postings" / "output=other").glob("*.parquet")
    other_file.write_text("corrupted for the test")
    assert collect_tuples(
        store.read(counters_df.filter("keyword_slug = 'wanted'")), "keyword"
    ) == [("wanted",)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    (unscoped_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    with scratch_scope():
        (scoped_file,) = run_concurrently(
            spark, lambda: materialize(spark.range(1, numPartitions=1))
        )[0].inputFiles()
    assert folders.exists(spark, unscoped_file) and not folders.exists(
        spark, scoped_file
    )


def test_bloom_filter_keeps_all_keys_with_few_false_positives_and_no_shuffle(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10)
    hits_df = KeyBloomFilter(keys_df).hits(df, "id")
    assert "Exchange hash" not in get_physical_plan(hits_df)
    assert hits_df.filter("id % 10 = 0").count() == 10_000 and hits_df.count() < 10_010
    assert bloom_anti_join(df, keys_df).count() == 90_000


@pytest.mark.parametrize(
    ("broadcast_threshold", "is_filtered"), [("10m", False), ("-1", True)]
)
def test_bloom_semi_join_prefilters_when_both_sides_are_large(
    spark, broadcast_threshold, is_filtered
):
    df = spark.range(1000)
    keys_df = spark.range(200).selectExpr("nullif(id % 100 * 10, 0) AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        matched_df = bloom_semi_join(df, keys_df)
        assert ("_filter_word" in get_physical_plan(matched_df)) == is_filtered
        assert collect_tuples(matched_df) == [(key,) for key in range(10, 1000, 10)]


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
