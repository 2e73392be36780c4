import math
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from jobmart.llm import queries
from jobmart.llm.mixing import (
    plan_curriculum,
    assign_schedules_round_robin,
    expand_to_training_order,
    with_sequence_no,
)
from jobmart.llm.words import word_count
from jobmart.sources.scratch import materialize
from tests.llm.corpus import make_documents_df, read_table_rows
from tests.support import collect_dicts, settings, collect_tuples


def redistribute_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if weight * scale > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_query_meets_targets_regardless_of_partitioning(spark, data_dir):
    sizes = defaultdict(dict)
    for row in read_table_rows(data_dir, "documents"):
        sizes[row["source"]][row["doc_id"]] = len((row["text"] or "").encode().split())
    targets = redistribute_targets(
        {source: sum(size_by_doc.values()) for source, size_by_doc in sizes.items()}
    )
    result = collect_dicts(queries.source_mix(spark, data_dir))
    sampled_sizes = Counter()
    assert len(result) == sum(map(len, sizes.values()))
    for row in result:
        doc_sizes = sizes[row["source"]]
        assert (row["size"], row["source_size"]) == (
            doc_sizes[row["doc_id"]],
            sum(doc_sizes.values()),
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in [copies * row["size"] for copies in range(4)]
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max(sizes[source].values()) / 2
        for source in sizes
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert collect_dicts(queries.source_mix(spark, data_dir)) == result


def test_handles_edge_case_rows_and_cascading_source_caps(spark):
    rows = [
        (1, "a b", "B"),
        *[(2, "w " * 10, "a")] * 2,
        *[(3, None, "b"), (4, " ", "b")],
        *[(None, "w", "é")] * 78,
        *[(10 + i, "w", None) for i in range(100)],
    ]
    docs = make_documents_df(spark, rows)
    plan = materialize(
        plan_curriculum(
            docs,
            assign_schedules_round_robin(docs, [[5], [4], [1]]),
            word_count("text"),
        )
    )
    source_totals = plan.groupBy("row.source", "source_size", F.round("target", 3)).sum(
        "taken"
    )
    assert collect_tuples(source_totals) == [
        ("B", 2, 6, 6),
        ("a", 20, 59.692, 60),
        ("b", 0, 0, 0),
        ("é", 78, 74.615, 75),
        (None, 100, 59.692, 60),
    ]

    plan = materialize(
        plan_curriculum(
            docs,
            assign_schedules_round_robin(docs, [[5], [5], [1]]),
            word_count("text"),
        )
    )
    source_totals = plan.groupBy("row.source", F.round("target", 3)).sum("taken")
    assert collect_tuples(source_totals) == [
        ("B", 6, 6),
        ("a", 60, 60),
        ("b", 0, 0),
        ("é", 67, 67),
        (None, 67, 67),
    ]
    ordered = expand_to_training_order(plan)
    assert ordered.dtypes == docs.dtypes and ordered.count() == 3 + 6 + 67 + 67


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "CAST(id % 3 AS string) AS source"
    )
    plan = materialize(
        plan_curriculum(
            docs, assign_schedules_round_robin(docs, [[0, 2], [1], [0, 0, 4]]), lit(1)
        )
    )
    inverse_cdfs = {"0": math.sqrt, "1": float, "2": lambda p: (1 + math.sqrt(p)) / 2}
    expected = [
        inverse_cdf((i + 0.5) / 1000)
        for inverse_cdf in inverse_cdfs.values()
        for i in range(1000)
    ]
    position_rows = collect_tuples(
        plan.select("row.source", explode("positions"), "row.doc_id")
    )
    assert [position for _, position, _ in position_rows] == pytest.approx(expected)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = collect_tuples(
            with_sequence_no(materialize(expand_to_training_order(plan))),
            "sequence_no",
            "doc_id",
        )
    position_by_doc = {doc_id: position for _, position, doc_id in position_rows}
    assert [sequence_no for sequence_no, _ in numbered] == list(range(3000))
    assert [position_by_doc[doc_id] for _, doc_id in numbered] == sorted(
        position_by_doc.values()
    )


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_sequence_follows_write_order_when_file_numbers_exceed_padding(
    spark, tmp_path, broadcast_threshold
):
    names = ["00002-job-c999", "00002-job-c1000", "99999-job-c000", "100000-job-c000"]
    for i, name in enumerate(names):
        pq.write_table(
            pa.table({"doc_id": [2 * i, 2 * i + 1]}), tmp_path / f"part-{name}.parquet"
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        numbered = collect_tuples(
            with_sequence_no(spark.read.parquet(str(tmp_path))), "sequence_no", "doc_id"
        )
    assert numbered == [(i, i) for i in range(8)]


def test_counts_all_words_in_very_long_text(spark):
    docs = make_documents_df(spark, [(1, "word " * 500_000, "a")])
    assert collect_tuples(
        plan_curriculum(
            docs, assign_schedules_round_robin(docs, [[1]]), word_count("text")
        ),
        "taken",
    ) == [(500_000,)]


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert (
        plan_curriculum(
            docs, assign_schedules_round_robin(docs, [[1]]), word_count("text")
        ).count()
        == 0
    )
