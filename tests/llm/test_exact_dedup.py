from hashlib import sha256

from jobmart.llm import queries
from jobmart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from jobmart.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.corpus import make_documents_df, run_duckdb_query
from tests.support import assert_same_rows, settings, collect_tuples

LONG_TEXT = "word " * 400_000
ROWS = [
    *enumerate(
        ["Same Text", "same text", "SAME TEXT", "same  text", "É", "é", None, "", " "],
        1,
    ),
    *enumerate([LONG_TEXT + "a", LONG_TEXT + "A", LONG_TEXT + "b"], 10),
    (20, "twice"),
    (20, "twice"),
    (None, "same text"),
    (None, "nameless"),
]


def test_query_matches_sql(spark, data_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, data_dir).toArrow(),
        run_duckdb_query(data_dir, EXACT_DUPLICATES),
    )


def test_handles_edge_case_rows(spark):
    assert collect_tuples(find_exact_duplicates(make_documents_df(spark, ROWS))) == [
        (1, 3, 4, False),
        (2, 3, 4, False),
        (3, 3, 4, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (7, 8, 2, False),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (10, 11, 2, False),
        (11, 11, 2, True),
        (12, 12, 1, True),
        (20, 20, 2, True),
        (20, 20, 2, True),
        (None, 3, 4, False),
        (None, None, 1, True),
    ]


def test_computes_digest_per_row_for_duplicate_or_null_ids(spark, tmp_path):
    make_documents_df(spark, [(1, "A"), (1, "b"), (2, "a"), (None, "c")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    digest_a, digest_b, digest_c = (
        sha256(text).hexdigest() for text in (b"a", b"b", b"c")
    )
    expected = [
        (1, 1, 1, True, digest_b),
        (1, 2, 2, False, digest_a),
        (2, 2, 2, True, digest_a),
        (None, None, 1, True, digest_c),
    ]
    assert collect_tuples(queries.exact_duplicates(spark, str(tmp_path))) == expected


def test_passthrough_column_names_do_not_collide(spark):
    result = find_exact_duplicates(
        make_documents_df(spark, [(1, "a"), (2, "a")]),
        carry=["doc_id", "kept", "digest", "row"],
    )
    assert collect_tuples(result) == [
        (1, 2, 2, False, "x", "x"),
        (2, 2, 2, True, "x", "x"),
    ]


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_tuples(deduplicated, "doc_id", "digest") == [
        (doc_id, "x") for doc_id in (3, 4, 5, 6, 8, 9, 11, 12, 20, None)
    ]


def test_handles_skewed_duplicate_group(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', CAST(id AS string)) AS text"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sizes = collect_tuples(
            find_exact_duplicates(docs).groupBy("group_size", "kept").count()
        )
    assert sizes == [(1, True, 20_000), (10_000, False, 9_999), (10_000, True, 1)]


def test_empty_input(spark):
    assert collect_tuples(find_exact_duplicates(make_documents_df(spark, []))) == []
