from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, lit, xxhash64

from jobmart.llm import queries
from jobmart.llm.line_dedup import (
    find_boilerplate_lines,
    extract_line_occurrences,
    merge_sketches,
    remove_boilerplate,
    build_site_sketches,
)
from jobmart.llm.queries_sql import DOCUMENTS_WITHOUT_BOILERPLATE
from tests.llm.corpus import make_documents_df, run_duckdb_query
from tests.support import assert_same_rows, settings, collect_tuples


def test_query_matches_sql(spark, data_dir):
    expected = run_duckdb_query(data_dir, DOCUMENTS_WITHOUT_BOILERPLATE)
    assert any(expected["lines_removed"].to_pylist())
    assert_same_rows(queries.without_boilerplate(spark, data_dir).toArrow(), expected)


def test_handles_edge_case_rows(spark):
    unique_lines = [f"line {i}" for i in range(50_000)]
    rows = [
        (1, "Menu\nown\n\nlocal\n", "a"),
        (2, " Menu\r\nlocal", "a"),
        (3, "Menu", "b"),
        (4, "local\n\nMenu", None),
        (5, None, "b"),
        (6, "", "c"),
        (7, "twice\nMenu", "c"),
        (7, "twice\nMenu", "c"),
        (7, "Menu\nother", "c"),
        (8, "\nMenu\n".join(unique_lines), "c"),
        (None, "Menu\nmenu", "c"),
    ]
    docs = make_documents_df(spark, rows).withColumn("lines_removed", lit("x"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned = remove_boilerplate(docs, min_sites=2)
        assert cleaned.columns == docs.columns
        assert collect_tuples(cleaned, "doc_id", "text", "lines_removed") == [
            (1, "own\n\nlocal\n", 1),
            (2, "local", 1),
            (3, "", 1),
            (4, "local\n", 1),
            (5, None, 0),
            (6, "", 0),
            (7, "other", 1),
            (7, "twice", 1),
            (7, "twice", 1),
            (8, "\n".join(unique_lines), 49_999),
            (None, "menu", 1),
        ]


def test_min_sites_threshold_is_exact_with_merged_sketches(spark):
    site_counts = [2000, *range(4995, 5005), 9000]
    text_col = array_join(
        F.filter(lit(site_counts), lambda count: col("id") < count).cast(
            "array<string>"
        ),
        "\n",
    )
    docs = spark.range(9000).select(
        col("id").alias("doc_id"), col("id").alias("source"), text_col.alias("text")
    )
    first_sketches, second_sketches = (
        build_site_sketches(extract_line_occurrences(docs.filter(predicate)))
        for predicate in ("doc_id < 4000", "doc_id > 3000")
    )
    actual = find_boilerplate_lines(
        merge_sketches(first_sketches.union(second_sketches)),
        extract_line_occurrences(docs),
        min_sites=5000,
    )
    expected = spark.range(1).select(
        explode(lit([str(count) for count in site_counts if count >= 5000])).alias(
            "line"
        )
    )
    assert collect_tuples(actual) == collect_tuples(expected.select(xxhash64("line")))


def test_empty_input(spark):
    assert collect_tuples(remove_boilerplate(make_documents_df(spark, []))) == []
