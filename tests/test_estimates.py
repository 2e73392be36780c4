"""Tests that sketches stay within their error bounds and models outperform a baseline on held-out rows."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobmart.operators import label_scores, models, sketches
from jobmart.plans import learning, reporting
from jobmart.queries import dashboard, dashboard_sql, sightings, sightings_sql
from jobmart.queries import learning as learning_queries
from jobmart.sources.warehouse import Warehouse
from tests.support import (
    BASE_DATE,
    collect_dicts,
    make_df,
    make_posting,
    settings,
    measure_shuffle_sizes,
    collect_tuples,
)

EXAMPLE = {"id": "int", "label": "string", "terms": "array<string>"}
OTHER_PARTITIONING = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.enabled": "false",
}


def test_distinct_counts_are_within_five_percent(spark, data_dir, database):
    estimates = collect_tuples(sightings.approx_dashboard_counts(spark, data_dir))
    exact_counts = sorted(database.sql(sightings_sql.EXACT_DISTINCT_COUNTS).fetchall())
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    assert [row[3:] for row in estimates] == [
        pytest.approx(row[3:], rel=0.05, abs=2) for row in exact_counts
    ]


def test_distinct_counts_update_incrementally(spark, tmp_path):
    def update_counts(day, *job_ids):
        rows = [
            make_posting(job_id, run_date=BASE_DATE.replace(day=day), company="")
            for job_id in job_ids
        ]
        return collect_tuples(
            reporting.update_distinct_counts(
                make_df(spark, "raw_postings", rows), str(tmp_path)
            )
        )[0]

    assert update_counts(1) == ("all", "", 0, 0, 0)
    assert update_counts(1, "a", "b", None) == ("all", "", 3, 2, 0)
    assert (
        update_counts(2, "b", "c") == update_counts(2, "b", "c") == ("all", "", 5, 3, 0)
    )


def assert_frequency_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        name for name, mentions in exact_counts.items() if mentions >= 0.002 * total
    } <= {row[0] for row in estimates}
    for name, mentions, total_mentions in estimates:
        assert exact_counts[name] >= 0.001 * total and total_mentions == total
        assert abs(mentions - exact_counts[name]) <= 0.0005 * total


def test_frequent_skills(spark, data_dir, database):
    exact_counts = dict(database.sql(sightings_sql.EXACT_SKILL_MENTIONS).fetchall())
    assert_frequency_estimates(
        collect_tuples(sightings.approx_frequent_skills(spark, data_dir)), exact_counts
    )


def test_frequent_skills_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    raw_df = spark.range(100_000, numPartitions=2).selectExpr(
        "array('rare ' || id, 'Common ' || id % 240) AS skills"
    )
    exact_counts = Counter(
        name for i in range(100_000) for name in (f"rare {i}", f"common {i % 240}")
    )
    assert_frequency_estimates(
        collect_tuples(sketches.estimate_frequent_skills(raw_df)), exact_counts
    )
    assert (
        collect_tuples(
            sketches.estimate_frequent_skills(
                make_df(spark, "raw_postings", [make_posting("a", skills=None)])
            )
        )
        == []
    )


def test_age_quantile_rank_error_is_within_one_percent(spark, data_dir, database):
    ages_by_city = dict(database.sql(dashboard_sql.SORTED_AGES_PER_CITY).fetchall())
    estimates = collect_tuples(dashboard.approx_age_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (city, len(values)) for city, values in ages_by_city.items()
    )
    for city, size, *quantiles in estimates:
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                value
                in ages_by_city[city][
                    max(math.floor((q - 0.01) * size) - 1, 0) : math.ceil(
                        (q + 0.01) * size
                    )
                ]
            )


@pytest.mark.parametrize(
    ("job", "query", "margin"),
    [
        (learning.predict_levels, learning_queries.predict_experience_level, 0.10),
        (learning.predict_keywords, learning_queries.predict_missing_keyword, 0.25),
    ],
)
def test_predictions_beat_majority_baseline_regardless_of_partitioning(
    spark, data_dir, database, tmp_path, job, query, margin
):
    predictions = collect_tuples(job(Warehouse(spark, data_dir), str(tmp_path)))
    with settings(spark, OTHER_PARTITIONING):
        assert collect_tuples(query(spark, data_dir)) == predictions

    posting_ids = database.sql(
        "SELECT posting_id FROM fact_job_postings ORDER BY 1"
    ).fetchall()
    assert [row[:1] for row in predictions] == posting_ids
    label_counts = Counter(label for _, label, _, _ in predictions if label is not None)
    assert all(
        predicted in label_counts and 0 <= confidence <= 1
        for _, _, predicted, confidence in predictions
    )
    accuracy = (
        sum(label == predicted for _, label, predicted, _ in predictions)
        / label_counts.total()
    )
    baseline = max(label_counts.values()) / label_counts.total()
    assert accuracy > baseline + margin
    assert collect_tuples(spark.read.parquet(str(tmp_path / "accuracy"))) == [
        (label_counts.total(), accuracy, baseline)
    ]


def test_held_out_predictions_have_no_label_leakage(spark):
    rows = [
        {"id": i, "label": f"label {i}", "terms": [f"term {i}"] * 50} for i in range(40)
    ]
    predictions = collect_dicts(
        models.predict_held_out(make_df(spark, EXAMPLE, rows), "id", "?")
    )
    assert len(predictions) == 40 and all(
        row["prediction"] != row["label"] for row in predictions
    )


def test_classifies_many_labels_with_one_distinguishing_term_each(spark):
    label_expr = "CAST(id % 600 AS string) AS label"
    terms_expr = "array('a' || id % 600, 'b' || id) AS terms"
    df = spark.range(600 * 12).selectExpr("id", label_expr, terms_expr)
    assert (
        models.predict_held_out(df, "id", "?").filter("prediction = label").count()
        == 600 * 12
    )


def test_scoring_does_not_shuffle_a_row_once_per_label(spark):
    label_expr = "CAST(id % 200 AS string) AS label"
    terms_expr = "array('a' || id % 200, 'b' || id) AS terms"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        predictions_df = models.predict_held_out(
            spark.range(2000).selectExpr("id", label_expr, terms_expr), "id", "?"
        )
        assert max(measure_shuffle_sizes(predictions_df)) < 10 * 2000


@pytest.mark.parametrize("cells_at_once", [1, 1000])
def test_scores_are_summed_across_terms_and_rows_per_key(
    spark, monkeypatch, cells_at_once
):
    monkeypatch.setattr(label_scores, "_CELLS_AT_ONCE", cells_at_once)
    scale = label_scores.FIXED_POINT_SCALE
    row_schema = {
        "key": "int",
        "fold": "int",
        "first_fold": "int",
        "terms": "array<string>",
    }
    weight_schema = {
        "term": "string",
        "fold": "int",
        "labels": "array<string>",
        "gains": "array<int>",
        "costs": "array<int>",
    }
    rows = [
        (1, 0, 0, ["t", "t", ""]),
        (2, 0, 0, [""]),
        (3, 0, 0, ["new", None, ""]),
        (4, 0, 0, [""]),
        (4, 1, 0, [""]),
    ]
    rows += [(5, 2, 2, [""]), (6, 0, 0, None), (None, 0, 0, [""])]
    weights = [
        ("", 0, ["a", "b"], [0, 0], [scale, 0]),
        ("t", 0, ["a"], [3 * scale], None),
        ("", 1, ["c"], [scale], [0]),
    ]

    predictions_df = label_scores.predict_labels(
        make_df(spark, row_schema, [dict(zip(row_schema, values)) for values in rows]),
        len(rows),
        make_df(
            spark,
            weight_schema,
            [dict(zip(weight_schema, values)) for values in weights],
        ),
        folds=4,
    )

    denominators = {
        (1, "a"): 1 + math.exp(-4),
        (2, "b"): 2,
        (3, "b"): 1 + math.exp(-2),
        (4, "c"): 1 + 2 * math.exp(-1),
    }
    assert collect_tuples(predictions_df) == [
        (*prediction, round(1 / denom, 6)) for prediction, denom in denominators.items()
    ]


@pytest.mark.parametrize(("label", "expected"), [(None, "default"), ("only", "only")])
def test_predictions_without_training_data_have_zero_confidence(spark, label, expected):
    df = make_df(spark, EXAMPLE, [{"id": 1, "label": label, "terms": []}])
    assert collect_tuples(models.predict_held_out(df, "id", "default")) == [
        (1, label, expected, 0.0)
    ]


def test_role_segments_explain_variance_and_do_not_depend_on_partitioning(
    spark, data_dir, database, tmp_path
):
    segments = dict(
        collect_tuples(
            learning.segment_roles(Warehouse(spark, data_dir), str(tmp_path))
        )
    )
    with settings(spark, OTHER_PARTITIONING):
        assert (
            dict(collect_tuples(learning_queries.role_segments(spark, data_dir)))
            == segments
        )

    skills_sql = "SELECT posting_id, list(skill_id) FROM bridge_job_skill SEMI JOIN dim_skill USING (skill_id) GROUP BY 1"
    skills = {
        posting_id: frozenset(ids)
        for posting_id, ids in database.sql(skills_sql).fetchall()
    }
    clusters = defaultdict(list)
    for posting_id, segment in segments.items():
        clusters[segment].append(skills[posting_id])

    def sum_squared_distances(vectors):
        return sum(
            n - n * n / len(vectors)
            for n in Counter(skill for vector in vectors for skill in vector).values()
        )

    assert (
        segments.keys() == skills.keys()
        and len(clusters) >= 12
        and clusters.keys() <= set(range(24))
    )
    assert sum(len(set(vectors)) for vectors in clusters.values()) == len(
        set(skills.values())
    )
    assert sum(
        map(sum_squared_distances, clusters.values())
    ) <= 0.94 * sum_squared_distances(skills.values())
    summary_df = spark.read.parquet(str(tmp_path / "segments"))
    summary_rows = collect_tuples(
        summary_df, "segment", "postings", F.size("typical_skills") > 0
    )
    assert summary_rows == sorted(
        (segment, len(vectors), True) for segment, vectors in clusters.items()
    )


@pytest.mark.parametrize("baskets", [[], [["a"], ["a"]], [["a"], ["b"], ["a"]]])
def test_k_means_with_fewer_distinct_rows_than_clusters(spark, baskets):
    df = make_df(
        spark, EXAMPLE, [{"id": i, "terms": terms} for i, terms in enumerate(baskets)]
    )
    assignments = collect_tuples(models.k_means(df, "id", 24), "cluster")
    assert len(assignments) == len(baskets) and len(set(assignments)) == len(
        set(map(tuple, baskets))
    )
