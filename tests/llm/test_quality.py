import zlib

import numpy as np
import pytest

from jobmart.llm import queries
from jobmart.llm.pu_risk import estimate_prior, compute_loss_sums, minimise_risk
from jobmart.llm.quality import drop_low_quality, compute_quality_scores
from jobmart.llm.tables import read_trusted_doc_ids
from tests.llm.corpus import make_documents_df, generate_prose, read_table_rows
from tests.support import collect_dicts, collect_tuples


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    result = collect_dicts(queries.quality_scores(spark, data_dir))
    assert len(result) == len(read_table_rows(data_dir, "documents"))
    for row in result:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = {row["doc_id"]: row["predicted"] for row in result if row["held_out"]}
    assert not any(
        doc_id in held_out
        for (doc_id,) in collect_tuples(read_trusted_doc_ids(spark, data_dir))
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    prediction == label
                    for doc_id, prediction in held_out.items()
                    if labels.get(doc_id) == label
                ]
            )
            >= 0.9
        )


def test_detects_low_quality_without_negative_labels_and_scores_edge_cases(spark):
    # Deliberately corrupted prose.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " $$ "),
        lambda text: text[:20] * 40,
    ]
    clean_rows = [(i, generate_prose(i)) for i in range(400)]
    corrupted_rows = [
        (1000 + i, corruptions[i % 3](generate_prose(-i))) for i in range(120)
    ]
    edge_case_rows = [
        (2000, None),
        (2001, ""),
        (2002, generate_prose(7)),
        (2002, generate_prose(7)),
        (None, generate_prose(7)),
        (2003, generate_prose(8, 30_000)),
    ]
    trusted = make_documents_df(
        spark, [(i // 2, None) for i in range(400)] + [(None, None), (9999, None)]
    )
    scored_rows = collect_tuples(
        compute_quality_scores(
            make_documents_df(spark, clean_rows + corrupted_rows + edge_case_rows),
            trusted,
        )
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == 526 and 0 <= scores[2003] <= 1
    assert (
        min(scores[doc_id] for doc_id, _ in clean_rows)
        >= 0.3
        > max(scores[doc_id] for doc_id, _ in corrupted_rows)
    )
    assert (
        scores[2000] == scores[2001] == 0 and scores[2002] == scores[None] == scores[7]
    )


def test_filters_rows_with_null_or_duplicate_ids_independently(spark):
    clean_rows = [(i, generate_prose(i)) for i in range(300)] + [
        (None, generate_prose(5))
    ]
    # Deliberately corrupted prose; some rows share an ID with a clean document.
    corrupted_rows = [
        (doc_id, generate_prose(f"junk {doc_id}").replace(" ", " $$ "))
        for doc_id in (*range(290, 350), None)
    ]
    filtered = drop_low_quality(
        make_documents_df(spark, clean_rows + corrupted_rows),
        make_documents_df(spark, clean_rows[:200]),
    )
    assert collect_tuples(filtered, "doc_id", "text") == clean_rows


def test_handles_empty_trusted_set_and_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert collect_tuples(
        compute_quality_scores(
            make_documents_df(spark, [(1, "words"), (2, None)]), empty_df
        )
    ) == [(1, 0.5), (2, 0)]
    assert collect_tuples(compute_quality_scores(empty_df, empty_df)) == []


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_recovers_class_prior_and_minimises_non_negative_risk(prior):
    rng = np.random.default_rng(1)
    positive = rng.normal(0, 1, 20_000)
    unlabelled = rng.normal(0, 1, 50_000) + 6 * (rng.random(50_000) > prior)
    histograms = [
        np.histogram(samples, np.linspace(-6, 12, 200))[0]
        for samples in (positive, unlabelled)
    ]
    assert estimate_prior(*histograms) == pytest.approx(prior, abs=0.02)

    feature_matrices = [
        np.column_stack([np.ones(len(samples)), samples])
        for samples in (positive, unlabelled)
    ]

    def compute_risk(weights, assumed_prior):
        positive_logits, unlabelled_logits = (
            features @ weights for features in feature_matrices
        )
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - assumed_prior * np.logaddexp(0, positive_logits).mean()
        )
        return (
            assumed_prior * np.logaddexp(0, -positive_logits).mean()
            + max(negative_risk, 0)
            + 1e-3 * weights @ weights / 2
        )

    # If the prior is overestimated, the unbiased risk is unbounded below; only the non-negative clamp bounds it.
    for assumed_prior in (prior, prior + 0.1):
        best_weights = minimise_risk(
            lambda weights: np.array(
                [compute_loss_sums(features, weights) for features in feature_matrices]
            ),
            2,
            assumed_prior,
            1e-3,
        )
        assert all(
            compute_risk(best_weights, assumed_prior)
            <= compute_risk(best_weights + step, assumed_prior) + 1e-3
            for step in rng.normal(0, 0.3, (50, 2))
        )
