"""Document quality classifier trained with positive-unlabelled (PU) learning on trusted documents and web text.

The texts are scanned once to build a narrow feature table. The class prior and the risk are then computed over the
full table without sampling: each pass aggregates a few thousand values in Spark.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, lit, struct

from jobmart.llm.pu_risk import (
    estimate_prior,
    compute_loss_sums,
    minimise_risk,
    sigmoid,
)
from jobmart.llm.row_keys import DOCUMENT_KEY_COLUMNS, document_hashes
from jobmart.llm.tasks import to_list_array, map_column
from jobmart.llm.text_features import FEATURE_NAMES, extract_text_features
from jobmart.operators.key_filter import bloom_anti_join
from jobmart.session import enable_pickle_by_value
from jobmart.sizing import choose_num_partitions
from jobmart.sources.scratch import materialize

MIN_SCORE = 0.3
_RIDGE_PENALTY = 3e-3
_MIN_FEATURE_SCALE = 2e-3
_ANOMALY_BIN_EDGES = np.linspace(0, 20, 1000)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on each feature's deviation above or below its mean in trusted documents."""

    centre: np.ndarray
    spread: np.ndarray
    prior: float = 0.5
    weights: tuple[float, ...] = (0.0,) * (1 + 2 * len(FEATURE_NAMES))

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept and the log-scaled excess of each z-score above 2 and below -2."""
        z_scores = (features - self.centre) / self.spread
        excess = np.maximum(np.hstack([z_scores, -z_scores]) - 2, 0)
        return np.hstack([np.ones((len(features), 1)), np.log1p(excess)])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return positive-class probabilities, rounded so that summation order does not affect the result."""
        probabilities = sigmoid(self.inputs(features) @ self.weights)
        return np.where(
            features[:, FEATURE_NAMES.index("no_words")], 0, probabilities.round(6)
        )


def apply_quality_model(model: QualityModel, features: DataFrame) -> DataFrame:
    """Score each row, replacing the ``features`` column with ``score``."""

    def score_batch(feature_array: pa.ListArray) -> list[np.ndarray]:
        return [model.scores(_to_feature_matrix(feature_array))]

    return map_column(
        features,
        "features",
        {"score": pa.float64()},
        lambda: score_batch,
        rows_at_once=10_000,
    )


def fit_quality_model(features: DataFrame) -> QualityModel:
    """Fit a model to the output of ``extract_text_features`` with an added ``trusted`` column.

    All rows, trusted or not, form the unlabelled sample. If no row is trusted, the model is left untrained and scores
    every non-blank text 0.5.
    """
    moments, _ = _aggregate_statistic(
        features, lambda x: np.hstack([len(x), x.sum(axis=0), (x**2).sum(axis=0)])
    )
    mean, mean_square = np.split(moments[1:] / max(moments[0], 1), 2)
    model = QualityModel(
        mean, np.sqrt(np.maximum(mean_square - mean**2, _MIN_FEATURE_SCALE**2))
    )
    if not moments[0]:
        return model

    def compute_anomaly_histogram(matrix: np.ndarray) -> np.ndarray:
        anomaly_scores = np.linalg.norm(model.inputs(matrix)[:, 1:], axis=1)
        return np.bincount(
            np.searchsorted(_ANOMALY_BIN_EDGES, anomaly_scores),
            minlength=len(_ANOMALY_BIN_EDGES) + 1,
        )

    def sum_losses(weights: np.ndarray) -> np.ndarray:
        return _aggregate_statistic(
            features, lambda x: compute_loss_sums(model.inputs(x), weights)
        )

    prior = estimate_prior(*_aggregate_statistic(features, compute_anomaly_histogram))
    return replace(
        model,
        prior=prior,
        weights=tuple(
            minimise_risk(sum_losses, len(model.weights), prior, _RIDGE_PENALTY)
        ),
    )


def compute_quality_scores(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fit a model to ``docs`` and the ``trusted`` keys, and return ``key`` and a ``score`` in [0, 1] for each row.

    Scoring uses only the text, so identical texts get the same score. Null, empty and blank texts score 0, and long
    texts are not truncated. Rows with a null key are scored but never trusted, duplicate rows are each scored, and
    trusted keys are deduplicated. Other columns are ignored, and empty input produces empty output.
    """
    return _fit_and_score(docs, trusted, key, text).toDF(key, "score")


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    min_score: float = MIN_SCORE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows below ``min_score``, keeping all columns. Each row is scored on its own text, regardless of its key."""
    rejected = _fit_and_score(
        docs, trusted, key, text, *document_hashes(key, text)
    ).filter(col("score") < min_score)
    hashed_docs = docs.select(struct("*").alias("row"), *document_hashes(key, text))
    return bloom_anti_join(
        hashed_docs, materialize(rejected.select(*DOCUMENT_KEY_COLUMNS).distinct())
    ).select("row.*")


def _fit_and_score(
    docs: DataFrame,
    trusted: DataFrame,
    key: str,
    text: str,
    *passthrough_columns: Column,
) -> DataFrame:
    texts = docs.select(
        col(key).alias("id"), *passthrough_columns, col(text).alias("text")
    )
    text_features = extract_text_features(texts, keep=texts.drop("text").columns)
    trusted_ids = trusted.select(
        col(key).alias("id"), lit(True).alias("trusted")
    ).distinct()
    features = materialize(
        text_features.join(trusted_ids, "id", "left").fillna(False, "trusted")
    )
    model = fit_quality_model(features.coalesce(choose_num_partitions(features)))
    return apply_quality_model(model, features.drop("trusted"))


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return (
        features.flatten().to_numpy().astype(np.float64).reshape(-1, len(FEATURE_NAMES))
    )


def _aggregate_statistic(
    features: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Aggregate an additive statistic of the feature matrix, separately for trusted rows and for all rows."""
    zeros = np.tile(statistic(np.empty((0, len(FEATURE_NAMES)))), 2).astype(np.float64)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = zeros.copy()
        for batch in batches:
            matrix = _to_feature_matrix(batch["features"])
            total += np.hstack(
                [
                    statistic(matrix[batch["trusted"].to_numpy(zero_copy_only=False)]),
                    statistic(matrix),
                ]
            )
        yield pa.record_batch({"sums": to_list_array([total])})

    enable_pickle_by_value()
    partial_sums = features.select("features", "trusted").mapInArrow(
        sum_partition, "sums array<double>"
    )
    # Append a zero vector: a table with no files runs no tasks, and Summarizer.sum fails on empty input.
    padded = partial_sums.union(
        features.sparkSession.range(0, 1, 1, 1).select(
            array_repeat(lit(0.0), len(zeros))
        )
    )
    return (
        padded.agg(Summarizer.sum(array_to_vector(col("sums"))))
        .first()[0]
        .toArray()
        .reshape(2, -1)
    )
