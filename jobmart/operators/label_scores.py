"""Label prediction with a linear model stored as a table of arbitrary size.

The full row-by-label score matrix is too large to shuffle. Instead, rows are hash-partitioned into blocks, each block
is cogrouped with the weights of the terms it contains, and each task emits only the top-scoring labels.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    pmod,
    transform,
    xxhash64,
)

from jobmart.session import enable_pickle_by_value

FIXED_POINT_SCALE = 1_000_000
_ROWS_PER_BLOCK = 50_000
_CELLS_AT_ONCE = 1 << 24


def predict_labels(
    rows: DataFrame, num_rows: int, weights: DataFrame, folds: int
) -> DataFrame:
    """Return the ``best`` label and its ``confidence`` for each ``key``.

    ``rows`` has approximately ``num_rows`` rows of ``(key, fold, first_fold, terms)``. ``weights`` has ``labels`` and
    ``gains`` arrays per ``term`` and ``fold``. The bias term also has ``costs``, the penalty for each additional term.
    Scores are summed across rows that share a key, so those rows must have the same ``first_fold``.
    Keys whose folds have no labels are omitted.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks_per_fold = math.ceil(max(num_rows / _ROWS_PER_BLOCK, cores) / folds)
    block = (
        pmod(xxhash64("key"), lit(blocks_per_fold)) * folds + col("first_fold")
    ).alias("block")
    valid_df = rows.dropna(subset=["key", "terms"])
    block_terms = valid_df.select(
        block, "fold", explode(array_distinct("terms")).alias("term")
    ).distinct()
    block_weights = weights.join(block_terms, ["term", "fold"]).withColumn(
        "term", concat_ws(":", "fold", "term")
    )
    terms = transform(
        "terms", lambda term: concat(col("fold").cast("string"), lit(":"), term)
    )
    blocks = (
        valid_df.select(block, "key", "fold", terms.alias("terms"))
        .groupBy("block")
        .cogroup(block_weights.groupBy("block"))
    )
    enable_pickle_by_value()
    scored = blocks.applyInArrow(
        _score_block, f"key {dict(rows.dtypes)['key']}, best string, odds double"
    )
    return scored.select("key", "best", F.round(1 / col("odds"), 6).alias("confidence"))


def _score_block(rows: pa.Table, weights: pa.Table) -> pa.Table:
    priors = weights.filter(pc.is_valid(weights["costs"]))
    rows = rows.filter(pc.is_in(rows["fold"], priors["fold"])).sort_by("key")
    if not rows.num_rows:
        return pa.table(
            {
                "key": rows["key"],
                "best": pa.array([], pa.string()),
                "odds": pa.array([], pa.float64()),
            }
        )
    scorer = _BlockScorer(weights, priors)
    lengths = pc.list_value_length(rows["terms"]).to_numpy()
    key_starts = _run_start_indices(rows["key"].to_numpy())
    cell_offsets = (np.cumsum(lengths, dtype=np.int64) - lengths)[key_starts] * len(
        scorer.labels
    )
    chunk_bounds = [
        *key_starts[_run_start_indices(cell_offsets // _CELLS_AT_ONCE)],
        rows.num_rows,
    ]
    return pa.concat_tables(
        scorer.winners(rows.slice(start, end - start))
        for start, end in pairwise(chunk_bounds)
    )


class _BlockScorer:
    """Scores rows using one block's weights. ``labels`` is sorted descending so ties go to the greatest label."""

    def __init__(self, weights: pa.Table, priors: pa.Table) -> None:
        self.labels = pc.unique(pc.list_flatten(priors["labels"])).sort("descending")
        self.terms, self.gains, term_labels = (
            weights[name].combine_chunks() for name in ("term", "gains", "labels")
        )
        self.label_nos = pa.ListArray.from_arrays(
            term_labels.offsets, pc.index_in(term_labels.values, self.labels)
        )
        self.costs = np.zeros(
            (pc.max(priors["fold"]).as_py() + 1, len(self.labels)), np.int64
        )
        self.is_known = np.zeros(self.costs.shape, bool)
        for fold, labels, costs in zip(
            priors["fold"].to_pylist(), priors["labels"], priors["costs"]
        ):
            label_ids = pc.index_in(labels.values, self.labels).to_numpy()
            self.costs[fold, label_ids], self.is_known[fold, label_ids] = (
                costs.values.to_numpy(),
                True,
            )

    def winners(self, rows: pa.Table) -> pa.Table:
        """Return each key's ``best`` label and ``odds`` (1 / softmax probability). ``rows`` must be sorted by key."""
        folds = rows["fold"].to_numpy()
        lengths = pc.list_value_length(rows["terms"]).to_numpy()
        term_ids = (
            pc.index_in(pc.list_flatten(rows["terms"]), self.terms)
            .fill_null(-1)
            .to_numpy()
        )
        unique_ids, inverse = np.unique(term_ids, return_inverse=True)
        label_ids, gains = (
            arr.take(pa.array(unique_ids, mask=unique_ids < 0))
            for arr in (self.label_nos, self.gains)
        )
        matrix = np.zeros((len(unique_ids), len(self.labels)), np.int64)
        matrix[
            label_ids.value_parent_indices().to_numpy(), label_ids.flatten().to_numpy()
        ] = gains.flatten().to_numpy()

        row_gains = np.stack(
            [
                matrix[indices].sum(axis=0)
                for indices in np.split(inverse, np.cumsum(lengths)[:-1])
            ]
        )
        int_scores = row_gains - (lengths - 1)[:, None] * self.costs[folds]
        is_known = self.is_known[folds]
        key_starts = _run_start_indices(rows["key"].to_numpy())
        if len(key_starts) < rows.num_rows:
            int_scores = np.add.reduceat(int_scores, key_starts)
            is_known = np.logical_or.reduceat(is_known, key_starts)
        scores = np.where(is_known, int_scores / FIXED_POINT_SCALE, -np.inf)
        odds = np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        best_labels = self.labels.take(scores.argmax(axis=1))
        return pa.table(
            {"key": rows["key"].take(key_starts), "best": best_labels, "odds": odds}
        )


def _run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))
