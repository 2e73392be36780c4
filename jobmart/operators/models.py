"""Two linear models that support any vocabulary size: a naive Bayes classifier and k-means.

Each model is a table with one row per term. Training is a count aggregation and scoring is a join and sum, so the
vocabulary and label set are never capped or collected to the driver. Scores are based on integer sums, so results are
deterministic regardless of partitioning, which MLlib's seeded algorithms do not guarantee.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from jobmart.operators.joins import join_lookup
from jobmart.operators.label_scores import FIXED_POINT_SCALE, predict_labels
from jobmart.sizing import spread
from jobmart.sources.scratch import discard, materialize, materialize_and_measure

NUM_FOLDS = 4
SMOOTHING = 0.3
# Appended to every row, so its count equals the row count. Real terms are prefixed to avoid colliding with it.
_BIAS_TERM = ""


def predict_held_out(df: DataFrame, key_col: str, default_label: str) -> DataFrame:
    """Return an out-of-fold ``prediction`` and ``confidence`` for each ``(key_col, label, terms)`` row, labelled or not.

    Rows are assigned to folds by hashing their terms, and each fold is predicted by a model trained on the other folds
    to prevent leakage. If those folds have no labels, the prediction falls back to the minimum label, or else
    ``default_label``, with zero confidence.
    """
    fold = pmod(F.hash(sort_array("terms")), lit(NUM_FOLDS)).alias("fold")
    with_folds = df.select(
        col(key_col).alias("key"), "label", fold, _with_bias_term("terms")
    )
    examples, (num_rows, min_label) = materialize_and_measure(
        with_folds.withColumn(
            "first_fold", F.min("fold").over(Window.partitionBy("key"))
        ),
        struct(F.count("*"), F.min("label")),
    )
    exploded_terms = spread(examples, "key").select("label", "fold", _explode_terms())
    fold_aggs = [count_if(col("fold") != i) for i in range(NUM_FOLDS)]
    term_counts = (
        exploded_terms.dropna(subset="label")
        .groupBy("term", "label")
        .agg(array(*fold_aggs).alias("counts"))
    )
    fold_counts = term_counts.select(
        "term", "label", posexplode("counts").alias("fold", "count")
    )
    counts = materialize(fold_counts.filter(col("count") > 0))

    return examples.join(
        predict_labels(examples, num_rows, _compute_term_weights(counts), NUM_FOLDS),
        "key",
        "left",
    ).select(
        col("key").alias(key_col),
        "label",
        coalesce("best", lit(min_label or default_label)).alias("prediction"),
        coalesce("confidence", lit(0.0)).alias("confidence"),
    )


def _compute_term_weights(counts: DataFrame) -> DataFrame:
    """Compute fixed-point log weights for the labels observed with each term and fold.

    Every term in a row incurs the label's unseen-term ``cost``, and observed terms add a ``gain``, so unseen term-label
    pairs need no stored weight. The bias term holds each label's cost and prior.
    """
    is_prior = col("term") == _BIAS_TERM
    smoothing_mass = SMOOTHING * counts.select("term").distinct().count()
    totals = counts.groupBy("label", "fold").agg(
        F.sum(when(is_prior, col("count"))).alias("rows"),
        F.sum(when(is_prior, 0).otherwise(col("count"))).alias("terms"),
    )

    def to_weight(gain: Column, cost: Column) -> Column:
        scaled_logs = [
            F.round(log(value) * FIXED_POINT_SCALE).cast("bigint")
            for value in (gain, cost)
        ]
        return struct(
            "label", scaled_logs[0].alias("gain"), scaled_logs[1].alias("cost")
        ).alias("weight")

    term_weights = counts.filter(~is_prior).select(
        "term", "fold", to_weight(1 + col("count") / SMOOTHING, lit(1))
    )
    priors = totals.select(
        lit(_BIAS_TERM),
        "fold",
        to_weight(col("rows"), (col("terms") + smoothing_mass) / SMOOTHING),
    )
    grouped = (
        term_weights.union(priors)
        .groupBy("term", "fold")
        .agg(collect_list("weight").alias("weights"))
    )
    weights = grouped.select(
        "term",
        "fold",
        "weights.label",
        "weights.gain",
        when(is_prior, col("weights.cost")),
    )
    return materialize(weights.toDF("term", "fold", "labels", "gains", "costs"))


def k_means(df: DataFrame, key_col: str, k: int, tolerance: float = 0.005) -> DataFrame:
    """Assign a ``cluster`` to each ``(key_col, terms)`` row, treating its terms as a binary feature vector.

    Clusters are seeded from the origin and from the terms that split the rows most evenly. Iteration stops when the
    relative reduction in the sum of squared errors (SSE) is no greater than ``tolerance``.
    """
    points, num_rows = materialize_and_measure(df, F.count("*"))
    exploded_terms = (
        spread(points, key_col)
        .select(key_col, _with_bias_term(array_distinct("terms")))
        .select(key_col, _explode_terms())
    )
    cluster_ids = range(k)

    def compute_cluster_stats(assignments: DataFrame) -> tuple[DataFrame, list]:
        """Return per-term cluster ``counts`` and per-cluster (row count, term count, sum of squared term counts)."""
        counts = expr(
            f"array({', '.join(f'count_if(cluster = {i})' for i in cluster_ids)})"
        ).alias("counts")
        stat_exprs = (
            f"struct(sum(IF(term = '', counts[{i}], 0)), sum(IF(term = '', 0, counts[{i}])),"
            f" sum(IF(term = '', 0, CAST(counts[{i}] AS decimal(18)) * counts[{i}])))"
            for i in cluster_ids
        )
        term_counts = materialize(
            assignments.select("cluster", _explode_terms()).groupBy("term").agg(counts)
        )
        return term_counts, list(term_counts.selectExpr(*stat_exprs).first())

    def assign_clusters(term_counts: DataFrame, stats: list) -> DataFrame:
        score_exprs = (
            (
                f"2 * sum(counts[{i}]) / {count} - {int(sum_squares) / count**2!r}D"
                if count
                else "NULL"
            )
            for i, (count, _, sum_squares) in enumerate(stats)
        )
        grouped = join_lookup(
            exploded_terms, term_counts, ["term"], spread_by=key_col
        ).groupBy(key_col)
        scores = expr(f"array({', '.join(score_exprs)})").alias("closeness")
        scored = grouped.agg(scores, collect_list("term").alias("terms"))
        return scored.withColumn(
            "cluster",
            (array_position("closeness", array_max("closeness")) - 1).cast("int"),
        )

    def compute_sse(stats: list) -> float:
        return sum(
            num_terms - int(sum_squares) / count
            for count, num_terms, sum_squares in stats
            if count
        )

    if not num_rows:
        return points.withColumn("cluster", lit(0))
    doc_freq = exploded_terms.filter(col("term") != _BIAS_TERM).groupBy("term").count()
    seeds = [
        row.term
        for row in doc_freq.orderBy(F.abs(2 * col("count") - num_rows), "term").take(
            k - 1
        )
    ]
    seed_matches = [
        when(array_contains("terms", seed), i) for i, seed in enumerate(seeds, 1)
    ]
    initial_cluster = coalesce(*seed_matches, lit(0))
    term_counts, stats = compute_cluster_stats(
        points.select(_with_bias_term(array_distinct("terms"))).withColumn(
            "cluster", initial_cluster
        )
    )
    while True:
        prev_term_counts = term_counts
        prev_sse = compute_sse(stats)
        term_counts, stats = compute_cluster_stats(assign_clusters(term_counts, stats))
        discard(prev_term_counts)
        if compute_sse(stats) >= prev_sse * (1 - tolerance):
            return points.join(
                assign_clusters(term_counts, stats).select(key_col, "cluster"), key_col
            )


def _with_bias_term(terms: Column | str) -> Column:
    return array_append(
        transform(terms, lambda term: concat(lit("+"), term)), _BIAS_TERM
    ).alias("terms")


def _explode_terms() -> Column:
    return explode("terms").alias("term")
