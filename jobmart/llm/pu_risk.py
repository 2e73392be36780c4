"""Positive-unlabelled (PU) risk minimisation, expressed as sums that can be aggregated across tasks.

The risk is the non-negative estimator of Kiryo et al. (NeurIPS 2017). With class prior p and logistic loss l it is

    p E_P[l(g)] + max(0, E_U[l(-g)] - p E_P[l(-g)])

for positives P and unlabelled rows U. For a linear g this is the maximum of two convex functions, the positive-only
risk and the unbiased risk, so Newton's method converges in a few passes over the data.
"""

import math
from collections.abc import Callable

import numpy as np

_ERROR_MARGIN = 0.1
_CONVERGENCE_TOLERANCE = 1e-4
_MAX_ITERATIONS = 40
_BISECTION_STEPS = 40


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Apply the logistic function element-wise."""
    return (1 + np.tanh(margins / 2)) / 2


def compute_loss_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count, negative-class loss, feature sums, and the loss gradient and Hessian as one flat vector."""
    margins = features @ weights
    scores = sigmoid(margins)
    hessian = (features.T * (scores * (1 - scores))) @ features
    loss = np.logaddexp(0, margins).sum()
    return np.hstack(
        [len(features), loss, features.sum(axis=0), scores @ features, hessian.ravel()]
    )


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the fraction of positives among unlabelled rows from two histograms ordered by descending score.

    Only positives score above a high enough threshold, so the ratio of the two tail fractions gives the prior. The
    threshold with the lowest upper confidence bound is used (Garg et al., NeurIPS 2021). Two standard errors are
    subtracted, because an overestimate lets low-quality rows through while an underestimate only reduces confidence.
    """
    sample_sizes = np.array([positive_hist.sum(), unlabelled_hist.sum()])
    has_positives = np.cumsum(positive_hist) > 0
    positive_tail = np.cumsum(positive_hist)[has_positives] / sample_sizes[0]
    unlabelled_tail = np.cumsum(unlabelled_hist)[has_positives] / sample_sizes[1]
    threshold_index = np.argmin(
        (
            unlabelled_tail
            + np.sqrt(math.log(4 / _ERROR_MARGIN) / (2 * sample_sizes)).sum()
        )
        / positive_tail
    )
    prior = min(unlabelled_tail[threshold_index] / positive_tail[threshold_index], 1.0)
    return float(
        max(
            prior - 2 * math.sqrt(prior * (1 - prior) * (1 / sample_sizes).sum()),
            prior / 2,
        )
    )


def minimise_risk(
    loss_sums_fn: Callable[[np.ndarray], np.ndarray],
    num_features: int,
    prior: float,
    l2_penalty: float,
) -> np.ndarray:
    """Return the risk-minimising weights. ``loss_sums_fn`` gives ``compute_loss_sums`` for positive and unlabelled rows."""
    best_weights = np.zeros(num_features)
    step = np.zeros(num_features)
    best_risk = math.inf
    for _ in range(_MAX_ITERATIONS):
        weights = best_weights + step
        branches = _compute_risk_branches(
            loss_sums_fn(weights), weights, prior, l2_penalty
        )
        risk = max(value for value, _, _ in branches)
        if risk >= best_risk:
            step = step / 2
            continue
        best_weights, best_risk = weights, risk
        predicted_risk, step = _compute_newton_step(branches)
        if best_risk - predicted_risk < _CONVERGENCE_TOLERANCE:
            break
    return best_weights


def _compute_risk_branches(
    loss_sums: np.ndarray, weights: np.ndarray, prior: float, l2_penalty: float
) -> list[tuple]:
    """Return the value, gradient and Hessian of the positive-only and unbiased risks. Both use l(g) = l(-g) - g."""
    num_features = len(weights)
    means = [
        np.split(sums[1:] / sums[0], [1, 1 + num_features, 1 + 2 * num_features])
        for sums in loss_sums
    ]
    linear_term = prior * means[0][1]
    return [
        (
            scale * loss[0]
            - linear_term @ weights
            + l2_penalty * weights @ weights / 2,
            scale * gradient - linear_term + l2_penalty * weights,
            scale * hessian.reshape(num_features, num_features)
            + l2_penalty * np.eye(num_features),
        )
        for scale, (loss, _, gradient, hessian) in zip((prior, 1), means)
    ]


def _compute_newton_step(branches: list[tuple]) -> tuple[float, np.ndarray]:
    """Minimise the maximum of the two quadratic models, returning the predicted risk and the step.

    That step also minimises a convex combination of the two, found by bisection that shifts weight to the higher model.
    """
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        alpha = (low + high) / 2
        _, gradient, hessian = (
            (1 - alpha) * positive + alpha * unbiased
            for positive, unbiased in zip(*branches)
        )
        step = -np.linalg.solve(hessian, gradient)
        predicted_risks = [
            value + grad @ step + step @ hess @ step / 2
            for value, grad, hess in branches
        ]
        low, high = (
            (alpha, high) if predicted_risks[1] > predicted_risks[0] else (low, alpha)
        )
    return max(predicted_risks), step
