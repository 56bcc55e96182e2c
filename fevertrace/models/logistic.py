"""Logistic regression on grouped binomial counts."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

MAX_CELLS = 100_000
MAX_NEWTON_STEPS = 100


def fit_logistic(
    counts_df: DataFrame,
    features: Sequence[Column],
    trials_col: str,
    events_col: str,
    penalty: float = 1.0,
) -> Column:
    """Return the fitted event probability as an expression; null if only one outcome occurs.

    ``counts_df`` has trial and event counts for each combination of categorical features. These are
    sufficient statistics, so the source rows are scanned once rather than once per iteration. The L2
    penalty is ``penalty / 2`` times the sum of squared slopes; the intercept is not penalised.
    """
    rows = (
        counts_df.select(trials_col, events_col, lit(1.0), *features)
        .limit(MAX_CELLS + 1)
        .collect()
    )
    if len(rows) > MAX_CELLS:
        raise ValueError(
            f"over {MAX_CELLS} cells: use pyspark.ml for continuous features"
        )
    data = np.array(sorted(rows), dtype=float).reshape(-1, len(features) + 3)
    n_trials = data[:, 0]
    n_events = data[:, 1]
    design = data[:, 2:]
    if not 0 < n_events.sum() < n_trials.sum():
        return lit(None).cast("double")
    intercept, *slopes = _maximise_likelihood(
        design, n_trials, n_events, penalty
    ).tolist()
    log_odds = sum(
        (slope * x for slope, x in zip(slopes, features, strict=True)), lit(intercept)
    )
    return 1 / (1 + exp(-log_odds))


def _maximise_likelihood(
    design: np.ndarray, trials: np.ndarray, events: np.ndarray, penalty: float
) -> np.ndarray:
    """Maximise the penalised likelihood using Newton's method with step halving."""
    penalty_matrix = np.diag([0.0] + [penalty] * (design.shape[1] - 1))

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        neg_log_likelihood = trials @ np.logaddexp(0, log_odds) - events @ log_odds
        return neg_log_likelihood + weights @ penalty_matrix @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (trials * probs - events) + penalty_matrix @ weights
        hessian = (design.T * (trials * probs * (1 - probs))) @ design + penalty_matrix
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-10:
            break
        # Allow a small tolerance: near the optimum, rounding error exceeds the change in loss.
        while loss(weights - step) > loss(weights) * (1 + 1e-12):
            step /= 2
        weights = weights - step
    return weights
