"""Logistic regression on a few categorical features, trained and evaluated in one pass.

With categorical features, the likelihood depends only on the label counts per feature combination.
Spark aggregates these into a table whose size is bounded by feature cardinality, not input size.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.models.evaluation import BacktestResult, Evaluation

_MAX_LOG_ODDS = 15.0
_MAX_NEWTON_ITERATIONS = 50


def backtest_logistic(
    examples: DataFrame,
    cardinalities: Mapping[str, int],
    label_col: str,
    is_training: Column,
    ridge: float = 1.0,
) -> BacktestResult:
    """Fit on the training rows and predict the positive-class ``probability`` for held-out rows.

    ``cardinalities`` maps each feature column to its number of categories, indexed from 0. Features
    are one-hot encoded. Without training rows, all weights are 0 and every probability is 0.5.
    """
    counts_df = examples.groupBy(is_training.alias("is_training"), *cardinalities).agg(
        F.count("*"), F.count_if(label_col)
    )
    counts = np.array(sorted(counts_df.collect()), dtype=np.int64).reshape(
        -1, len(cardinalities) + 3
    )
    train_mask = counts[:, 0] == 1
    totals = counts[:, -2]
    positives = counts[:, -1]
    one_hot = [
        np.eye(size)[codes]
        for size, codes in zip(cardinalities.values(), counts[:, 1:-2].T)
    ]
    design = np.hstack([np.ones((len(counts), 1)), *one_hot])
    weights = _fit(design[train_mask], totals[train_mask], positives[train_mask], ridge)

    base_rate = (
        positives[train_mask].sum() / totals[train_mask].sum()
        if train_mask.any()
        else 0.5
    )
    test_counts = totals[~train_mask], positives[~train_mask]
    evaluation = Evaluation(
        metric="log loss",
        rows=int(totals[~train_mask].sum()),
        model=_log_loss(_sigmoid(design[~train_mask] @ weights), *test_counts),
        baseline=_log_loss(base_rate, *test_counts),
    )
    predictions = examples.where(~is_training).withColumn(
        "probability", _predict_probability(weights, cardinalities)
    )
    return BacktestResult(predictions.drop(*cardinalities), evaluation)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def _fit(
    design: np.ndarray, totals: np.ndarray, positives: np.ndarray, ridge: float
) -> np.ndarray:
    """Maximise the L2-penalised likelihood by Newton's method, damped to avoid overshooting."""
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probabilities = _sigmoid(design @ weights)
        gradient = design.T @ (positives - totals * probabilities) - ridge * weights
        hessian = (design.T * (totals * probabilities * (1 - probabilities))) @ design
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        step_norm = np.abs(step).max()
        weights += step / max(1.0, step_norm)
        if step_norm < 1e-10:
            break
    return weights.round(9)


def _log_loss(
    probabilities: np.ndarray, totals: np.ndarray, positives: np.ndarray
) -> float | None:
    if not totals.any():
        return None
    probabilities = np.clip(probabilities, 1e-15, 1 - 1e-15)
    losses = -positives * np.log(probabilities) - (totals - positives) * np.log1p(
        -probabilities
    )
    return float(losses.sum() / totals.sum())


def _predict_probability(
    weights: np.ndarray, cardinalities: Mapping[str, int]
) -> Column:
    intercept, *feature_weights = np.split(
        weights, np.cumsum([1, *cardinalities.values()])[:-1]
    )
    log_odds = F.lit(intercept.item())
    for name, category_weights in zip(cardinalities, feature_weights):
        log_odds += F.get(F.lit(category_weights), name)
    clipped_log_odds = F.greatest(
        F.lit(-_MAX_LOG_ODDS), F.least(log_odds, F.lit(_MAX_LOG_ODDS))
    )
    return 1 / (1 + F.exp(-clipped_log_odds))
