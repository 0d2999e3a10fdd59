"""Single-pass cross-validation of the linear regressor's regularization parameters.

Per-fold moments are sufficient statistics both for fitting on any union of folds and for evaluating
on a held-out fold, so additional folds and parameter combinations need no extra passes.
"""

from collections.abc import Sequence
from functools import reduce
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame

from chronowave.models.tuning import ParamMap, Trial
from chronowave.operators.moments import Moments, compute_moments_by_fold

_MAX_SWEEPS = 10_000
_TOLERANCE = 1e-11


def search_penalties(
    train: DataFrame, param_grid: Sequence[ParamMap], fold: Column
) -> list[Trial]:
    """Return the mean held-out RMSE of age for each ``regParam`` and ``elasticNetParam`` pair.

    Returns an empty list if there are fewer than two non-empty folds, as nothing can be held out.
    """
    fold_moments = [
        moments
        for _, moments in sorted(compute_moments_by_fold(train, "age", fold).items())
    ]
    if len(fold_moments) < 2:
        return []
    reg_params = np.array([params["regParam"] for params in param_grid])
    l1_ratios = np.array([params["elasticNetParam"] for params in param_grid])
    rmse_by_fold = []
    for held_out in fold_moments:
        train_moments = reduce(
            Moments.merge, (other for other in fold_moments if other is not held_out)
        )
        rmse_by_fold.append(
            map(held_out.rmse, *solve_elastic_net(train_moments, reg_params, l1_ratios))
        )
    return [
        Trial(params, fmean(scores))
        for params, scores in zip(param_grid, zip(*rmse_by_fold))
    ]


def solve_elastic_net(
    moments: Moments, reg_params: np.ndarray, l1_ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize MLlib's elastic-net objective; return an intercept and weights per parameter pair.

    Uses coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, 2010).
    """
    feature_std = moments.deviation[:-1]
    target_std = moments.deviation[-1]
    scale = np.divide(
        1, feature_std, out=np.zeros_like(feature_std), where=feature_std > 0
    )
    correlation = moments.covariance[:-1, :-1] * np.outer(scale, scale)
    np.fill_diagonal(correlation, 0)
    target_cov = moments.covariance[:-1, -1] * scale
    l1_penalty = reg_params * l1_ratios
    l2_shrinkage = 1 + reg_params * (1 - l1_ratios) / (target_std or 1.0)

    scaled_weights = np.zeros((len(scale), len(reg_params)))
    for _ in range(_MAX_SWEEPS):
        prev_weights = scaled_weights.copy()
        for channel in range(len(scale)):
            residual_cov = target_cov[channel] - correlation[channel] @ scaled_weights
            scaled_weights[channel] = (
                residual_cov - np.clip(residual_cov, -l1_penalty, l1_penalty)
            ) / l2_shrinkage
        if np.abs(scaled_weights - prev_weights).max() < _TOLERANCE:
            break
    weights = scaled_weights.T * scale
    return moments.mean[-1] - weights @ moments.mean[:-1], weights
