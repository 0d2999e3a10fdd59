"""A factorization machine (Rendle, 2010) fitted with a single pass over the samples.

The prediction is linear in the channels and their pairwise products. Under squared loss, the exact
full-batch gradient therefore depends only on the moments of those terms. Spark computes the moments
once, and the optimizer takes the same steps as if it rescanned the data on every iteration.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chronowave.defaults import SEED
from chronowave.functions.batches import map_channels
from chronowave.operators.moments import Moments, compute_moments

# Adam's decay rates, and its epsilon to avoid division by zero (Kingma and Ba, 2015).
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: an intercept, plus a linear weight and a latent factor vector per channel."""

    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    @property
    def interactions(self) -> np.ndarray:
        """The pairwise channel interaction weights as a strictly upper triangular matrix."""
        return np.triu(self.factors @ self.factors.T, 1)

    def transform(self, samples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return samples.withColumn(
            "prediction", map_channels(self._predict, pa.float64())
        )

    def _predict(self, channels: np.ndarray) -> pa.Array:
        effective_weights = (
            np.einsum("sa,ab->sb", channels, self.interactions) + self.linear
        )
        return pa.array(self.intercept + (effective_weights * channels).sum(axis=1))


@dataclass(frozen=True)
class FactorizationRegressor:
    """Minimizes squared loss with full-batch AdamW, no regularization and random initialization."""

    factors: int = 8
    steps: int = 100
    step_size: float = 0.04
    initial_spread: float = 0.01
    seed: int = SEED

    def fit(
        self, train: DataFrame, initial_factors: np.ndarray | None = None
    ) -> FactorizationMachine:
        """Fit ``label`` from ``channels``; ``initial_factors`` overrides random initialization."""
        moments = compute_moments(train, "label", _add_interaction_terms)
        if moments is None:
            raise ValueError("there are no training samples")
        if initial_factors is None:
            # Recover the channel count: n channels give n * (n + 1) / 2 terms, excluding the label.
            n_channels = math.isqrt(2 * (len(moments.mean) - 1))
            rng = np.random.default_rng(self.seed)
            initial_factors = rng.normal(
                0, self.initial_spread, (n_channels, self.factors)
            )

        parameters = np.concatenate(
            [np.zeros(1 + len(initial_factors)), initial_factors.ravel()]
        )
        first_moment, second_moment = np.zeros((2, len(parameters)))
        for step in range(1, self.steps + 1):
            gradient = _compute_gradient(
                _unpack_parameters(parameters, len(initial_factors)), moments
            )
            first_moment += (1 - _ADAM_BETA1) * (gradient - first_moment)
            second_moment += (1 - _ADAM_BETA2) * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - _ADAM_BETA2**step)) + _EPSILON
            parameters -= (
                self.step_size * first_moment / (1 - _ADAM_BETA1**step) / scale
            )
        return _unpack_parameters(parameters, len(initial_factors))


def _unpack_parameters(parameters: np.ndarray, n_channels: int) -> FactorizationMachine:
    intercept, linear, factors = np.split(parameters, [1, 1 + n_channels])
    return FactorizationMachine(
        intercept.item(), linear, factors.reshape(n_channels, -1)
    )


def _add_interaction_terms(channels: np.ndarray) -> np.ndarray:
    left_idx, right_idx = np.triu_indices(channels.shape[1], 1)
    return np.hstack([channels, channels[:, left_idx] * channels[:, right_idx]])


def _compute_gradient(model: FactorizationMachine, moments: Moments) -> np.ndarray:
    """Return the MSE gradient with respect to the intercept, linear weights and factors."""
    n_channels = len(model.linear)
    pair_idx = np.triu_indices(n_channels, 1)
    residual_weights = np.concatenate(
        [model.linear, model.interactions[pair_idx], [-1.0]]
    )
    mean_error = model.intercept + residual_weights @ moments.mean
    term_grad = 2 * (
        np.einsum("ab,b->a", moments.scatter, residual_weights) / moments.n
    )
    term_grad += 2 * mean_error * moments.mean
    interaction_grad = np.zeros((n_channels, n_channels))
    interaction_grad[pair_idx] = term_grad[n_channels:-1]
    factor_grad = (interaction_grad + interaction_grad.T) @ model.factors
    return np.concatenate(
        [[2 * mean_error], term_grad[:n_channels], factor_grad.ravel()]
    )
