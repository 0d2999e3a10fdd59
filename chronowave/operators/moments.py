"""Single-pass computation of means and cross-products for many variables.

These are sufficient statistics for correlations and least-squares models, and their size depends
only on the number of variables.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from chronowave.functions.batches import as_matrix
from chronowave.operators.distribution import partitions

_PARTIAL_SCHEMA = "fold long, n long, mean array<double>, scatter array<double>"
_ROWS_PER_MATMUL = 2_048


@dataclass(frozen=True)
class Moments:
    """Count, means and scatter matrix (centred cross-products); the last variable is the target."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        """Compute moments from one row per sample. Constant columns get a scatter of exactly 0."""
        centred = values - values[0]
        offset = centred.mean(axis=0)
        centred -= offset
        return cls(len(values), values[0] + offset, centred.T @ centred)

    def merge(self, other: "Moments") -> "Moments":
        """Combine the moments of two sets of samples (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        correction = np.outer(delta, delta * (self.n * other.n / n))
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + correction,
        )

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance matrix."""
        return self.scatter / self.n

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(self.scatter.diagonal() / self.n)

    def rmse(self, intercept: float, weights: np.ndarray) -> float:
        """Return the RMSE of a linear model that predicts the target from the other variables."""
        residual_weights = np.append(weights, -1.0)
        variance = max(residual_weights @ self.covariance @ residual_weights, 0.0)
        return float(
            np.sqrt(variance + (intercept + residual_weights @ self.mean) ** 2)
        )


def compute_moments_by_fold(
    samples: DataFrame,
    target: str,
    fold: Column,
    expand: Callable[[np.ndarray], np.ndarray] = np.asarray,
    fan_in: int = 64,
) -> dict[int, Moments]:
    """Compute the moments of ``expand(channels)`` and ``target`` for a small number of folds.

    Each task aggregates its own partition. The partial results are then merged by tree
    aggregation, ``fan_in`` at a time.
    """

    def iter_chunk_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, Moments]]:
        for batch in batches:
            folds = batch["fold"].to_numpy()
            targets = batch[target].to_numpy()
            channels = as_matrix(batch["channels"])
            for fold_idx in np.unique(folds).tolist():
                fold_rows = np.flatnonzero(folds == fold_idx)
                for start in range(0, len(fold_rows), _ROWS_PER_MATMUL):
                    rows = fold_rows[start : start + _ROWS_PER_MATMUL]
                    values = np.column_stack([expand(channels[rows]), targets[rows]])
                    yield fold_idx, Moments.of(values)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _serialize_moments(_merge_fold_moments(iter_chunk_moments(batches)))

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_moments(_merge_fold_moments(_deserialize_moments(batches)))

    inputs = samples.select(fold.cast("long").alias("fold"), "channels", target)
    partials = inputs.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA)
    num_partitions = partitions(inputs)
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        repartitioned = partials.repartitionById(num_partitions, spark_partition_id())
        partials = repartitioned.mapInArrow(merge_partials, _PARTIAL_SCHEMA)
    return _merge_fold_moments(_deserialize_moments(partials.toArrow().to_batches()))


def compute_moments(
    samples: DataFrame,
    target: str,
    expand: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> Moments | None:
    """Return the moments of ``expand(channels)`` and ``target``, or ``None`` for empty input."""
    return compute_moments_by_fold(samples, target, lit(0), expand).get(0)


def _merge_fold_moments(partials: Iterable[tuple[int, Moments]]) -> dict[int, Moments]:
    totals: dict[int, Moments] = {}
    for fold, partial in partials:
        totals[fold] = totals[fold].merge(partial) if fold in totals else partial
    return totals


def _serialize_moments(moments_by_fold: dict[int, Moments]) -> Iterator[pa.RecordBatch]:
    for fold, moments in moments_by_fold.items():
        row = {
            "fold": fold,
            "n": moments.n,
            "mean": moments.mean,
            "scatter": moments.scatter.ravel(),
        }
        yield pa.RecordBatch.from_pylist([row])


def _deserialize_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        for fold, n, mean, scatter in zip(*batch.columns, strict=True):
            scatter_matrix = scatter.values.to_numpy().reshape(len(mean), -1)
            yield fold.as_py(), Moments(
                n.as_py(), mean.values.to_numpy(), scatter_matrix
            )
