"""Parameter grids, fold assignment and cross-validation for any learner."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from statistics import fmean
from typing import Any, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from chronowave.defaults import NUM_FOLDS, SAMPLE_KEY, SEED
from chronowave.functions.errors import rmse
from chronowave.functions.hashing import random_bucket
from chronowave.models.learners import Learner, MllibLearner
from chronowave.models.trees.growing import TreeRegressor, fit_trees
from chronowave.operators.distribution import small_splits
from chronowave.sources.workspace import cached

CONCURRENCY_SETTING = "spark.chronowave.concurrentFits"
_DEFAULT_CONCURRENCY = 4
_CACHED_ROWS_PER_CORE = 1_000_000
_SINGLE_TREE_PARAMS = {
    "maxIter": 1,
    "lossType": "squared",
    "subsamplingRate": 1.0,
    "featureSubsetStrategy": "all",
}

ParamMap = Mapping[str, Any]
Item = TypeVar("Item")
Result = TypeVar("Result")


class Trial(NamedTuple):
    """A hyperparameter combination and its mean validation RMSE."""

    setting: ParamMap
    avg_rmse: float


def build_parameter_grid(**values: Iterable[Any]) -> tuple[ParamMap, ...]:
    """Return the Cartesian product of the given values, with the last parameter varying fastest."""
    return tuple(
        dict(zip(values, combination)) for combination in product(*values.values())
    )


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest mean RMSE, choosing the first on ties."""
    return min(trials, key=lambda trial: trial.avg_rmse)


def assign_random_row_folds(num_folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """Assign samples to folds at random, so each recording is spread across all folds."""
    return random_bucket(num_folds, lit("fold"), *SAMPLE_KEY, seed=seed)


def assign_round_robin_folds(num_folds: int = NUM_FOLDS) -> Column:
    """Assign each recording's samples to folds in round-robin order."""
    return pmod("sample_idx", num_folds)


def assign_recording_folds(num_folds: int = NUM_FOLDS) -> Column:
    """Assign each recording to a single fold, so models are validated on unseen subjects."""
    return pmod("recording_id", num_folds)


def cross_validate(
    learner_factory: Callable[..., Learner],
    param_maps: Sequence[ParamMap],
    train_df: DataFrame,
    fold_col: Column,
    num_folds: int = NUM_FOLDS,
) -> list[Trial]:
    """Cross-validate each parameter map on the non-empty, zero-indexed folds of labelled samples.

    Single regression trees are trained together in a few shared passes; other models are fitted
    individually. Returns an empty list if fewer than two folds are non-empty, since no data can be
    held out.
    """
    if not param_maps:
        return []
    learners = [learner_factory(**params) for params in param_maps]
    trees = [_as_single_tree(learner) for learner in learners]
    if all(trees) and len({tree.max_bins for tree in trees}) == 1:
        fold_rmses = _cross_validate_trees(trees, train_df, fold_col, range(num_folds))
    else:
        fold_rmses = _cross_validate_learners(learners, train_df, fold_col)
    return [
        Trial(params, fmean(scores))
        for params, scores in zip(param_maps, fold_rmses)
        if scores
    ]


def fit_concurrently(
    spark: SparkSession,
    fit: Callable[[Item], Result],
    items: Iterable[Item],
    num_rows: int = 0,
) -> list[Result]:
    """Call ``fit`` on each item concurrently and return the results in input order.

    A fit is a sequence of short Spark jobs, so running up to ``spark.chronowave.concurrentFits`` at
    once keeps the cores busy between jobs. Each fit caches its own copy of ``num_rows`` samples,
    so concurrency is reduced for larger inputs.
    """
    max_workers = int(spark.conf.get(CONCURRENCY_SETTING, str(_DEFAULT_CONCURRENCY)))
    max_cached_rows = spark.sparkContext.defaultParallelism * _CACHED_ROWS_PER_CORE
    max_workers = min(max_workers, max(max_cached_rows // max(num_rows, 1), 1))
    # The split size is a session-wide setting, so restore it only after all fits have finished.
    with small_splits(spark), ThreadPoolExecutor(max_workers) as pool:
        # Give each call its own copy of the local properties, which Spark mutates while it runs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def _as_single_tree(learner: Learner) -> TreeRegressor | None:
    """Return the equivalent least-squares tree, if any, e.g. for one round of plain boosting."""
    if isinstance(learner, TreeRegressor):
        return learner
    if not (
        isinstance(learner, MllibLearner)
        and isinstance(learner.estimator, GBTRegressor)
    ):
        return None
    gbt = learner.estimator
    is_single_tree = all(
        gbt.getOrDefault(name) == value for name, value in _SINGLE_TREE_PARAMS.items()
    )
    if not is_single_tree or gbt.isSet("weightCol"):
        return None
    return TreeRegressor(
        max_depth=gbt.getMaxDepth(),
        max_bins=gbt.getMaxBins(),
        min_leaf_rows=gbt.getMinInstancesPerNode(),
        min_leaf_share=gbt.getMinWeightFractionPerNode(),
        min_gain=gbt.getMinInfoGain(),
    )


def _cross_validate_trees(
    trees: Sequence[TreeRegressor], samples: DataFrame, fold_col: Column, folds: range
) -> list[list[float]]:
    cases = list(product(trees, folds))
    tree_set = fit_trees(
        samples, fold_col, [(tree, set(folds) - {held_out}) for tree, held_out in cases]
    )
    metrics_df = tree_set.errors(
        samples, fold_col, [{held_out} for _, held_out in cases]
    ).dropna()
    fold_rmses: list[list[float]] = [[] for _ in trees]
    for row in metrics_df.collect():
        fold_rmses[row.tree_idx // len(folds)].append(row.rmse)
    return fold_rmses


def _cross_validate_learners(
    learners: Sequence[Learner], samples: DataFrame, fold_col: Column
) -> list[list[float]]:
    def evaluate_fold(case: tuple[Learner, int]) -> float:
        learner, held_out = case
        model = learner.fit(samples.filter(fold_col != held_out))
        predictions_df = model.transform(samples.filter(fold_col == held_out))
        return predictions_df.agg(rmse(col("prediction") - col("label"))).first()[0]

    with cached(samples):
        folds = [
            fold_idx for (fold_idx,) in samples.select(fold_col).distinct().collect()
        ]
        cases = product(learners, folds) if len(folds) > 1 else []
        scores = fit_concurrently(samples.sparkSession, evaluate_fold, cases)
    return [
        scores[idx * len(folds) : (idx + 1) * len(folds)]
        for idx in range(len(learners))
    ]
