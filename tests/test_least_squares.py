"""Test models fitted from aggregated moments against MLlib, which rescans the samples."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.regression import FMRegressor, LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from chronowave.models.elastic_net import search_penalties, solve_elastic_net
from chronowave.models.factorization import FactorizationRegressor
from chronowave.models.inspection import rank_channel_interactions
from chronowave.models.learners import MllibLearner
from chronowave.models.tuning import (
    cross_validate,
    build_parameter_grid,
    assign_recording_folds,
)
from chronowave.operators.features import fit_min_max
from chronowave.operators.moments import Moments
from chronowave.operators.samples import with_label
from tests.support import to_pandas_utc


def test_factorization_machine_matches_mllib_from_same_initial_factors(learnable):
    train_df = with_label(
        learnable.train.transform(fit_min_max(learnable.train))
    ).coalesce(2)
    make_mllib_learner = partial(
        MllibLearner, FMRegressor, stepSize=0.04, seed=1, tol=0.0
    )
    initial_factors = (
        make_mllib_learner(maxIter=0).fit(train_df).fitted.factors.toArray()
    )
    mllib_model = make_mllib_learner(maxIter=25).fit(train_df)
    model = FactorizationRegressor(steps=25).fit(train_df, initial_factors)
    np.testing.assert_allclose(
        model.factors, mllib_model.fitted.factors.toArray(), atol=1e-8
    )
    expected = to_pandas_utc(mllib_model.transform(train_df)).prediction
    np.testing.assert_allclose(
        to_pandas_utc(model.transform(train_df)).prediction, expected, atol=1e-7
    )


def test_injected_interaction_ranks_first(spark, learnable):
    noise_df = learnable.train.withColumn("channels", F.slice("channels", 5, 6))
    train_df = noise_df.withColumn("label", expr("-5 * channels[1] * channels[4]"))
    ranking = rank_channel_interactions(
        spark, FactorizationRegressor().fit(train_df)
    ).collect()
    assert [row.rank for row in ranking] == list(range(1, 16))
    assert ranking[0][:3] == (1, 4, pytest.approx(-5, abs=0.2))


def test_penalty_search_matches_mllib_cross_validation(learnable):
    grid = build_parameter_grid(regParam=[0.01, 1.0], elasticNetParam=[0.0, 0.08, 1.0])
    make_mllib_learner = partial(
        MllibLearner, LinearRegression, maxIter=1_000, tol=1e-12
    )
    train_df = with_label(learnable.train, offset=0.0).coalesce(2)
    fold = assign_recording_folds(3)
    mllib_trials = cross_validate(make_mllib_learner, grid, train_df, fold, 3)
    trials = search_penalties(train_df, grid, fold)
    assert [trial.setting for trial in trials] == list(grid)
    expected = [trial.avg_rmse for trial in mllib_trials]
    assert [trial.avg_rmse for trial in trials] == pytest.approx(expected, rel=1e-5)


def test_penalty_search_returns_no_trials_for_single_fold(learnable):
    grid = build_parameter_grid(regParam=[0.1], elasticNetParam=[0.5])
    assert search_penalties(learnable.train, grid, lit(3)) == []


def test_constant_label_yields_intercept_only_model():
    moments = Moments.of(
        np.array([[1.0, 5.0, 20.1], [2.0, 5.0, 20.1], [4.0, 5.0, 20.1]])
    )
    intercepts, weights = solve_elastic_net(moments, np.array([0.01]), np.array([0.08]))
    assert (intercepts.tolist(), weights.tolist()) == ([20.1], [[0, 0]])
