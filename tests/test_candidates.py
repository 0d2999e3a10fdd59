"""Test fitting and tuning of the eight candidate models on small inputs."""

import math
import threading
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sin, transform

from chronowave.models.candidates import (
    CANDIDATES,
    FOREST_REGRESSOR,
    GBT_REGRESSOR,
    LOGISTIC_CLASSIFIER,
    TREE_REGRESSOR,
)
from chronowave.models.inspection import extract_coefficients
from chronowave.models.tuning import (
    Trial,
    select_best_trial,
    cross_validate,
    fit_concurrently,
    build_parameter_grid,
    assign_random_row_folds,
)
from chronowave.operators.samples import SampleSets, filter_usable, with_label
from tests import awkward
from tests.support import assert_same_rows, channels, make_table_df


def make_sample_sets(spark, rows):
    return SampleSets.of(filter_usable(make_table_df(spark, "eeg_samples", rows)))


@pytest.mark.parametrize("age", [11.0, 43.0])
@pytest.mark.parametrize("name", CANDIDATES)
def test_fits_on_single_training_sample(spark, name, age):
    sets = make_sample_sets(
        spark, [(1, 0, "train", age, channels(1)), (2, 0, "eval", 20.5, channels(1))]
    )
    scored_row = CANDIDATES[name].fit(sets).score(sets.eval).first()
    assert scored_row.predicted_age == pytest.approx(age, abs=0.5)


def test_single_class_fit_has_finite_coefficients(spark):
    sets = make_sample_sets(
        spark, [(1, idx, "train", 13.0, channels(idx)) for idx in range(3)]
    )
    rows = extract_coefficients(spark, LOGISTIC_CLASSIFIER.fit(sets).model).collect()
    assert len(rows) == 3 * 24
    assert all(row.coefficient == 0 and math.isfinite(row.intercept) for row in rows)
    assert max(rows, key=lambda row: row.intercept).class_idx == 2


def test_seeded_forest_is_independent_of_input_order_and_eval_rows(learnable):
    def fit_and_score(sets):
        return FOREST_REGRESSOR.fit(sets).score(learnable.eval).drop("channels")

    reordered_df = learnable.train.orderBy(desc("sample_idx")).coalesce(1)
    expected_df = fit_and_score(learnable.with_train(learnable.train.coalesce(1)))
    assert_same_rows(fit_and_score(SampleSets.of(reordered_df)), expected_df)


def test_settings_can_be_overridden(learnable):
    stump = TREE_REGRESSOR.with_settings(max_depth=1).fit(learnable)
    assert stump.score(learnable.eval).select("predicted_age").distinct().count() == 2


def test_transform_can_be_fitted_on_train_only(spark):
    sets = make_sample_sets(spark, awkward.EEG_SAMPLES)
    train_only_model = replace(TREE_REGRESSOR, transform_sees_eval=False).fit(sets)
    assert train_only_model.transform.categories[1] == [0, 3]
    assert TREE_REGRESSOR.fit(sets).transform.categories[1] == [0, 3, 4]
    assert (
        train_only_model.score(sets.eval).filter("predicted_age IS NOT NULL").count()
        == 2
    )


def test_gbt_grid_search_with_shared_passes_matches_mllib(learnable):
    discretized_channels = transform(
        F.slice("channels", 1, 2), lambda value: F.round(3 * value)
    )
    train_df = (
        with_label(learnable.train)
        .withColumn("channels", discretized_channels)
        .coalesce(2)
    )
    train_df = train_df.withColumn("label", col("label") + sin("sample_idx"))
    grid = build_parameter_grid(maxDepth=[0, 5], minInstancesPerNode=[5, 250])
    fold = assign_random_row_folds(3)
    # A fraction of 1.0 still uses all channels, but bypasses the single-tree fast path.
    mllib_candidate = GBT_REGRESSOR.with_settings(featureSubsetStrategy="1.0")
    mllib_trials = cross_validate(mllib_candidate.learner, grid, train_df, fold, 3)
    trials = cross_validate(GBT_REGRESSOR.learner, grid, train_df, fold, 3)
    assert [trial.avg_rmse for trial in trials] == pytest.approx(
        [trial.avg_rmse for trial in mllib_trials]
    )
    assert select_best_trial(trials).setting == {
        "maxDepth": 5,
        "minInstancesPerNode": 5,
    }


def test_select_best_trial_returns_first_on_tie():
    trials = [
        Trial({"depth": depth}, error) for depth, error in enumerate([2.0, 1.0, 1.0])
    ]
    assert select_best_trial(trials).setting == {"depth": 1}


def test_fit_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert fit_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), [9, 1, 5]
    ) == [9, 1, 5]
    with pytest.raises(ZeroDivisionError):
        fit_concurrently(spark, lambda divisor: 1 / divisor, [1, 0, 2])


@pytest.mark.parametrize("rows, at_once", [(1_000, 3), (10**9, 1)])
def test_fit_concurrently_limits_parallelism_for_large_inputs(spark, rows, at_once):
    def fit(_):
        time.sleep(0.5)
        return threading.get_ident()

    assert len(set(fit_concurrently(spark, fit, range(3), rows))) == at_once
