"""The eight candidate models and their shared training and scoring interface."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chronowave.defaults import (
    BOOSTED_TREE_MAX_CATEGORIES,
    DEEP_TREE_MAX_CATEGORIES,
    LABEL_OFFSET,
    SEED,
    TREE_BINS,
)
from chronowave.models.factorization import FactorizationRegressor
from chronowave.models.learners import Learner, MllibLearner, Model
from chronowave.models.logistic import LogisticLearner
from chronowave.models.trees.growing import TreeRegressor
from chronowave.models.tuning import (
    ParamMap,
    Trial,
    select_best_trial,
    cross_validate,
    build_parameter_grid,
    assign_random_row_folds,
)
from chronowave.operators.distribution import bounded_for_training
from chronowave.operators.features import (
    Transform,
    fit_category_indexer,
    fit_min_max,
    unchanged,
)
from chronowave.operators.samples import SampleSets, is_class_age, with_label


@dataclass(frozen=True)
class Candidate:
    """The specification of a candidate model.

    ``learner`` builds the learner from keyword hyperparameters. ``fit_transform`` fits the channel
    preprocessing transform on both splits, or on the training split only if ``transform_sees_eval``
    is false. If ``grid`` is given, cross-validation selects the best hyperparameters from it.
    """

    name: str
    learner: Callable[..., Learner]
    is_classifier: bool = False
    label_offset: float = 0.0
    fit_transform: Callable[[DataFrame], Transform] | None = None
    transform_sees_eval: bool = True
    grid: Sequence[ParamMap] = ()

    def with_settings(self, **params: Any) -> "Candidate":
        """Return a copy with the given learner hyperparameters overridden."""
        return replace(self, learner=partial(self.learner, **params))

    def trainable(self, train: DataFrame) -> DataFrame:
        """Return the usable training samples; a classifier needs ages that map to a valid class."""
        return (
            train.filter(is_class_age(self.label_offset))
            if self.is_classifier
            else train
        )

    def fit(self, sample_sets: SampleSets) -> "AgeModel":
        """Fit the transform, tune if there is a grid, and fit on all trainable samples."""
        with bounded_for_training(self.trainable(sample_sets.train)) as train:
            if train.isEmpty():
                raise ValueError(f"there are no training samples for {self.name}")
            transform = unchanged
            if self.fit_transform:
                transform = self.fit_transform(
                    sample_sets.both if self.transform_sees_eval else train
                )
            labelled = with_label(transform(train), self.label_offset)
            trials = cross_validate(
                self.learner, self.grid, labelled, assign_random_row_folds()
            )
            best_params = select_best_trial(trials).setting if trials else {}
            return AgeModel(
                self, transform, self.learner(**best_params).fit(labelled), trials
            )


@dataclass(frozen=True)
class AgeModel:
    """A fitted candidate with its channel transform, model and tuning trials."""

    candidate: Candidate
    transform: Transform
    model: Model
    trials: Sequence[Trial] = ()

    def score(self, samples: DataFrame) -> DataFrame:
        """Add ``prediction``, ``predicted_age`` and, for a classifier, ``probability``."""
        transformed = self.transform(
            samples.withColumn("raw_channels", col("channels"))
        )
        scored = self.model.transform(transformed).withColumn(
            "channels", col("raw_channels")
        )
        predicted_age = col("prediction") + self.candidate.label_offset
        probability_columns = ["probability"] if self.candidate.is_classifier else []
        return scored.select(
            *samples.columns,
            "prediction",
            predicted_age.alias("predicted_age"),
            *probability_columns,
        )


# Hyperparameters shared by the candidates.
_SHALLOW_TREE_PARAMS = {"maxDepth": 5, "maxBins": TREE_BINS, "seed": SEED}
_FOREST_PARAMS = {
    **_SHALLOW_TREE_PARAMS,
    "numTrees": 20,
    "featureSubsetStrategy": "auto",
}
_ELASTIC_NET_PARAMS = {"maxIter": 60, "regParam": 0.01, "elasticNetParam": 0.08}
_AGE_CLASSIFIER_OPTIONS = {"is_classifier": True, "label_offset": LABEL_OFFSET}

GBT_REGRESSOR = Candidate(
    "gbt_regressor",
    partial(
        MllibLearner,
        GBTRegressor,
        **_SHALLOW_TREE_PARAMS,
        maxIter=1,
        minWeightFractionPerNode=0.12,
    ),
    fit_transform=partial(
        fit_category_indexer, max_categories=BOOSTED_TREE_MAX_CATEGORIES
    ),
    grid=build_parameter_grid(maxDepth=(0, 5), minInstancesPerNode=(5, 10, 50)),
)
TREE_CLASSIFIER = Candidate(
    "tree_classifier",
    partial(MllibLearner, DecisionTreeClassifier, **_SHALLOW_TREE_PARAMS),
    **_AGE_CLASSIFIER_OPTIONS,
)
TREE_REGRESSOR = Candidate(
    "tree_regressor",
    partial(TreeRegressor, max_depth=30, max_bins=TREE_BINS, min_leaf_rows=16),
    fit_transform=partial(
        fit_category_indexer, max_categories=DEEP_TREE_MAX_CATEGORIES
    ),
)
FOREST_REGRESSOR = Candidate(
    "forest_regressor", partial(MllibLearner, RandomForestRegressor, **_FOREST_PARAMS)
)
FOREST_CLASSIFIER = Candidate(
    "forest_classifier",
    partial(MllibLearner, RandomForestClassifier, **_FOREST_PARAMS),
    **_AGE_CLASSIFIER_OPTIONS,
)
LINEAR_REGRESSOR = Candidate(
    "linear_regressor", partial(MllibLearner, LinearRegression, **_ELASTIC_NET_PARAMS)
)
LOGISTIC_CLASSIFIER = Candidate(
    "logistic_classifier",
    partial(LogisticLearner, **_ELASTIC_NET_PARAMS, family="multinomial"),
    **_AGE_CLASSIFIER_OPTIONS,
)
FM_REGRESSOR = Candidate(
    "fm_regressor",
    partial(FactorizationRegressor, factors=8, steps=100, step_size=0.04),
    label_offset=LABEL_OFFSET,
    fit_transform=fit_min_max,
)

CANDIDATES = {
    candidate.name: candidate
    for candidate in (
        GBT_REGRESSOR,
        TREE_CLASSIFIER,
        TREE_REGRESSOR,
        FOREST_REGRESSOR,
        FOREST_CLASSIFIER,
        LINEAR_REGRESSOR,
        LOGISTIC_CLASSIFIER,
        FM_REGRESSOR,
    )
}
