"""The common model interface and its adapters for MLlib estimators."""

from dataclasses import dataclass
from typing import Any, Protocol

from pyspark import ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col

from chronowave.operators.features import get_category_counts


class Model(Protocol):
    """A fitted model."""

    def transform(self, samples: DataFrame) -> DataFrame:
        """Add ``prediction`` from ``channels``; classifiers also add its ``probability``."""


class Learner(Protocol):
    """An estimator that fits a ``Model``."""

    def fit(self, train: DataFrame) -> Model:
        """Fit a model that predicts ``label`` from ``channels``."""


@dataclass(frozen=True)
class MllibModel:
    """Adapter for an MLlib model fitted on labels minus ``origin``; outputs scalar columns."""

    fitted: ml.Model
    origin: float = 0.0

    def transform(self, samples: DataFrame) -> DataFrame:
        """Add ``prediction`` and, for a classifier, its ``probability``."""
        scored = self.fitted.transform(with_features(samples))
        output_cols = [(col("prediction") + self.origin).alias("prediction")]
        if self.fitted.hasParam("probabilityCol"):
            output_cols.append(
                array_max(vector_to_array("probability")).alias("probability")
            )
        return scored.select(*samples.columns, *output_cols)


class MllibLearner:
    """Adapter that fits an MLlib estimator with the given parameters on ``channels``."""

    def __init__(self, estimator: type[ml.Estimator], **params: Any) -> None:
        self.estimator = estimator(**params)

    def fit(self, train: DataFrame) -> MllibModel:
        """Fit a model that predicts ``label`` from ``channels``."""
        offset = 0.0
        if isinstance(self.estimator, RandomForestRegressor):
            # On small datasets a tree's bootstrap sample may be empty. That tree predicts 0, so
            # shift the labels to make 0 an observed value.
            offset = train.select("label").first().label
        inputs = with_features(train).select(
            (col("label") - offset).alias("label"), "features"
        )
        return MllibModel(self.estimator.fit(inputs), offset)


def with_features(samples: DataFrame) -> DataFrame:
    """Add ``features``: the channels as a vector, with indexed channels marked as nominal."""
    attributes: dict[str, list[dict[str, int]]] = {}
    counts = get_category_counts(samples)
    for idx, count in enumerate(counts):
        attribute = {"idx": idx, "num_vals": count} if count else {"idx": idx}
        attributes.setdefault("nominal" if count else "numeric", []).append(attribute)
    metadata = (
        {"ml_attr": {"attrs": attributes, "num_attrs": len(counts)}} if counts else {}
    )
    return samples.select(
        "*", array_to_vector("channels").alias("features", metadata=metadata)
    )
