"""Jobs that export fitted models as tables for inspection and later scoring."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from chronowave.models.candidates import (
    FOREST_CLASSIFIER,
    LOGISTIC_CLASSIFIER,
    TREE_REGRESSOR,
)
from chronowave.models.inspection import extract_class_weights, extract_forest_nodes
from chronowave.models.softmax import SoftmaxModel
from chronowave.models.trees.forest import ClassificationForest
from chronowave.models.trees.regression import RegressionTree
from chronowave.operators.distribution import partition_for_training
from chronowave.operators.samples import SampleSets, with_label
from chronowave.sources import filesystem
from chronowave.sources.tables import SCHEMAS, read_table, get_table_path


@dataclass(frozen=True)
class PublishedModels:
    """The three full-size models stored in the ``tree_nodes`` and ``softmax_weights`` tables."""

    tree: RegressionTree
    forest: ClassificationForest
    softmax: SoftmaxModel

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "PublishedModels":
        """Load the models from the two tables in ``folder``."""
        nodes = read_table(spark, folder, "tree_nodes")
        return cls(
            RegressionTree.from_table(nodes),
            ClassificationForest.from_table(nodes),
            SoftmaxModel.from_table(read_table(spark, folder, "softmax_weights")),
        )


def publish_models(sets: SampleSets, folder: str) -> PublishedModels:
    """Fit the three full-size models and write their tables to ``folder``, which must be empty."""
    spark = sets.train.sparkSession
    if filesystem.list_child_names(spark, folder):
        raise FileExistsError(
            f"{folder} is not empty; publish each version to a new folder"
        )
    nodes = fit_tree_table(sets).union(fit_forest_table(sets))
    return write_models(nodes, fit_softmax_table(sets), folder)


def write_models(nodes: DataFrame, weights: DataFrame, folder: str) -> PublishedModels:
    """Write the node and weight tables to a new folder and load the models back from it."""
    nodes.write.parquet(get_table_path(folder, "tree_nodes"))
    weights.coalesce(1).write.parquet(get_table_path(folder, "softmax_weights"))
    return PublishedModels.read(nodes.sparkSession, folder)


def fit_tree_table(sets: SampleSets) -> DataFrame:
    """Fit the deep tree on numeric channels and return it as rows for the ``tree_nodes`` table."""
    extra_columns = {
        "model": lit(TREE_REGRESSOR.name),
        "tree_idx": lit(0),
        "leaf_age": when(isnull("left_id"), col("prediction")),
    }
    return _to_published_schema(
        _fit_numeric_tree(sets.train).nodes.withColumns(extra_columns)
    )


def fit_softmax_table(sets: SampleSets) -> DataFrame:
    """Fit the logistic model and return it as rows for the ``softmax_weights`` table."""
    return extract_class_weights(
        sets.train.sparkSession, LOGISTIC_CLASSIFIER.fit(sets).model
    )


def fit_forest_table(sets: SampleSets) -> DataFrame:
    """Fit the forest classifier and return it as rows for the ``tree_nodes`` table."""
    nodes = extract_forest_nodes(
        sets.train.sparkSession, FOREST_CLASSIFIER.fit(sets).model
    )
    return _to_published_schema(nodes.withColumn("model", lit(FOREST_CLASSIFIER.name)))


def export_deep_tree(train: DataFrame, folder: str) -> RegressionTree:
    """Fit the deep tree on numeric channels, save it to ``folder`` and return the reloaded model.

    Raises ``RuntimeError`` if the reloaded tree's prediction differs for any training sample.
    """
    train = partition_for_training(train)
    fitted = _fit_numeric_tree(train)
    fitted.save(folder)
    loaded = RegressionTree.load(train.sparkSession, folder)
    predictions = loaded.transform(
        fitted.transform(train).withColumnRenamed("prediction", "before")
    )
    if predictions.filter(~col("prediction").eqNullSafe(col("before"))).count():
        raise RuntimeError(
            f"the tree saved in {folder} does not predict like the fitted one"
        )
    return loaded


def _fit_numeric_tree(train: DataFrame) -> RegressionTree:
    return TREE_REGRESSOR.learner().fit(
        with_label(partition_for_training(train), offset=0.0)
    )


def _to_published_schema(nodes: DataFrame) -> DataFrame:
    return nodes.to(StructType.fromDDL(SCHEMAS["tree_nodes"]))
