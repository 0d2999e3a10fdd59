"""Extract the learned parameters of fitted models as DataFrames."""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode, when

from chronowave.models.factorization import FactorizationMachine
from chronowave.models.learners import MllibModel
from chronowave.models.softmax import SoftmaxModel
from chronowave.models.trees.walking import IDS_PER_TREE
from chronowave.sources.tables import SCHEMAS, create_local_df
from chronowave.sources.workspace import new_scratch_path

# Replaces the infinite intercept of a single-class model; other classes still get zero probability.
_PURE_LEAF_LOGIT = 1_000.0


def extract_class_weights(
    spark: SparkSession, model: MllibModel | SoftmaxModel
) -> DataFrame:
    """Return a logistic model's weights, one row per class, for ``SoftmaxModel.from_table``."""
    if isinstance(model, SoftmaxModel):
        weights = model.weights.T
        intercepts = model.intercepts
    else:
        weights = model.fitted.coefficientMatrix.toArray()
        intercepts = np.nan_to_num(
            model.fitted.interceptVector.toArray(), posinf=_PURE_LEAF_LOGIT
        )
    return create_local_df(
        spark,
        zip(range(len(weights)), intercepts, weights.tolist()),
        SCHEMAS["softmax_weights"],
    )


def extract_coefficients(
    spark: SparkSession, model: MllibModel | SoftmaxModel
) -> DataFrame:
    """Return a logistic model's coefficient per class and unscaled channel, with the intercepts."""
    return extract_class_weights(spark, model).select(
        col("class_idx").cast("int"),
        posexplode("weights").alias("channel_idx", "coefficient"),
        "intercept",
    )


def extract_forest_nodes(spark: SparkSession, forest: MllibModel) -> DataFrame:
    """Convert a forest classifier on numeric channels to a ``ClassificationForest`` node table."""
    # MLlib only exposes tree nodes to Python through the saved model, which is a Parquet table.
    model_path = new_scratch_path(spark, "forest")
    forest.fitted.save(model_path)
    saved_nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.*"
    )
    # The first id range is reserved for a regression tree stored in the same table.
    id_offset = (col("treeID") + 1) * IDS_PER_TREE
    is_inner = col("leftChild") >= 0
    return saved_nodes.select(
        (id_offset + col("id")).alias("node_id"),
        col("treeID").alias("tree_idx"),
        (col("id") == 0).alias("is_root"),
        when(is_inner, col("split.featureIndex")).alias("channel_idx"),
        get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        when(is_inner, id_offset + col("leftChild")).alias("left_id"),
        when(is_inner, id_offset + col("rightChild")).alias("right_id"),
        when(~is_inner, col("impurityStats").cast("array<bigint>")).alias(
            "class_counts"
        ),
    )


def rank_channel_importance(spark: SparkSession, forest: MllibModel) -> DataFrame:
    """Rank channels by a forest's impurity-based feature importance."""
    importance = forest.fitted.featureImportances.toArray()
    ranked = np.argsort(-importance, kind="stable")
    return create_local_df(
        spark,
        [(idx, importance[idx], rank) for rank, idx in enumerate(ranked, start=1)],
        "channel_idx int, importance double, rank int",
    )


def rank_channel_interactions(
    spark: SparkSession, model: FactorizationMachine
) -> DataFrame:
    """Rank channel pairs by the absolute interaction weight of their scaled values."""
    weights = model.interactions
    ranked = sorted(
        combinations(range(len(weights)), 2), key=lambda pair: -abs(weights[pair])
    )
    return create_local_df(
        spark,
        [(*pair, weights[pair], rank) for rank, pair in enumerate(ranked, start=1)],
        "channel_a int, channel_b int, weight double, rank int",
    )
