"""Regression trees and sets of trees, represented as node tables."""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, length, lit, sqrt
from pyspark.sql.pandas.types import from_arrow_schema

from chronowave.functions.batches import as_matrix
from chronowave.models.trees.branches import BRANCH_ROWS, evaluate_by_subtree
from chronowave.models.trees.splitting import Binning
from chronowave.models.trees.walking import (
    make_leaf_finder,
    build_tree_arrays,
    select_published_nodes,
    find_leaf_indices,
)
from chronowave.operators.distribution import can_broadcast
from chronowave.operators.features import Transform
from chronowave.sources.stored import load, overwrite_table

_SAVED_TREE_SCHEMA = (
    "node_id bigint, is_root boolean, channel_idx int, threshold double, left_categories bigint, "
    "left_id bigint, right_id bigint, position bigint, n bigint, prediction double"
)
_ERROR_SUMS = pa.schema(
    {
        "tree_idx": pa.int64(),
        "n": pa.int64(),
        "squared": pa.float64(),
        "absolute": pa.float64(),
        "baseline": pa.float64(),
    }
)
_MOST_BRANCHES = 65_536

# (tree index, mean training label, data parts to evaluate on)
_EvalCase = tuple[int, float, list[int]]


@dataclass(frozen=True)
class RegressionTree:
    """A single regression tree with a ``prediction`` in each leaf."""

    nodes: DataFrame

    @classmethod
    def from_table(
        cls, tree_nodes: DataFrame, model: str = "tree_regressor"
    ) -> "RegressionTree":
        """Load the named age prediction model from a table of published trees."""
        return cls(
            select_published_nodes(tree_nodes, model).withColumnRenamed(
                "leaf_age", "prediction"
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RegressionTree":
        """Load a fitted tree written by ``save``."""
        return cls(load(spark, folder, _SAVED_TREE_SCHEMA))

    def save(self, folder: str) -> None:
        """Write the fitted tree to ``folder``, overwriting any existing one."""
        overwrite_table(self.nodes, folder)

    def transform(self, samples: DataFrame) -> DataFrame:
        """Add ``leaf_id`` and ``prediction``; both are null if a sample reaches no leaf."""
        output_cols = {
            "leaf_id": col("leaf.node_id"),
            "prediction": col("leaf.prediction"),
        }
        return self._with_leaf(samples).withColumns(output_cols).drop("leaf")

    @cached_property
    def _with_leaf(self) -> Transform:
        return make_leaf_finder(self.nodes, ["node_id", "prediction"])


@dataclass(frozen=True)
class TreeSet:
    """A set of fitted regression trees for model comparison, indexed by ``tree_idx``."""

    nodes: DataFrame
    binnings: Mapping[int, Binning]

    def tree(self, tree_idx: int) -> RegressionTree:
        """Return the tree with the given index."""
        return RegressionTree(
            self.nodes.where(col("tree_idx") == tree_idx).drop("tree_idx")
        )

    def shapes(self) -> DataFrame:
        """Return ``train_rows``, ``leaves`` and ``depth`` for each tree."""
        return self.nodes.groupBy("tree_idx").agg(
            F.max("n").alias("train_rows"),
            count_if(isnull("left_id")).alias("leaves"),
            (length(F.bin(F.max("position"))) - 1).alias("depth"),
        )

    def errors(
        self,
        samples: DataFrame,
        part: Column | int = 0,
        eval_parts: Sequence[Collection[int]] | None = None,
    ) -> DataFrame:
        """Return each tree's shape and error metrics on labelled samples.

        A tree is evaluated on all samples by default, or on the parts listed for it in
        ``eval_parts``. ``baseline_rmse`` is the RMSE of always predicting its mean training label.
        All trees are evaluated in one pass, unless even their top levels are too large to
        broadcast together.
        """
        roots = (
            self.nodes.where("is_root").select("tree_idx", "prediction", "n").collect()
        )
        eval_cases = [
            (tree_idx, mean, list(eval_parts[tree_idx]) if eval_parts else [0])
            for tree_idx, mean, _ in roots
        ]
        eval_df = samples.select("label", "channels", lit(part).alias("part"))
        if can_broadcast(self.nodes):
            sum_errors = self._sum_together
        elif sum(root.n for root in roots) <= _MOST_BRANCHES * BRANCH_ROWS:
            sum_errors = self._sum_by_branch
        else:
            sum_errors = self._sum_tree_by_tree
        n = F.sum("n")
        metrics_df = (
            sum_errors(eval_df, eval_cases)
            .groupBy("tree_idx")
            .agg(
                n.alias("eval_rows"),
                sqrt(F.sum("squared") / n).alias("rmse"),
                (F.sum("absolute") / n).alias("mae"),
                sqrt(F.sum("baseline") / n).alias("baseline_rmse"),
            )
        )
        return (
            self.shapes().join(metrics_df, "tree_idx", "left").fillna(0, ["eval_rows"])
        )

    def _sum_together(
        self, samples: DataFrame, eval_cases: Sequence[_EvalCase]
    ) -> DataFrame:
        table = self.nodes.toArrow()
        root_indices = {
            table["tree_idx"][row].as_py(): row
            for row in np.flatnonzero(table["is_root"])
        }
        sc = samples.sparkSession.sparkContext
        broadcast_trees = sc.broadcast(
            (build_tree_arrays(table), table["prediction"].to_numpy())
        )

        def sum_errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree_arrays, node_predictions = broadcast_trees.value
            for batch in batches:
                channels = as_matrix(batch["channels"])
                labels = batch["label"].to_numpy()
                error_sums = []
                for tree_idx, mean, parts in eval_cases:
                    rows = np.flatnonzero(np.isin(batch["part"], parts))
                    predictions = node_predictions[
                        find_leaf_indices(
                            tree_arrays, root_indices[tree_idx], channels[rows]
                        )
                    ]
                    error_sums.append(
                        (
                            tree_idx,
                            *_compute_error_sums(labels[rows], predictions, mean),
                        )
                    )
                totals = pa.record_batch(list(zip(*error_sums)), schema=_ERROR_SUMS)
                yield totals.filter(totals["n"].to_numpy() > 0)

        return samples.mapInArrow(sum_errors, from_arrow_schema(_ERROR_SUMS))

    def _sum_by_branch(
        self, samples: DataFrame, eval_cases: Sequence[_EvalCase]
    ) -> DataFrame:
        mean_by_tree = {tree_idx: mean for tree_idx, mean, _ in eval_cases}
        parts_by_tree = {tree_idx: parts for tree_idx, _, parts in eval_cases}

        def sum_errors(
            tree_idx: int, labels: np.ndarray, predictions: np.ndarray
        ) -> pa.Table:
            error_sums = tree_idx, *_compute_error_sums(
                labels, predictions, mean_by_tree[tree_idx]
            )
            return pa.table([[value] for value in error_sums], schema=_ERROR_SUMS)

        return evaluate_by_subtree(
            self.nodes, self.binnings, samples, parts_by_tree, sum_errors, _ERROR_SUMS
        )

    def _sum_tree_by_tree(
        self, samples: DataFrame, eval_cases: Sequence[_EvalCase]
    ) -> DataFrame:
        label = col("label")
        error = col("prediction") - col("label")
        error_dfs = (
            self.tree(tree_idx)
            .transform(samples.where(col("part").isin(parts)))
            .select(lit(tree_idx), lit(1), error**2, F.abs(error), (label - mean) ** 2)
            for tree_idx, mean, parts in eval_cases
        )
        return reduce(DataFrame.union, error_dfs).toDF(*_ERROR_SUMS.names)


def _compute_error_sums(
    labels: np.ndarray, predictions: np.ndarray, mean: float
) -> tuple:
    error = predictions - labels
    return len(labels), *map(np.sum, (error**2, np.abs(error), (labels - mean) ** 2))
