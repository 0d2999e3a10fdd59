"""A classification forest stored as a node table."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from chronowave.functions.batches import map_channels
from chronowave.models.trees.walking import (
    make_leaf_finder,
    build_tree_arrays,
    select_published_nodes,
    find_leaf_indices,
)
from chronowave.operators.distribution import can_broadcast

_VOTE_TYPE = pa.struct({"prediction": pa.float64(), "probability": pa.float64()})
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ClassificationForest:
    """An ensemble of trees, keyed by ``tree_idx``, whose leaves hold ``class_counts``."""

    nodes: DataFrame

    @classmethod
    def from_table(
        cls, tree_nodes: DataFrame, model: str = "forest_classifier"
    ) -> "ClassificationForest":
        """Load the named model from a table of published trees."""
        return cls(select_published_nodes(tree_nodes, model))

    def transform(self, samples: DataFrame) -> DataFrame:
        """Add the class with the highest mean ``probability`` as ``prediction``, and that mean.

        Ties go to the lowest class index. A tree does not vote if the sample reaches no leaf or an
        empty one, and both columns are null if no tree votes.
        """
        counts = F.transform(
            "class_counts", lambda count: zeroifnull(count).cast("double")
        )
        total = aggregate(counts, lit(0.0), lambda acc, count: acc + count)
        probs = F.transform(counts, lambda count: count / col("total"))
        nodes = self.nodes.withColumn("total", total)
        nodes = nodes.withColumn("shares", when(col("total") > 0, probs))
        nodes = nodes.drop("class_counts", "total")
        add_vote = _vote_with_broadcast if can_broadcast(nodes) else _vote_per_tree
        return add_vote(samples, nodes).select(*samples.columns, "vote.*")


def _vote_with_broadcast(samples: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``vote`` by broadcasting the whole forest, with leaf probabilities as a padded matrix."""
    table = nodes.toArrow()
    prob_lists = table["shares"].combine_chunks()
    lengths = np.append(prob_lists.value_lengths().fill_null(0).to_numpy(), 0)
    probs = np.zeros((len(lengths), max(lengths.max(), 1)))
    probs[np.arange(probs.shape[1]) < lengths[:, None]] = (
        prob_lists.flatten().to_numpy()
    )
    roots = np.flatnonzero(table["is_root"].to_numpy())
    roots = roots[table["tree_idx"].to_numpy()[roots].argsort()]
    forest_bc = samples.sparkSession.sparkContext.broadcast(
        (build_tree_arrays(table), roots, probs, lengths > 0)
    )

    def vote(channels: np.ndarray) -> pa.Array:
        tree_arrays, roots, probs, has_probs = forest_bc.value
        totals = np.zeros((len(channels), probs.shape[1]))
        num_votes = np.zeros(len(channels))
        for root in roots:
            leaves = find_leaf_indices(tree_arrays, root, channels)
            totals += probs[leaves]
            num_votes += has_probs[leaves]
        mean_probs = totals / np.maximum(num_votes, 1)[:, None]
        max_prob = mean_probs.max(axis=1)
        prediction = (
            (mean_probs >= max_prob[:, None] - _TIE_TOLERANCE)
            .argmax(axis=1)
            .astype(float)
        )
        return pa.StructArray.from_arrays(
            [prediction, max_prob], type=_VOTE_TYPE, mask=pa.array(num_votes == 0)
        )

    return samples.withColumn("vote", map_channels(vote, _VOTE_TYPE))


def _vote_per_tree(samples: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``vote`` for a forest too large to broadcast, keeping running totals per sample."""
    votes_df = samples.withColumns({"totals": array(lit(0.0)), "voters": lit(0)})
    updated_totals = zip_with(
        "totals", "leaf.shares", lambda a, b: zeroifnull(a) + zeroifnull(b)
    )
    updates = {
        "totals": coalesce(updated_totals, "totals"),
        "voters": col("voters") + col("leaf.shares").isNotNull().cast("int"),
    }
    for (tree_idx,) in sorted(nodes.filter("is_root").select("tree_idx").collect()):
        with_leaf = make_leaf_finder(
            nodes.filter(col("tree_idx") == tree_idx), ["shares"]
        )
        votes_df = with_leaf(votes_df).withColumns(updates).drop("leaf")

    votes_df = votes_df.withColumn(
        "probability", try_divide(array_max("totals"), "voters")
    )
    tie_threshold = (col("probability") - _TIE_TOLERANCE) * col("voters")
    prediction = (
        array_position(
            F.transform("totals", lambda total: total >= tie_threshold), True
        )
        - 1
    )
    vote = struct(prediction.cast("double").alias("prediction"), "probability")
    return votes_df.withColumn("vote", when(col("voters") > 0, vote))
