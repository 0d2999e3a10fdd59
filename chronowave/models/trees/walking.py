"""Traversal of decision trees stored as node tables, to find the leaf for each sample.

A node table has ``node_id``, ``is_root``, ``channel_idx``, ``threshold``, ``left_categories``,
``left_id`` and ``right_id``. A sample goes left if its channel value is at most the threshold, or
is a category index whose bit is set in ``left_categories``. Traversal stops at a node without
children. A sample that hits a missing node or an incomplete split condition reaches no leaf.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from chronowave.functions.batches import as_matrix, map_channels
from chronowave.functions.hashing import random_bucket
from chronowave.operators.distribution import join_lookup, can_broadcast
from chronowave.operators.features import Transform
from chronowave.sources.workspace import checkpoint

MAX_DEPTH = 30
IDS_PER_TREE = 2 ** (MAX_DEPTH + 1)

# Arrays with one entry per node, plus a trailing sentinel for samples that reach no leaf.
TreeArrays = dict[str, np.ndarray]

_STRUCTURE_COLUMNS = (
    "node_id",
    "channel_idx",
    "threshold",
    "left_categories",
    "left_id",
    "right_id",
)
# Splitting a tree at half the maximum depth limits the top levels and each subtree to 2^16 nodes.
_SUBTREE_DEPTH = MAX_DEPTH // 2
_SAMPLES_PER_TASK = 250_000


def select_published_nodes(tree_nodes: DataFrame, model: str) -> DataFrame:
    """Return the node table for one model in ``tree_nodes``, which has only threshold splits."""
    nodes = tree_nodes.filter(col("model") == model).drop("model")
    return nodes.withColumn("left_categories", lit(None).cast("long"))


def build_tree_arrays(nodes: pa.Table) -> TreeArrays:
    """Convert a node table to arrays for ``find_leaf_indices``, replacing ids with row indices."""
    sentinel_idx = len(nodes)
    has_condition = pc.or_(
        nodes["threshold"].is_valid(), nodes["left_categories"].is_valid()
    )

    def get_child_indices(id_col: str) -> pa.ChunkedArray:
        return pc.if_else(
            has_condition, pc.index_in(nodes[id_col], nodes["node_id"]), None
        )

    columns = {
        "is_inner": (
            pc.or_(nodes["left_id"].is_valid(), nodes["right_id"].is_valid()),
            False,
        ),
        "channel": (nodes["channel_idx"], -1),
        "threshold": (nodes["threshold"], np.nan),
        "left_categories": (nodes["left_categories"], 0),
        "left": (get_child_indices("left_id"), sentinel_idx),
        "right": (get_child_indices("right_id"), sentinel_idx),
    }
    return {
        name: np.append(values.fill_null(fill_value).to_numpy(), fill_value)
        for name, (values, fill_value) in columns.items()
    }


def find_leaf_indices(
    tree_arrays: TreeArrays, root_idx: int, channels: np.ndarray
) -> np.ndarray:
    """Return the row index of each sample's leaf, or one past the last node if it reaches none."""
    sentinel_idx = len(tree_arrays["is_inner"]) - 1
    node_indices = np.full(len(channels), root_idx)
    active_rows = np.arange(len(channels))
    for _ in range(MAX_DEPTH + 1):
        active_rows = active_rows[tree_arrays["is_inner"][node_indices[active_rows]]]
        if not len(active_rows):
            return node_indices
        node = node_indices[active_rows]
        channel = tree_arrays["channel"][node]
        has_channel = (channel >= 0) & (channel < channels.shape[1])
        value = channels[active_rows, channel * has_channel]
        category_bit = 1 << value.clip(0, 62).astype(np.int64)
        in_categories = (tree_arrays["left_categories"][node] & category_bit) != 0
        goes_left = (value <= tree_arrays["threshold"][node]) | in_categories
        child = np.where(
            goes_left, tree_arrays["left"][node], tree_arrays["right"][node]
        )
        node_indices[active_rows] = np.where(has_channel, child, sentinel_idx)
    raise ValueError(
        f"a tree has a cycle or more than {MAX_DEPTH} levels below its root"
    )


def make_leaf_finder(nodes: DataFrame, fields: Sequence[str]) -> Transform:
    """Return a transform that adds ``leaf``, a struct of ``fields`` from each sample's leaf.

    A small tree is broadcast, which avoids shuffling the samples. A larger one is split into
    subtrees, and a single shuffle co-locates each sample with its subtree.
    """
    projected_nodes = nodes.select(
        *dict.fromkeys([*_STRUCTURE_COLUMNS, "is_root", *fields])
    )
    if can_broadcast(projected_nodes):
        return _make_broadcast_leaf_finder(projected_nodes.toArrow(), fields)
    positioned_nodes = (
        nodes if "position" in nodes.columns else _with_heap_position(nodes)
    )
    return _make_subtree_leaf_finder(
        positioned_nodes.select(
            *dict.fromkeys([*_STRUCTURE_COLUMNS, "position", *fields])
        ),
        fields,
    )


def _prepare_traversal(
    nodes: pa.Table, fields: Sequence[str]
) -> tuple[TreeArrays, int, pa.Array]:
    """Return the tree arrays, root index and per-node ``fields``, with a null for the sentinel."""
    leaf_values = nodes.select(list(fields)).to_struct_array()
    padded_values = pa.concat_arrays(
        [*leaf_values.chunks, pa.nulls(1, leaf_values.type)]
    )
    root_idx = np.append(nodes["is_root"].to_numpy(), True).argmax()
    return build_tree_arrays(nodes), root_idx, padded_values


def _make_broadcast_leaf_finder(nodes: pa.Table, fields: Sequence[str]) -> Transform:
    tree = _prepare_traversal(nodes, fields)

    def with_leaf(samples: DataFrame) -> DataFrame:
        broadcast_tree = samples.sparkSession.sparkContext.broadcast(tree)

        def find_leaves(channels: np.ndarray) -> pa.Array:
            tree_arrays, root_idx, leaf_values = broadcast_tree.value
            return leaf_values.take(find_leaf_indices(tree_arrays, root_idx, channels))

        return samples.withColumn("leaf", map_channels(find_leaves, tree[2].type))

    return with_leaf


def _make_subtree_leaf_finder(nodes: DataFrame, fields: Sequence[str]) -> Transform:
    """Return a transform that traverses the broadcast top levels, then each cogrouped subtree.

    A subtree is keyed by ``branch``, the heap position of its root. Each node above
    ``_SUBTREE_DEPTH`` forms a single-node subtree.
    """
    position = col("position")
    depth_in_subtree = greatest(length(F.bin(position)) - 1 - _SUBTREE_DEPTH, lit(0))
    subtree_id = call_function("shiftright", position, depth_in_subtree)
    subtrees = nodes.withColumns(
        {"branch": subtree_id, "is_root": subtree_id == position}
    )

    is_top_level = position < 2**_SUBTREE_DEPTH
    top_nodes = subtrees.filter("is_root").withColumns(
        {
            "is_root": position == 1,
            "left_id": when(is_top_level, col("left_id")),
            "right_id": when(is_top_level, col("right_id")),
        }
    )
    with_subtree = _make_broadcast_leaf_finder(top_nodes.toArrow(), ["branch"])

    def traverse_subtree(samples: pa.Table, subtree_nodes: pa.Table) -> pa.Table:
        tree_arrays, root_idx, leaf_values = _prepare_traversal(subtree_nodes, fields)
        leaf_indices = np.full(len(samples), root_idx)
        if len(samples) and len(subtree_nodes):
            leaf_indices = find_leaf_indices(
                tree_arrays, root_idx, as_matrix(samples["channels"])
            )
        return samples.drop_columns(["branch", "lane"]).append_column(
            "leaf", leaf_values.take(leaf_indices)
        )

    def with_leaf(samples: DataFrame) -> DataFrame:
        # Samples that reached no subtree are routed to branch 0, which has no nodes.
        subtree_key = zeroifnull("leaf.branch").alias("branch")
        routed_df = checkpoint(
            with_subtree(samples).select(*samples.columns, subtree_key)
        )
        # Salt hot subtrees to avoid skew, replicating their nodes for each salt value (``lane``).
        salt_counts = routed_df.groupBy("branch").agg(
            ceil(count("*") / _SAMPLES_PER_TASK).alias("lane")
        )
        salt = random_bucket(col("lane"), *samples.columns)
        all_salts = explode(sequence(lit(0), col("lane") - 1))
        salted_samples = join_lookup(
            routed_df, salt_counts, ["branch"], "inner"
        ).withColumn("lane", salt)
        replicated_nodes = join_lookup(
            subtrees, salt_counts, ["branch"], "inner"
        ).withColumn("lane", all_salts)
        leaf_field = StructField("leaf", nodes.select(*fields).schema.toNullable())
        cogrouped = salted_samples.groupBy("branch", "lane").cogroup(
            replicated_nodes.groupBy("branch", "lane")
        )
        return cogrouped.applyInArrow(
            traverse_subtree, StructType([*samples.schema, leaf_field])
        )

    return with_leaf


def _with_heap_position(nodes: DataFrame) -> DataFrame:
    """Add ``position``: 1 for the root, and 2k and 2k + 1 for the children of the node at k."""
    levels = [
        checkpoint(nodes.filter("is_root").withColumn("position", lit(1).cast("long")))
    ]
    while len(levels) <= MAX_DEPTH and not levels[-1].isEmpty():
        child_ids = posexplode(array("left_id", "right_id")).alias("side", "node_id")
        child_positions = (
            levels[-1]
            .select("position", child_ids)
            .select("node_id", (2 * col("position") + col("side")).alias("position"))
        )
        levels.append(checkpoint(nodes.join(child_positions, "node_id")))
    return reduce(DataFrame.unionByName, levels)
