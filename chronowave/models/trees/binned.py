"""Compact binned representation of training samples for repeated passes during tree training."""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from chronowave.functions.batches import (
    as_matrix,
    limit_batch_bytes,
    iter_record_slices,
)
from chronowave.models.trees.splitting import Binning, filter_inner_nodes
from chronowave.sources.workspace import checkpoint

_SAMPLES_PER_BLOCK = 4_096
_SAMPLES_PER_CHUNK = 131_072
_BLOCKS_PER_BATCH = 64

# Maps a node id to its split: (channel index, bitmask of the bins that go left).
_Splits = dict[int, tuple[int, int]]


@dataclass(frozen=True)
class Frontier:
    """Nodes just below the upper tree levels, indexed by ``node_idx``, and the splits above."""

    shared: Broadcast
    size: int

    @classmethod
    def of(
        cls, spark: SparkSession, upper_nodes: pa.Table, nodes: pa.Table
    ) -> "Frontier":
        """Broadcast the splits of ``upper_nodes`` and the ids of ``nodes`` to the executors."""
        sort_keys = [("tree_idx", "ascending"), ("node_id", "ascending")]
        inner = filter_inner_nodes(upper_nodes).select(
            ["tree_idx", "node_id", "channel_idx", "left_bins"]
        )
        tables = inner.sort_by(sort_keys), nodes.select(
            ["tree_idx", "node_id"]
        ).sort_by(sort_keys)
        return cls(spark.sparkContext.broadcast(tables), len(nodes))

    def node_of(self, group: pa.Table) -> tuple[int, int]:
        """Return the ``(tree_idx, node_id)`` of the node that a group of rows belongs to."""
        nodes = self.shared.value[1]
        node_idx = group["node_idx"][0].as_py()
        return nodes["tree_idx"][node_idx].as_py(), nodes["node_id"][node_idx].as_py()

    def locate(
        self,
        batches: Iterable[pa.RecordBatch],
        record_dtype: np.dtype,
        bin_maps: Mapping[int, np.ndarray] | None = None,
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Route samples to frontier nodes, yielding ``(tree_idx, samples, node_idx)`` in chunks.

        ``bin_maps`` maps a channel and stored bin to each tree's own bin, if the two differ.
        """
        routes = self._routes()
        blocks = (block for batch in batches for block in batch["block"])
        for samples in iter_record_slices(blocks, record_dtype, _SAMPLES_PER_CHUNK):
            bins_by_channel = _transpose_blockwise(samples["bins"])
            in_tree = _transpose_blockwise(samples["in_tree"])
            for tree_idx, (splits, targets) in routes.items():
                is_used = in_tree[tree_idx // 8] & 0x80 >> tree_idx % 8 > 0
                stack = [(1, np.flatnonzero(is_used))]
                while stack:
                    node_id, rows = stack.pop()
                    if node_id in targets:
                        for chunk in _iter_chunks(rows, _SAMPLES_PER_BLOCK):
                            yield tree_idx, samples.take(chunk), targets[node_id]
                    elif node_id in splits and len(rows):
                        channel, left_bins = splits[node_id]
                        bin_map = (
                            bin_maps[tree_idx][channel] if bin_maps else np.arange(64)
                        )
                        is_left_bin = (np.int64(left_bins) >> bin_map & 1).astype(bool)
                        goes_left = is_left_bin.take(
                            bins_by_channel[channel].take(rows)
                        )
                        stack.append((2 * node_id, rows.compress(goes_left)))
                        stack.append((2 * node_id + 1, rows.compress(~goes_left)))

    def _routes(self) -> dict[int, tuple[_Splits, dict[int, int]]]:
        """Return, per tree, the frontier's ancestor splits and a node id to ``node_idx`` map."""
        inner, nodes = (zip(*table.to_pydict().values()) for table in self.shared.value)
        all_splits = {
            (tree_idx, node_id): (channel, left)
            for tree_idx, node_id, channel, left in inner
        }
        routes: dict[int, tuple[_Splits, dict[int, int]]] = {}
        for node_idx, (tree_idx, node_id) in enumerate(nodes):
            splits, targets = routes.setdefault(tree_idx, ({}, {}))
            targets[node_id] = node_idx
            while (node_id := node_id // 2) and node_id not in splits:
                splits[node_id] = all_splits[tree_idx, node_id]
        return routes


@dataclass(frozen=True)
class BinnedSamples:
    """Samples packed as records of a label, a bin per channel and a tree membership bitmask.

    Each sample is stored once, regardless of the number of trees. It is binned on the union of all
    trees' edges, and ``own_bins`` maps those bins to each tree's own, with one row per channel.
    Each row of ``blocks`` packs many records to avoid a per-sample conversion on every pass.
    """

    blocks: DataFrame
    binnings: Mapping[int, Binning]
    own_bins: Mapping[int, np.ndarray]
    record: np.dtype

    @classmethod
    def of(
        cls,
        samples: DataFrame,
        binnings: Mapping[int, Binning],
        train_parts: Sequence[Collection[int]],
    ) -> "BinnedSamples":
        """Bin labelled samples and flag the trees that use each sample's ``part``."""
        merged_binning = Binning.finest(list(binnings.values()))
        bin_maps = {
            idx: binning.apply(merged_binning.edges.T).T
            for idx, binning in binnings.items()
        }
        record_dtype = np.dtype(
            [
                ("label", float),
                ("bins", merged_binning.bin_type, (len(merged_binning.edges),)),
                ("in_tree", np.uint8, (math.ceil(len(train_parts) / 8),)),
            ]
        )
        parts = sorted(set().union(*train_parts))
        in_tree = np.packbits(
            np.array(
                [np.isin(parts, list(tree_parts)) for tree_parts in train_parts]
            ).T,
            axis=1,
        )

        def encode_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = np.empty(len(batch), record_dtype)
                records["label"] = batch["label"].to_numpy()
                records["bins"] = merged_binning.apply(as_matrix(batch["channels"]))
                records["in_tree"] = in_tree[np.searchsorted(parts, batch["part"])]
                blocks = [
                    block.tobytes()
                    for block in _iter_chunks(records, _SAMPLES_PER_BLOCK)
                ]
                yield pa.record_batch({"block": pa.array(blocks, pa.binary())})

        limit_batch_bytes(samples.sparkSession)
        inputs = samples.filter(col("part").isin(parts)).select(
            "label", "channels", "part"
        )
        return cls(
            inputs.mapInArrow(encode_blocks, "block binary"),
            binnings,
            bin_maps,
            record_dtype,
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The number of channels and number of bins, which are the same for all trees."""
        return next(iter(self.binnings.values())).edges.shape

    @property
    def node_record(self) -> np.dtype:
        """The record dtype of ``by_node``: a label and the bins of the node's own tree."""
        return np.dtype([("label", float), ("bins", np.uint8, self.shape[:1])])

    def histograms(self, frontier: Frontier) -> DataFrame:
        """Return the count ``n`` and label sum ``total`` per node and ``cell`` (channel, bin)."""
        binnings = self.binnings
        bin_maps = self.own_bins
        record_dtype = self.record

        def compute_partial_histograms(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for tree_idx, samples, node_idx in frontier.locate(
                batches, record_dtype, bin_maps
            ):
                bins = _remap_bins(samples["bins"], bin_maps[tree_idx])
                histogram = binnings[tree_idx].histograms(
                    bins, samples["label"], [len(samples)]
                )
                sums[node_idx] = sums.get(node_idx, 0) + histogram.ravel()
            for node_idx, histogram in sums.items():
                cell = np.flatnonzero(histogram.imag)
                columns = [
                    np.full(len(cell), node_idx),
                    cell,
                    histogram.imag[cell],
                    histogram.real[cell],
                ]
                yield pa.record_batch(columns, ["node_idx", "cell", "n", "total"])

        schema = "node_idx long, cell long, n double, total double"
        cells = self.blocks.mapInArrow(compute_partial_histograms, schema).groupBy(
            "node_idx", "cell"
        )
        return cells.agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def by_node(self, frontier: Frontier) -> DataFrame:
        """Return ``node_record`` blocks keyed by ``node_idx``; a sample appears once per tree."""
        bin_maps = self.own_bins
        node_dtype = self.node_record

        def to_node_records(tree_idx: int, samples: np.ndarray) -> np.ndarray:
            records = np.empty(len(samples), node_dtype)
            records["label"] = samples["label"]
            records["bins"] = _remap_bins(samples["bins"], bin_maps[tree_idx])
            return records

        return self._regrouped(frontier, to_node_records)

    def clustered(self, frontier: Frontier) -> "BinnedSamples":
        """Repartition by node, so that a partition's histograms stay smaller than its samples."""

        def restrict_to_tree(tree_idx: int, samples: np.ndarray) -> np.ndarray:
            samples["in_tree"] = np.packbits(
                np.arange(8 * samples["in_tree"].shape[1]) == tree_idx
            )
            return samples

        regrouped = self._regrouped(frontier, restrict_to_tree)
        repartitioned = regrouped.repartitionByRange("node_idx", spark_partition_id())
        return replace(self, blocks=checkpoint(repartitioned.select("block")))

    def _regrouped(
        self, frontier: Frontier, convert: Callable[[int, np.ndarray], np.ndarray]
    ) -> DataFrame:
        bin_maps = self.own_bins
        record_dtype = self.record

        def regroup(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            routed = frontier.locate(batches, record_dtype, bin_maps)
            blocks = (
                (node_idx, convert(tree_idx, samples).tobytes())
                for tree_idx, samples, node_idx in routed
            )
            while chunk := list(islice(blocks, _BLOCKS_PER_BATCH)):
                node_indices, payloads = zip(*chunk)
                yield pa.record_batch(
                    {"node_idx": np.array(node_indices, np.int32), "block": payloads}
                )

        return self.blocks.mapInArrow(regroup, "node_idx int, block binary")


def _iter_chunks(records: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (records[start : start + size] for start in range(0, len(records), size))


def _transpose_blockwise(matrix: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose, copied in blocks that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    return np.concatenate(
        [rows.T for rows in _iter_chunks(matrix, _SAMPLES_PER_BLOCK)], 1, transposed
    )


def _remap_bins(bins: np.ndarray, bin_map: np.ndarray) -> np.ndarray:
    return bin_map.take(bins + np.arange(0, bin_map.size, bin_map.shape[1]))
