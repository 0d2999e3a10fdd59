"""Compute each tree's bin edges from exactly the samples it is trained on.

One aggregation counts each channel's values in log-scale cells and tracks each cell's min and max.
Cells too coarse for placing edges are subdivided in further passes until none remain. These stats
merge exactly, so the edges do not depend on partitioning or on the other training sets.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from chronowave.functions.batches import as_matrix, coalesce_batches
from chronowave.models.trees.splitting import Binning
from chronowave.operators.features import get_category_counts
from chronowave.sources.tables import create_local_df

_CELLS_PER_OCTAVE = 32
_SUBCELLS_PER_CELL = 128
_CHANNEL_KEY = ["set_idx", "channel_idx"]
_SAMPLES_PER_CHUNK = 65_536
# Every double maps to a cell in [0, _NUM_CELLS), with the value 1 in the middle of the range.
_NUM_CELLS = 2**18

# Takes a channel index, parts and values. Yields the (group ids, cells, values) to aggregate.
_CellAssigner = Callable[
    [int, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, ...]]
]


def fit_binnings(
    samples: DataFrame, training_sets: Sequence[Collection[int]], max_bins: int
) -> dict[int, Binning]:
    """Fit a binning for each non-empty training set, given as a collection of ``part`` numbers.

    A channel with at most ``max_bins`` distinct values gets one bin per value. Other channels get
    approximately equal-frequency bins.
    """
    category_counts = get_category_counts(samples)
    if max(category_counts, default=0) > max_bins:
        raise ValueError(
            f"max_bins must cover the {max(category_counts)} categories of a channel"
        )
    pairs = [
        (set_idx, part) for set_idx, parts in enumerate(training_sets) for part in parts
    ]
    membership = broadcast(
        create_local_df(samples.sparkSession, pairs, "set_idx int, part long")
    )
    samples = samples.select(col("part").cast("long"), "channels").where(
        "part IS NOT NULL"
    )

    part_stats = _aggregate_cell_stats(
        _compute_partial_cell_stats(samples, _assign_coarse_cells, "part"), "part"
    )
    cells = _collect_cell_stats(part_stats.join(membership, "part"))
    while (is_coarse := _needs_refinement(cells, max_bins)).any():
        subcells = _compute_partial_cell_stats(
            samples, _make_subcell_assigner(cells[is_coarse], training_sets), "set_idx"
        )
        cells = pd.concat(
            [cells[~is_coarse], _collect_cell_stats(subcells)], ignore_index=True
        )

    binnings = {}
    for set_idx, set_cells in cells.sort_values("low").groupby("set_idx"):
        counts = np.array(category_counts or [0] * set_cells.channel_idx.nunique())
        edges = np.full((len(counts), max_bins), np.inf)
        for idx, channel_cells in set_cells.groupby("channel_idx"):
            inner_edges = (
                np.arange(counts[idx] - 1)
                if counts[idx]
                else _compute_quantile_edges(channel_cells, max_bins)
            )
            edges[idx, : len(inner_edges)] = inner_edges
        binnings[set_idx] = Binning(edges, counts > 0)
    return binnings


def _assign_coarse_cells(
    _: int, parts: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Assign log-scale cells: odd for positive values, even for negative values, and 0 for zero."""
    values = np.ascontiguousarray(values)
    with np.errstate(divide="ignore"):
        log2_abs = np.log(np.abs(values)) / np.log(2)
    cells = np.floor(log2_abs * _CELLS_PER_OCTAVE) * 2 + (values > 0) + _NUM_CELLS // 2
    yield parts, cells.clip(0, _NUM_CELLS - 1), values


def _make_subcell_assigner(
    coarse_cells: pd.DataFrame, training_sets: Sequence[Collection[int]]
) -> _CellAssigner:
    """Build an assigner that splits each training set's coarse cells evenly from min to max."""
    ranges_by_channel: dict[int, list[tuple]] = {}
    for (set_idx, idx), channel_cells in coarse_cells.sort_values("low").groupby(
        _CHANNEL_KEY
    ):
        ranges = (
            set_idx,
            list(training_sets[set_idx]),
            channel_cells.low.to_numpy(),
            channel_cells.high.to_numpy(),
        )
        ranges_by_channel.setdefault(idx, []).append(ranges)

    def assign_subcells(
        idx: int, parts: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for set_idx, set_parts, low, high in ranges_by_channel.get(idx, []):
            values = np.ascontiguousarray(values)
            rows = np.flatnonzero((values >= low[0]) & (values <= high[-1]))
            candidates = values[rows[np.isin(parts[rows], set_parts)]]
            cell = high.searchsorted(candidates)
            in_cell = candidates >= low[cell]
            cell_values = candidates[in_cell]
            cell = cell[in_cell]
            subcell = np.floor(
                (cell_values - low[cell]) / (high - low)[cell] * _SUBCELLS_PER_CELL
            )
            yield np.full(len(cell), set_idx), cell * (
                _SUBCELLS_PER_CELL + 1
            ) + subcell, cell_values

    return assign_subcells


def _compute_partial_cell_stats(
    samples: DataFrame, assign_cells: _CellAssigner, group_col: str
) -> DataFrame:
    """Compute each partition's count, min and max per ``group_col``, channel and cell."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        channel_stats: dict[int, tuple[np.ndarray, ...]] = {}
        for chunk in coalesce_batches(batches, _SAMPLES_PER_CHUNK):
            parts = chunk["part"].to_numpy()
            for idx, values in enumerate(as_matrix(chunk["channels"]).T):
                partials = [channel_stats[idx]] if idx in channel_stats else []
                for group_ids, cells, cell_values in assign_cells(idx, parts, values):
                    keys = group_ids * _NUM_CELLS + cells.astype(np.int64)
                    partials.append(
                        (keys, np.ones_like(keys), cell_values, cell_values)
                    )
                if partials:
                    channel_stats[idx] = _merge_cell_stats(
                        *map(np.concatenate, zip(*partials))
                    )
        for idx, (keys, *stats) in channel_stats.items():
            columns = [np.full(len(keys), idx), *np.divmod(keys, _NUM_CELLS), *stats]
            yield pa.record_batch(
                columns, ["channel_idx", group_col, "cell", "n", "low", "high"]
            )

    schema = f"channel_idx long, {group_col} long, cell long, n long, low double, high double"
    return samples.mapInArrow(aggregate_partition, schema)


def _merge_cell_stats(
    keys: np.ndarray, n: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    codes, unique_keys = pd.factorize(keys)
    counts = np.zeros_like(unique_keys)
    mins = np.full(len(unique_keys), np.inf)
    maxs = np.full(len(unique_keys), -np.inf)
    np.add.at(counts, codes, n)
    np.minimum.at(mins, codes, low)
    np.maximum.at(maxs, codes, high)
    return unique_keys, counts, mins, maxs


def _aggregate_cell_stats(cells: DataFrame, group_col: str) -> DataFrame:
    agg_exprs = (
        F.sum("n").alias("n"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    return cells.groupBy(group_col, "channel_idx", "cell").agg(*agg_exprs)


def _collect_cell_stats(cells: DataFrame) -> pd.DataFrame:
    return _aggregate_cell_stats(cells, "set_idx").drop("cell").toArrow().to_pandas()


def _needs_refinement(cells: pd.DataFrame, max_bins: int) -> pd.Series:
    """Flag multi-value cells that exceed half a bin, or whose channel may get a bin per value."""
    channel_counts = cells.groupby(_CHANNEL_KEY).n
    is_oversized = cells.n * 2 * max_bins > channel_counts.transform("sum")
    return (cells.low < cells.high) & (
        is_oversized | (channel_counts.transform("size") <= max_bins)
    )


def _compute_quantile_edges(cells: pd.DataFrame, max_bins: int) -> np.ndarray:
    """Return midpoints of adjacent cells: all if they fit, else those nearest to even quantiles."""
    midpoints = cells.high.to_numpy()[:-1] / 2 + cells.low.to_numpy()[1:] / 2
    if len(cells) <= max_bins:
        return midpoints
    cumulative_counts = cells.n.to_numpy().cumsum()
    targets = np.arange(1, max_bins)[:, None] * cumulative_counts[-1] / max_bins
    return midpoints[np.unique(np.abs(cumulative_counts[:-1] - targets).argmin(axis=1))]
