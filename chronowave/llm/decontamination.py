"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

Items and documents are canonicalised to templates (see :mod:`chronowave.llm.templates`), and their
token windows are joined by hash. Windows that match at the same offset form an alignment, which
counts only if its slot values map consistently: values repeated in the item are repeated in the
document, and distinct values stay distinct. The same join runs on the literal words to catch copies
with different casing and items that consist almost entirely of slots.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    flatten,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from chronowave.llm.common import arrays
from chronowave.llm.common.bitmap import broadcast_bitmap, might_contain
from chronowave.llm.common.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_key_and_text,
    take_row_keys,
    join_results,
)
from chronowave.llm.common.tasks import Columns, map_texts
from chronowave.llm.templates import (
    WORDING,
    Tokenization,
    tokenize_literal_and_template,
)
from chronowave.operators.distribution import broadcast_if_small
from chronowave.sources.workspace import checkpoint

_ITEM_KEY = ["item_id", "item_tag"]


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``least_tokens`` tokens of the item,
    or at least the fraction ``least_share`` of it. An item shorter than the window must match in
    full. Alignments with fewer than ``least_wording`` non-slot tokens are too generic and are
    ignored. ``consistency`` is the minimum fraction of an alignment's distinct slot value pairs
    that must map one-to-one.
    """

    window: int = 8
    least_tokens: int = 13
    least_share: float = 0.7
    least_wording: int = 4
    consistency: float = 0.8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check each input row against the items in ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated``, the sorted ``item_ids`` of the matched items, their maximum
    ``coverage``, and whether any is ``reparameterised``, meaning its template coverage exceeds its
    literal coverage. Empty texts and items with a null id never match. Ids may be null or duplicated.
    """
    doc_matches = _match_benchmark_items(docs, benchmark, config).groupBy(*ROW_KEY)
    doc_matches = doc_matches.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    return join_results(docs.select("doc_id", "text"), doc_matches).select(
        "document.doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("coverage").alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all input columns."""
    contaminated_keys = (
        _match_benchmark_items(docs, benchmark, config).select(*ROW_KEY).distinct()
    )
    return join_results(docs, contaminated_keys, "left_anti").select("document.*")


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair."""
    items = benchmark.select(col("item_id").alias("doc_id"), "text").dropna().distinct()
    item_windows = checkpoint(_extract_windows(select_key_and_text(items), config))
    widths = sorted(item_windows.agg(collect_set(size("slots"))).first()[0]) or [
        config.window
    ]
    doc_windows = _extract_windows(
        select_key_and_text(docs),
        config,
        widths,
        broadcast_bitmap(item_windows, "window"),
    )
    item_windows = item_windows.toDF(
        *_ITEM_KEY, "window", "as_template", "item_size", "item_at", "item_slots"
    )
    matches = doc_windows.drop("as_template", "size").join(
        broadcast_if_small(item_windows), "window"
    )

    group_keys = [*ROW_KEY, *_ITEM_KEY, "as_template", "item_size"]
    matched_tokens = matches.select(
        *group_keys,
        "item_at",
        (col("at") - col("item_at")).alias("offset"),
        posexplode(arrays_zip("item_slots", "slots")).alias("step", "filling"),
    )
    item_position = col("item_at") + col("step")
    alignments = matched_tokens.groupBy(*group_keys, "offset").agg(
        collect_set(item_position).alias("covered"),
        collect_set(when(col("filling.slots") == 0, item_position)).alias("wording"),
        collect_set(when(col("filling.slots") != 0, col("filling"))).alias("fillings"),
    )
    distinct_value_counts = (
        size(array_distinct(f"fillings.{field}")) for field in ("item_slots", "slots")
    )
    num_covered = size(array_distinct(flatten(collect_set(sort_array("covered")))))
    best_match = F.max(struct("coverage", (~col("as_template")).alias("literal")))
    return (
        alignments.filter(size("wording") >= config.least_wording)
        .filter(least(*distinct_value_counts) >= config.consistency * size("fillings"))
        .groupBy(*group_keys)
        .agg(
            num_covered.alias("tokens"),
            (num_covered / col("item_size")).alias("coverage"),
        )
        .filter(
            (col("tokens") >= config.least_tokens)
            | (col("coverage") >= config.least_share)
        )
        .groupBy(*ROW_KEY, "item_id")
        .agg(
            best_match["coverage"].alias("coverage"),
            (~best_match["literal"]).alias("reparameterised"),
        )
    )


def _extract_windows(
    texts: DataFrame,
    config: OverlapConfig,
    widths: Sequence[int] = (),
    item_bitmap: Broadcast | None = None,
) -> DataFrame:
    """Extract literal and template windows, with their values in ``slots`` (0 for non-slot tokens).

    For benchmark items, omit ``widths`` and ``item_bitmap``: each item uses the widest window that
    fits. For documents, windows are extracted at every item width and prefiltered by ``item_bitmap``,
    which may let false positives through.
    """

    def extract_for_width(
        batch: pa.RecordBatch, tokenization: Tokenization, as_template: bool, width: int
    ) -> Columns:
        token_counts = np.diff(tokenization.bounds)
        hashes = arrays.sliding_reduce(tokenization.symbols, width) + as_template
        starts = (
            np.flatnonzero(might_contain(item_bitmap, hashes))
            if item_bitmap
            else np.arange(len(hashes))
        )
        row_idx = np.searchsorted(tokenization.bounds, starts, "right") - 1
        token_idx = starts[:, None] + np.arange(width)
        is_wording = tokenization.kinds[token_idx] == WORDING
        is_valid = starts + width <= tokenization.bounds[row_idx + 1]
        if not item_bitmap:
            # Prune early: an alignment cannot have more non-slot tokens than its item.
            wording_counts = arrays.segment_sums(
                tokenization.kinds == WORDING, tokenization.bounds
            )
            is_valid &= wording_counts[row_idx] >= config.least_wording
            is_valid &= np.minimum(token_counts[row_idx], config.window) == width
        starts = starts[is_valid]
        row_idx = row_idx[is_valid]
        slots = np.where(is_wording, 0, tokenization.values[token_idx])[is_valid].view(
            np.int64
        )
        return {
            **take_row_keys(batch, row_idx),
            "window": hashes[starts].view(np.int64),
            "as_template": np.full(len(row_idx), as_template),
            "size": token_counts[row_idx],
            "at": starts - tokenization.bounds[row_idx],
            "slots": arrays.to_list_array(
                slots.ravel(), np.arange(len(row_idx) + 1) * width
            ),
        }

    def extract_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        window_batches = [
            pa.record_batch(extract_for_width(batch, tokenization, as_template, width))
            for as_template, tokenization in zip(
                (False, True), tokenize_literal_and_template(batch["text"])
            )
            for width in widths or range(1, config.window + 1)
        ]
        return pa.concat_batches(window_batches)

    schema = "window long, as_template boolean, size int, at int, slots array<long>"
    return map_texts(texts, extract_from_batch, f"{ROW_KEY_SCHEMA}, {schema}")
