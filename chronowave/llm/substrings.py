"""Substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference. It is partitioned into blocks by content, so text only has
to be factorized against the one block that can contain a long match for it:

1. The *anchor* of a window is its minimizer (the smallest hash among its word n-grams), so
   identical windows have identical anchors. Consecutive windows with the same anchor form a
   *passage*. Most passages have an anchor that occurs nowhere else; these are unique and are
   filtered out.
2. Identical passages are counted and deduplicated. Each one is a single factor matching its copy.
3. The distinct passages are partitioned into reference blocks by anchor, and each block is indexed
   with a suffix array. Every passage is parsed greedily into the longest factors that occur
   elsewhere in its block. Factors at least one window long are duplicate spans. A greedy parse can
   split a repeat, so the windows that cross each factor boundary are looked up as well.

To avoid skew, windows whose anchor is too frequent for one block are keyed by their own hash
instead, which distributes them evenly and still co-locates identical windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
)

from chronowave.functions.hashing import random_bucket
from chronowave.llm.common import arrays
from chronowave.llm.common.bitmap import broadcast_bitmap, might_contain
from chronowave.llm.common.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_key_and_text,
    take_row_keys,
    clean_text,
    join_results,
)
from chronowave.llm.common.suffixes import SuffixArray
from chronowave.llm.common.tasks import Columns, map_groups, map_texts
from chronowave.llm.common.words import split_on_whitespace
from chronowave.operators.distribution import join_lookup
from chronowave.sources.workspace import checkpoint

_ANCHOR_WORDS = 8
_PASSAGE_KEY = ["anchor", "fingerprint"]
_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
_SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, end int"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, block_passages: int = 4_096
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that also occurs elsewhere.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within one document, and duplicates are detected on the original input.
    ``block_passages`` sets the reference block size and does not affect the result.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the remaining words
    joined by spaces as ``text``, and the removed word ``spans`` (zero-based, end exclusive). IDs
    may be null or duplicated; a duplicate row is treated like any other copy. No words are removed
    from a text shorter than one window.
    """
    if min(window_words, block_passages) < 1:
        raise ValueError("sizes must be positive")
    spans = _find_duplicate_spans(
        select_key_and_text(docs), window_words, block_passages
    )
    docs_with_spans = join_results(
        docs.select("doc_id", "text"), _collect_spans_by_document(_merge_spans(spans))
    )
    docs_with_spans = docs_with_spans.select(
        col("document.doc_id").cast("long").alias("doc_id"),
        clean_text("document.text").alias("text"),
        *(coalesce(name, array()).alias(name) for name in ("start", "end")),
    )
    schema = "doc_id long, n_words long, n_removed long, text string, start array<int>, end array<int>"
    deduplicated = map_texts(docs_with_spans, _remove_spans, schema)
    return deduplicated.withColumn("spans", arrays_zip("start", "end")).drop(
        "start", "end"
    )


def _find_duplicate_spans(
    texts: DataFrame, window_words: int, block_passages: int
) -> DataFrame:
    passages = checkpoint(_find_shared_passages(texts, window_words, block_passages))
    distinct_passages = checkpoint(
        passages.groupBy(*_PASSAGE_KEY).agg(
            (count("*") > 1).alias("copied"),
            F.max("anchors").alias("anchors"),
            F.min(struct(*_SPAN_COLUMNS)).alias("place"),
        )
    )
    exact_duplicates = passages.join(
        distinct_passages.filter("copied"), _PASSAGE_KEY, "left_semi"
    )

    unresolved_anchors = (
        distinct_passages.groupBy("anchor")
        .agg(((F.sum("anchors") > 1) & ~bool_and("copied")).alias("undecided"))
        .filter("undecided")
    )
    reference = checkpoint(
        distinct_passages.join(
            checkpoint(unresolved_anchors), "anchor", "left_semi"
        ).select("anchor", "place.*")
    )
    block_id = random_bucket(reference.count() // block_passages + 1, "anchor")
    reference_spans = _collect_spans_by_document(
        reference.select(*_SPAN_COLUMNS, block_id.alias("block"))
    )
    passage_texts = map_texts(
        join_lookup(texts, reference_spans, ROW_KEY, "inner"),
        _extract_passage_texts,
        f"{ROW_KEY_SCHEMA}, start int, block long, text string",
    )
    factors = map_groups(
        passage_texts,
        ["block"],
        lambda block: _find_long_factors(block, window_words),
        _SPAN_SCHEMA,
    )
    return exact_duplicates.select(*_SPAN_COLUMNS).unionByName(factors)


def _find_shared_passages(
    texts: DataFrame, window_words: int, block_passages: int
) -> DataFrame:
    """Return the passages whose anchor occurs more than once.

    The texts are split twice to avoid materializing every passage.
    """
    fingerprint_bucket = pmod("fingerprint", 256)
    anchor_counts = _split_into_passages(texts, window_words).groupBy("anchor")
    anchor_counts = anchor_counts.agg(
        F.sum("anchors").alias("occurrences"),
        (F.min(fingerprint_bucket) != F.max(fingerprint_bucket)).alias("varied"),
    )
    shared_anchors = checkpoint(anchor_counts.filter(col("occurrences") > 1))
    hot_anchors = shared_anchors.filter(
        col("varied") & (col("occurrences") > block_passages)
    )
    passages = _split_into_passages(
        texts, window_words, broadcast_bitmap(hot_anchors, "anchor")
    )
    return (
        passages.join(shared_anchors.select("anchor", "occurrences"), "anchor", "left")
        .filter(col("refiled") | col("occurrences").isNotNull())
        .drop("refiled", "occurrences")
    )


def _split_into_passages(
    texts: DataFrame, window_words: int, hot_anchors: Broadcast | None = None
) -> DataFrame:
    """Split texts into passages. ``anchors`` counts how often a passage contains its own anchor."""
    anchor_words = min(_ANCHOR_WORDS, (window_words + 1) // 2)
    ngrams_per_window = window_words - anchor_words + 1

    def split_batch(batch: pa.RecordBatch) -> Columns:
        words = split_on_whitespace(batch["text"])
        starts, bounds = arrays.window_starts(words.bounds, window_words)
        ngram_hashes = arrays.sliding_reduce(words.hashes(), anchor_words)
        window_hashes = arrays.sliding_reduce(ngram_hashes, ngrams_per_window)[starts]
        anchor = arrays.sliding_reduce(ngram_hashes, ngrams_per_window, np.minimum)[
            starts
        ]
        is_rekeyed = (
            might_contain(hot_anchors, anchor)
            if hot_anchors
            else np.zeros(len(starts), bool)
        )
        anchor = np.where(is_rekeyed, window_hashes, anchor)

        # Periodic text keeps the same anchor indefinitely, so split long runs into chunks.
        run_starts = np.flatnonzero(arrays.run_start_mask(anchor, bounds))
        n_chunks = (
            np.diff(run_starts, append=len(starts)) + ngrams_per_window - 1
        ) // ngrams_per_window
        first_windows = (
            np.repeat(run_starts, n_chunks)
            + arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks)
            * ngrams_per_window
        )
        n_windows = np.diff(first_windows, append=len(starts))
        row_idx = np.searchsorted(bounds, first_windows, "right") - 1
        start = starts[first_windows] - words.bounds[row_idx]

        n_ngrams = n_windows + ngrams_per_window - 1
        is_anchor = ngram_hashes[
            arrays.concat_ranges(starts[first_windows], n_ngrams)
        ] == np.repeat(anchor[first_windows], n_ngrams)
        anchor_counts = arrays.segment_sums(is_anchor, arrays.sizes_to_bounds(n_ngrams))
        return {
            **take_row_keys(batch, row_idx),
            "start": start,
            "end": start + n_windows + window_words - 1,
            "anchor": anchor[first_windows].view(np.int64),
            "fingerprint": np.add.reduceat(window_hashes, first_windows).view(np.int64),
            "anchors": np.where(is_rekeyed[first_windows], n_windows, anchor_counts),
            "refiled": is_rekeyed[first_windows],
        }

    schema = (
        f"{_SPAN_SCHEMA}, anchor long, fingerprint long, anchors int, refiled boolean"
    )
    return map_texts(texts, split_batch, schema)


def _extract_passage_texts(batch: pa.RecordBatch) -> Columns:
    words = split_on_whitespace(batch["text"])
    row_idx, start, sizes = _flatten_spans(batch)
    passage_words = words.strings(
        arrays.concat_ranges(words.bounds[row_idx] + start, sizes)
    )
    return {
        **take_row_keys(batch, row_idx),
        "start": start,
        "block": batch["block"].flatten(),
        "text": pc.binary_join(
            arrays.to_list_array(passage_words, arrays.sizes_to_bounds(sizes)), " "
        ),
    }


@dataclass(frozen=True)
class _Reference:
    """A suffix array index over a block's words. Each passage ends with a unique sentinel token."""

    starts: np.ndarray
    ends: np.ndarray
    suffixes: SuffixArray
    places: np.ndarray

    @staticmethod
    def of(passages: pa.Array) -> "_Reference":
        words = pc.split_pattern(passages, " ")
        sizes = pc.list_value_length(words).to_numpy()
        bounds = arrays.sizes_to_bounds(sizes + 1)
        tokens = -1 - np.arange(bounds[-1])
        tokens[arrays.concat_ranges(bounds[:-1], sizes)] = (
            words.flatten().dictionary_encode().indices
        )
        suffixes = SuffixArray(tokens, sizes.max())
        ranks = np.empty_like(suffixes.order)
        ranks[suffixes.order] = np.arange(len(tokens))
        return _Reference(bounds[:-1], bounds[1:] - 1, suffixes, ranks)

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match at any other position."""
        order = self.suffixes.order
        ranks = self.places[positions]
        prev_suffix = order[ranks - 1]
        next_suffix = order[(ranks + 1) % len(order)]
        common_prefix_length = self.suffixes.common_length
        return np.maximum(
            common_prefix_length(positions, prev_suffix),
            common_prefix_length(positions, next_suffix),
        )


def _find_long_factors(block: pa.RecordBatch, window_words: int) -> Columns:
    """Parse all passages of a block in lockstep, one factor per passage per iteration."""
    reference = _Reference.of(block["text"])
    starts, ends = [], []
    cursor = reference.starts
    last_window = reference.ends - window_words
    while len(cursor):
        length = reference.longest_match(cursor)
        boundary = cursor + np.maximum(length, 1)
        starts.append(cursor[length >= window_words])
        ends.append(boundary[length >= window_words])

        first_crossing = np.maximum(cursor, boundary - window_words) + 1
        crossing_starts = arrays.concat_ranges(
            first_crossing,
            np.maximum(np.minimum(boundary, last_window + 1) - first_crossing, 0),
        )
        length = reference.longest_match(crossing_starts)
        crossing_starts, end = (
            crossing_starts[length >= window_words],
            (crossing_starts + length)[length >= window_words],
        )
        starts.append(crossing_starts[arrays.run_start_mask(end)])
        ends.append(end[arrays.run_start_mask(end)])

        is_active = boundary <= last_window
        cursor = boundary[is_active]
        last_window = last_window[is_active]

    start = np.concatenate(starts)
    end = np.concatenate(ends)
    passage_idx = np.searchsorted(reference.starts, start, "right") - 1
    offset = block["start"].to_numpy()[passage_idx] - reference.starts[passage_idx]
    return {
        **take_row_keys(block, passage_idx),
        "start": start + offset,
        "end": end + offset,
    }


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span_idx", count_if("opens").over(window_spec))
        .groupBy(*ROW_KEY, "span_idx")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span_idx")
    )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate each document's spans in sorted order, with one array per span column."""
    fields = [name for name in spans.columns if name not in ROW_KEY]
    sorted_spans = sort_array(collect_list(struct(*fields)))
    return spans.groupBy(*ROW_KEY).agg(
        *(sorted_spans[name].alias(name) for name in fields)
    )


def _flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and size of each span in the ``start`` and ``end`` arrays."""
    row_idx = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["start"]).to_numpy()
    )
    start = batch["start"].flatten().to_numpy()
    end = batch["end"].flatten().to_numpy()
    return row_idx, start, end - start


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = split_on_whitespace(batch["text"])
    row_idx, start, sizes = _flatten_spans(batch)
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[arrays.concat_ranges(words.bounds[row_idx] + start, sizes)] = False
    n_kept = arrays.segment_sums(keep_mask, words.bounds)
    remaining_words = arrays.to_list_array(
        words.strings(np.flatnonzero(keep_mask)), arrays.sizes_to_bounds(n_kept)
    )
    return {
        **{name: batch[name] for name in ("doc_id", "start", "end")},
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(words.bounds) - n_kept,
        "text": pc.binary_join(remaining_words, " "),
    }
