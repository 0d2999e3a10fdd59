"""Compute exact bigram continuation counts over labelled text of any size.

Nearly every word starts a unique trigram, so one row per trigram would be many times larger than
the input. Tasks therefore shuffle their deduplicated trigrams as sorted, compressed blocks.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from chronowave.llm.common import arrays
from chronowave.llm.common.tasks import Columns, map_groups, text_slices
from chronowave.llm.common.words import split_lowercase_terms

# Sentinel token that marks the start and end of each text.
_BOUNDARY = 0
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_TRIGRAMS_AT_ONCE = 2_000_000
_BLOCKS_SCHEMA = "bucket long, size long, block binary"

# Parallel arrays: each trigram's trailing bigram, and its prefix (first word plus a label bit).
_Trigrams = tuple[np.ndarray, np.ndarray]


def tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 31-bit word hashes, with a boundary token after each text, and per-text offsets."""
    words = split_lowercase_terms(texts)
    tokens = np.insert(words.hashes() >> 33, words.bounds[1:], _BOUNDARY)
    return tokens, words.bounds + np.arange(len(words.bounds))


def count_bigrams(labelled_texts: DataFrame) -> DataFrame:
    """Count the distinct words that precede each ``(context, word)`` bigram.

    ``negative`` is the count over every ``text`` with ``label`` 0, and ``positive`` with label 1.
    """
    total_bytes = labelled_texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = total_bytes // _TEXT_BYTES_PER_BUCKET + 1

    def bucket_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            buffer.append(_extract_trigrams(rows))
            if sum(len(bigrams) for bigrams, _ in buffer) >= _TRIGRAMS_AT_ONCE:
                yield _blocks(*_deduplicate_trigrams(buffer), num_buckets)
                buffer = []
        if buffer:
            yield _blocks(*_deduplicate_trigrams(buffer), num_buckets)

    blocks = labelled_texts.select("label", "text").mapInArrow(
        bucket_trigrams, _BLOCKS_SCHEMA
    )
    schema = "context int, word int, negative long, positive long"
    return map_groups(blocks, ["bucket"], _count_bucket, schema)


def _extract_trigrams(rows: pa.RecordBatch) -> _Trigrams:
    tokens, bounds = tokenize_words(rows["text"])
    context = np.roll(tokens, 1)
    first_words = np.where(context == _BOUNDARY, _BOUNDARY, np.roll(tokens, 2)).astype(
        np.uint32
    )
    labels = np.repeat(rows["label"].to_numpy().astype(np.uint32), np.diff(bounds))
    return context << 32 | tokens, first_words << 1 | labels


def _deduplicate_trigrams(chunks: Iterable[_Trigrams]) -> _Trigrams:
    """Return the distinct trigrams across all chunks, sorted by trailing bigram."""
    bigrams, prefixes = map(np.concatenate, zip(*chunks))
    order = np.argsort(bigrams)
    bigrams = bigrams[order]
    prefixes = prefixes[order]
    is_run_start = arrays.run_start_mask(bigrams)
    # Replace each bigram with its dense rank so that a trigram fits in one 64-bit integer.
    packed = is_run_start.cumsum(dtype=np.uint64) - 1 << 32 | prefixes
    packed.sort()
    packed = packed[arrays.run_start_mask(packed)]
    return bigrams[is_run_start][packed >> 32], packed.astype(np.uint32)


def _blocks(
    bigrams: np.ndarray, prefixes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition trigrams by bigram and return one compressed block per non-empty bucket."""
    bucket_ids = (arrays.mix64(bigrams) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    blocks = []
    for start, end in pairwise(arrays.sizes_to_bounds(sizes)):
        indices = order[start:end]
        columns = np.array(
            [bigrams[indices] >> 32, bigrams[indices], prefixes[indices]]
        ).astype(np.uint32)
        blocks.append(pa.compress(columns.tobytes(), "zstd", asbytes=True))
    return pa.record_batch(
        {"bucket": nonempty_buckets.astype(np.int64), "size": sizes, "block": blocks}
    )


def _unpack_trigrams(size: int, block: bytes) -> _Trigrams:
    columns = pa.decompress(
        block, 3 * size * np.uint32().itemsize, "zstd", asbytes=True
    )
    context, word, prefixes = np.frombuffer(columns, np.uint32).reshape(3, size)
    return context.astype(np.uint64) << 32 | word, prefixes


def _count_bucket(rows: pa.RecordBatch) -> Columns:
    bigrams, prefixes = _deduplicate_trigrams(
        map(_unpack_trigrams, rows["size"].to_pylist(), rows["block"].to_pylist())
    )
    starts = np.flatnonzero(arrays.run_start_mask(bigrams))
    positive_counts = np.add.reduceat(prefixes & 1, starts, dtype=np.int64)
    return {
        "context": (bigrams[starts] >> 32).astype(np.int32),
        "word": bigrams[starts].astype(np.int32),
        "negative": np.diff(starts, append=len(bigrams)) - positive_counts,
        "positive": positive_counts,
    }
