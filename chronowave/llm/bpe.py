"""Byte-level BPE: encode text to token ids, and decode ids to bytes.

Merges run in Spark's higher-order functions: a fold over each word's bytes applies the
lowest-ranked merge until none remain, looking up ranks in a literal map. Decoding concatenates
token bytes from a literal array.

Words are deduplicated before merging. Each task dictionary-encodes its words and passes only unseen
ones to the fold; a final step in the same task reassembles the token ids. This avoids a shuffle,
whereas joining every word to a global table of distinct words would shuffle several times the
corpus size.

The fold is quadratic in word length, so words are first split between any two bytes that are not
adjacent in any token. No merge can cross such a boundary.
"""

import base64
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    btrim,
    concat,
    format_string,
    from_json,
    get,
    lit,
    replace,
    struct,
    transform,
    when,
)

from chronowave.functions.batches import limit_batch_bytes
from chronowave.llm.common import arrays
from chronowave.llm.common.documents import select_id_and_text
from chronowave.llm.common.tasks import text_slices
from chronowave.llm.common.words import hash_strings
from chronowave.operators.distribution import get_parallelism

# Pre-tokenization pattern: splits text into words that are encoded independently.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
# Larger tasks have a higher word cache hit rate. This is Spark's default split size.
_MIN_TASK_BYTES = 128 * 2**20
_MAX_TASKS = 2**30
_BUCKET_STRIDE = 257


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from each token's bytes to its rank, which is also its id."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @staticmethod
    def load(
        filename: str = "byte_bpe_50k.tiktoken", directory: str | None = None
    ) -> "Vocabulary":
        """Load a file of base64 token and rank lines from ``directory`` or ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line.strip())
        return Vocabulary(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(left_id, right_id, rank)`` per merged token by replaying lower-ranked merges."""
        ranks = self.ranks
        for token, rank in ranks.items():
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                pair_ranks = [
                    ranks.get(left + right, rank) for left, right in pairwise(parts)
                ]
                if min(pair_ranks) >= rank:
                    raise ValueError(
                        f"token {rank} is no merge of two tokens of lower rank"
                    )
                i = pair_ranks.index(min(pair_ranks))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if len(parts) == 2:
                yield ranks[parts[0]], ranks[parts[1]], rank

    def separating_pairs(self) -> np.ndarray:
        """Return a mask of byte pairs not adjacent in any token, indexed by ``256 * left + right``."""
        split_mask = np.ones(256 * 256, bool)
        split_mask[
            [256 * a + b for token in self.ranks for a, b in pairwise(token)]
        ] = False
        return split_mask


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_bytes: int = 16 * 2**20
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each input row, without special tokens.

    Null or empty text has no tokens, and ``doc_id`` may be null or duplicated. Each task resets its
    word cache once it exceeds ``lexicon_bytes``, which does not affect the result.
    """
    byte_ids = np.array(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], np.int32
    )
    lookup_rank = _build_rank_lookup(vocabulary)
    split_mask = vocabulary.separating_pairs()
    limit_batch_bytes(docs.sparkSession)
    indexed = select_id_and_text(_coalesce_small_partitions(docs)).mapInArrow(
        lambda batches: _index_words(batches, byte_ids, split_mask, lexicon_bytes),
        "doc_ids array<long>, n_words array<int>, words binary, known int, fresh array<array<int>>",
    )
    merged = indexed.withColumn(
        "fresh", transform("fresh", lambda word: _apply_merges(word, lookup_rank))
    )
    return merged.mapInArrow(_assemble_token_ids, "doc_id long, token_ids array<int>")


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null stays null, and unknown ids become U+FFFD."""
    tokens_by_id = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    token_table = _large_literal(
        [tokens_by_id.get(i) for i in range(max(tokens_by_id) + 1)], "array<binary>"
    )
    # array_join only accepts strings. The round-trip cast preserves the bytes.
    token_table = token_table.cast("array<string>")
    tokens = transform(token_ids, lambda token_id: get(token_table, token_id))
    return array_join(tokens, "", "�").cast("binary")


def _coalesce_small_partitions(docs: DataFrame) -> DataFrame:
    """Coalesce small partitions without going below one partition per core."""
    estimated_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return docs.coalesce(
        min(max(estimated_bytes // _MIN_TASK_BYTES, get_parallelism(docs)), _MAX_TASKS)
    )


def _large_literal(value: list, schema: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _build_rank_lookup(vocabulary: Vocabulary) -> Callable[[Column, Column], Column]:
    """Build a lookup from a pair of token ids to their merge rank, or null if they do not merge.

    Spark map lookups are linear scans, so the merges are hashed into as many small buckets as there
    are ids. A pair's bucket and left id together determine its right id.
    """
    num_buckets = max(vocabulary.ranks.values()) + 1
    buckets = [{} for _ in range(num_buckets)]
    for left, right, rank in vocabulary.merges():
        buckets[(left * _BUCKET_STRIDE + right) % num_buckets][left] = rank
    table = _large_literal(buckets, "array<map<string, int>>").cast(
        "array<map<int, int>>"
    )
    return lambda left, right: get(
        table, (left * _BUCKET_STRIDE + right) % num_buckets
    )[left]


def _apply_merges(
    word: Column, lookup_rank: Callable[[Column, Column], Column]
) -> Column:
    """Apply BPE merges to a word's byte ids. One fold step per byte is always enough."""

    def make_state(ids: Column, done: bool) -> Column:
        return struct(ids.alias("ids"), lit(done).alias("done"))

    def merge_step(acc: Column, _: Column) -> Column:
        ids = acc["ids"]

        def merge_lowest_rank(ranks: Column) -> Column:
            return _let(
                array_min(ranks),
                lambda min_rank: when(
                    min_rank.isNull(), make_state(ids, True)
                ).otherwise(make_state(_merge_pair(ids, ranks, min_rank), False)),
            )

        ranks = transform(ids, lambda left, i: lookup_rank(left, get(ids, i + 1)))
        return when(acc["done"], acc).otherwise(_let(ranks, merge_lowest_rank))

    return aggregate(word, make_state(word, False), merge_step, lambda acc: acc["ids"])


def _merge_pair(ids: Column, ranks: Column, min_rank: Column) -> Column:
    """Replace every pair of rank ``min_rank`` with that token id, from left to right."""

    def replace_token(token: Column, i: Column) -> Column:
        is_right_of_pair = get(ranks, i - 1) == min_rank
        return (
            when(get(ranks, i) == min_rank, min_rank)
            .when(is_right_of_pair, -1)
            .otherwise(token)
        )

    first_match = array_position(ranks, min_rank).cast("int")
    left = get(ids, first_match - 1)
    right = get(ids, first_match)
    # Pairs of identical ids can overlap. String replacement merges only non-overlapping matches.
    serialized = concat(lit("<"), array_join(ids.cast("array<string>"), "><"), lit(">"))
    pair = format_string("<%1$d><%1$d>", left)
    replacement = format_string("<%d>", min_rank)
    merged_identical = F.split(
        btrim(replace(serialized, pair, replacement), lit("<>")), "><"
    )
    merged_distinct = array_remove(transform(ids, replace_token), -1)
    return when(left == right, merged_identical.cast("array<int>")).otherwise(
        merged_distinct
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return get(transform(array(value), body), 0)


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a function that splits text into words.

    ``re`` is twice as fast as ``regex``, but needs Unicode classes expanded into ranges and is slow
    with ranges outside the Basic Multilingual Plane (BMP). It is therefore used for BMP-only text.
    """
    bmp_chars = "".join(map(chr, range(0x10000)))
    bmp_pattern = SPLIT_PATTERN
    for char_class in (r"\s", r"\p{L}", r"\p{N}"):
        char_ranges = (
            f"{run[0]}-{run[-1]}" for run in regex.findall(f"{char_class}+", bmp_chars)
        )
        bmp_pattern = bmp_pattern.replace(char_class, "".join(char_ranges))
    split_bmp = re.compile(bmp_pattern).findall
    split_unicode = regex.compile(SPLIT_PATTERN).findall
    return lambda text: (
        split_bmp if len(text.encode("utf-16-le")) == 2 * len(text) else split_unicode
    )(text)


def _pretokenize(
    texts: list[str], split: Callable[[str], list[str]], split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as bytes, split at unmergeable byte pairs, and the word count per text."""
    words_by_text = list(map(split, texts))
    sizes = pc.binary_length(
        pa.array(list(chain.from_iterable(words_by_text)), pa.string())
    )
    word_bounds = arrays.sizes_to_bounds(sizes.to_numpy())
    text_bounds = word_bounds[arrays.sizes_to_bounds(list(map(len, words_by_text)))]

    data = np.frombuffer(b"".join(map(str.encode, texts)), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask.take(data[:-1].astype(np.uint16) * 256 + data[1:])
    is_boundary[word_bounds] = True
    split_offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, split_offsets), np.diff(
        np.searchsorted(split_offsets, text_bounds)
    )


class _WordIndex:
    """Assigns sequential ids to the words seen by a task, storing only sorted 64-bit hashes."""

    def __init__(self):
        self.size = self.bytes = 0
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._numbers = np.array([-1], np.int32)

    def add(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Index distinct ``words``, returning their ids and the newly added words in id order."""
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        word_ids = self._numbers[positions]
        new_indices = order[(self._hashes[positions] != hashes)[order]]
        word_ids[new_indices] = self.size + np.arange(len(new_indices))
        self._hashes = np.insert(
            self._hashes, positions[new_indices], hashes[new_indices]
        )
        self._numbers = np.insert(
            self._numbers, positions[new_indices], word_ids[new_indices]
        )
        new_words = words.take(new_indices).cast(pa.binary())
        self.size += len(new_words)
        self.bytes += pc.binary_length(new_words).to_numpy().sum()
        return word_ids, new_words


def _index_words(
    batches: Iterable[pa.RecordBatch],
    byte_ids: np.ndarray,
    split_mask: np.ndarray,
    lexicon_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice of documents, with its word ids and the byte ids of new words.

    Ids for the new words start at the row's ``known`` value.
    """
    split = _build_pretokenizer()
    word_index = _WordIndex()
    for docs in (
        batch[doc_slice]
        for batch in batches
        for doc_slice in text_slices(batch["text"])
    ):
        if word_index.bytes > lexicon_bytes:
            word_index = _WordIndex()
        words, n_words = _pretokenize(docs["text"].to_pylist(), split, split_mask)
        n_known = word_index.size
        words = words.dictionary_encode()
        word_ids, new_words = word_index.add(words.dictionary)
        new_word_byte_ids = arrays.to_list_array(
            byte_ids[np.frombuffer(b"".join(new_words.to_pylist()), np.uint8)],
            arrays.sizes_to_bounds(pc.binary_length(new_words).to_numpy()),
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "n_words": pa.array([n_words.tolist()], pa.list_(pa.int32())),
                "words": pa.array([word_ids[words.indices.to_numpy()].tobytes()]),
                "known": pa.array([n_known], pa.int32()),
                "fresh": pa.ListArray.from_arrays(
                    [0, len(new_word_byte_ids)], new_word_byte_ids
                ),
            }
        )


def _assemble_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand word ids into token ids. Relies on rows arriving in the order they were indexed."""
    tokens = np.empty(0, np.int32)
    bounds = np.zeros(1, np.int64)
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        n_known = row["known"][0].as_py()
        new_words = row["fresh"].flatten()
        new_bounds = bounds[n_known] + arrays.sizes_to_bounds(
            pc.list_value_length(new_words).to_numpy()
        )
        tokens = np.concatenate(
            (tokens[: bounds[n_known]], new_words.flatten().to_numpy())
        )
        bounds = np.concatenate((bounds[:n_known], new_bounds))

        word_ids = np.frombuffer(row["words"][0].as_buffer(), np.int32)
        starts = bounds[word_ids]
        sizes = bounds[word_ids + 1] - starts
        doc_bounds = arrays.sizes_to_bounds(sizes)[
            arrays.sizes_to_bounds(row["n_words"].flatten().to_numpy())
        ]
        token_ids = arrays.to_list_array(
            tokens[arrays.concat_ranges(starts, sizes)], doc_bounds
        )
        yield pa.record_batch(
            {"doc_id": row["doc_ids"].flatten(), "token_ids": token_ids}
        )
