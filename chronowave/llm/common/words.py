"""Tokenize batches of texts and hash their words without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronowave.llm.common.arrays import (
    sizes_to_bounds,
    chain,
    mix64,
    concat_ranges,
    segment_sums,
)

_NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# UTF-8 (lead byte, second byte min, max, length) of Latin-1 symbols, general and CJK punctuation.
_WIDE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x82, 3),
    (0xE3, 0x80, 0x80, 3),
)
_LANE = 8
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE + 1)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges into ``data``.

    Text ``i`` starts at byte ``text_starts[i]`` and contains the words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lanes = np.ndarray(len(self.data) - _LANE + 1, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(lanes[self.starts] & _LANE_MASKS[np.minimum(sizes, _LANE)])
        long_words = np.flatnonzero(sizes > _LANE)
        extra_lanes = (sizes[long_words] - 1) // _LANE
        word_idx = np.repeat(long_words, extra_lanes)
        offset = concat_ranges(np.ones_like(extra_lanes), extra_lanes) * _LANE
        masks = _LANE_MASKS[np.minimum(sizes[word_idx] - offset, _LANE)]
        tail_hashes = chain(
            mix64(lanes[self.starts[word_idx] + offset] & masks), offset.view(np.uint64)
        )
        hashes[long_words] += segment_sums(tail_hashes, sizes_to_bounds(extra_lanes))
        return hashes + sizes.view(np.uint64)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a string array."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        words_and_gaps = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
        return words_and_gaps.take(2 * indices)

    def character_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its text, in code points."""
        char_offsets = sizes_to_bounds(self.data & 0xC0 != 0x80)
        text_offsets = np.repeat(
            char_offsets[self.text_starts[:-1]], np.diff(self.bounds)
        )
        return (
            char_offsets[self.starts] - text_offsets,
            char_offsets[self.ends] - text_offsets,
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    raw, text_starts = _concat_texts(texts)
    return _words_from_mask(
        raw, text_starts, np.frombuffer(raw.translate(_NON_WHITESPACE), bool)
    )


def split_on_punctuation(texts: pa.Array) -> Words:
    """Split texts into runs of letters and digits, in any script."""
    raw, text_starts = _concat_texts(texts)
    data = np.frombuffer(raw, np.uint8)
    in_word = np.frombuffer(raw.translate(_ALPHANUMERIC), bool).copy()
    for lead_byte, second_min, second_max, num_bytes in _WIDE_PUNCTUATION:
        positions = np.flatnonzero(data == lead_byte)
        positions = positions[
            (data[positions + 1] >= second_min) & (data[positions + 1] <= second_max)
        ]
        in_word[positions[:, None] + np.arange(num_bytes)] = False
    return _words_from_mask(raw, text_starts, in_word)


def split_lowercase_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric runs. Lowercasing preserves code point offsets."""
    return split_on_punctuation(pc.utf8_lower(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, without tokenizing it."""
    encoded = strings.cast(pa.binary())
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(encoded)], encoded), b"")[
        0
    ].as_py()
    data = np.frombuffer(joined + bytes(_LANE), np.uint8)
    offsets = sizes_to_bounds(pc.binary_length(encoded).to_numpy())
    return Words(
        data, offsets, offsets[:-1], offsets[1:], np.arange(len(offsets))
    ).hashes()


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    text_starts = sizes_to_bounds(np.fromiter(map(len, encoded), np.int64) + 1) + 1
    return b" ".join([b"", *encoded, b" " * _LANE]), text_starts


def _words_from_mask(raw: bytes, text_starts: np.ndarray, in_word: np.ndarray) -> Words:
    transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = transitions[::2] + 1
    ends = transitions[1::2] + 1
    bounds = np.searchsorted(starts, text_starts)
    return Words(np.frombuffer(raw, np.uint8), text_starts, starts, ends, bounds)
