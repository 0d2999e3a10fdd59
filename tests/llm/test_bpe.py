"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
from string import ascii_lowercase

import pytest
import tiktoken
from pyspark.sql.functions import col

from chronowave.llm.bpe import (
    Vocabulary,
    _build_pretokenizer,
    _pretokenize,
    decode,
    encode,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_documents_from_texts,
    get_physical_plan,
    with_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def expected_rows(rows, vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [
        (doc_id, str(encoding.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]


def round_trip(docs, vocabulary, **encode_kwargs):
    encoded_df = encode(docs, vocabulary, **encode_kwargs)
    token_ids = col("token_ids").cast("string")
    return to_multiset(
        encoded_df.select("doc_id", token_ids, decode("token_ids", vocabulary))
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    vocabulary = Vocabulary.load(name)
    rng = random.Random(4)
    fragments = [
        *"aaeh  \n\t\r.-=0'é中😀\x00\x1c\x85  ²",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(10, 900)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *((400, char * length) for char in "a=. 0\n" for length in range(1, 40)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert round_trip(docs, vocabulary) == to_multiset(expected_rows(rows, vocabulary))


@pytest.mark.parametrize("lexicon_bytes", [0, 40, 2**20])
def test_word_cache_eviction_does_not_change_output(spark, configure, lexicon_bytes):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    vocabulary = Vocabulary(
        BYTE_VOCABULARY | {b"aa": 256, b"ab": 257, b"aaab": 258, b" aa": 259}
    )
    rng = random.Random(6)
    rows = [(doc_id, "".join(rng.choices("aab ", k=12))) for doc_id in range(60)]
    actual = round_trip(
        make_documents_df(spark, rows), vocabulary, lexicon_bytes=lexicon_bytes
    )
    assert actual == to_multiset(expected_rows(rows, vocabulary))


def test_pretokenize_splits_words_only_where_no_token_spans_the_boundary():
    separating_pairs = Vocabulary(
        BYTE_VOCABULARY | {b"ab": 256, b"abc": 257, b" a": 258}
    ).separating_pairs()
    words, n_words = _pretokenize(
        ["abcab abé", "", "bc"], _build_pretokenizer(), separating_pairs
    )
    assert words.to_pylist() == [b"abc", b"ab", b" ab", b"\xc3", b"\xa9", b"bc"]
    assert n_words.tolist() == [5, 0, 1]


def test_encodes_very_long_random_word(spark):
    vocabulary = Vocabulary.load()
    rows = [(1, "".join(random.Random(5).choices(ascii_lowercase, k=50_000)))]
    assert round_trip(make_documents_df(spark, rows), vocabulary) == to_multiset(
        expected_rows(rows, vocabulary)
    )


def test_decode_preserves_null_arrays_and_replaces_unknown_ids(spark):
    ids_df = spark.createDataFrame([([104, 999, -1, None],), (None,)], "ids array<int>")
    decoded = [
        row[0]
        for row in ids_df.select(decode("ids", Vocabulary(BYTE_VOCABULARY))).collect()
    ]
    assert decoded == [("h" + "�" * 3).encode(), None]


def test_encode_handles_empty_input_and_does_not_shuffle(spark):
    assert (
        encode(make_documents_df(spark, []), Vocabulary(BYTE_VOCABULARY)).count() == 0
    )
    assert "Exchange" not in get_physical_plan(
        encode(make_documents_from_texts(spark, ["a"]), Vocabulary(BYTE_VOCABULARY))
    )


def test_rejects_vocabulary_with_missing_bytes_or_unreachable_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="no merge"):
        list(Vocabulary(BYTE_VOCABULARY | {b"abc": 256}).merges())
