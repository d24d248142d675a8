"""Tests for the array and block utilities shared by the operators."""

import numpy as np
import pyarrow as pa

from quayside.llm import blocks
from quayside.llm.arrays import RollingHash, HashedWords, rechunk_batches
from tests.llm.corpus import EDGE_CASE_ROWS, split_words


def test_word_hashes_are_consistent_and_collision_free():
    texts = [row[1] or "" for row in EDGE_CASE_ROWS] + [
        "a",
        "a\0",
        "b" * 8,
        "b" * 9,
        "b" * 33,
        "b" * 34,
    ]
    hashed_words = HashedWords.of(pa.array(["skipped", *texts])[1:])
    words = [word for value in texts for word in split_words(value)]
    assert hashed_words.counts.tolist() == [len(split_words(value)) for value in texts]
    word_hash_pairs = set(zip(words, hashed_words.hashes.tolist(), strict=True))
    assert (
        len(word_hash_pairs)
        == len(set(words))
        == len(set(hashed_words.hashes.tolist()))
    )


def test_rolling_hash_depends_only_on_words_and_order():
    words = HashedWords.of(pa.array(["a b c a b b a"]))
    first_hash, repeated_hash, reversed_hash = RollingHash(words.hashes).of(
        np.array([0, 3, 5]), 2
    )
    assert first_hash == repeated_hash != reversed_hash


def test_rechunk_bounds_chunk_size_and_preserves_rows():
    texts = ["x" * size for size in (0, 5000, 10, 10, 700, 700, 0, 0, 0)]
    batches = [
        pa.record_batch({"text": texts[:3]}),
        pa.record_batch({"text": texts[3:]}),
    ]
    chunks = [chunk["text"].to_pylist() for chunk in rechunk_batches(batches, 1000)]
    assert chunks == [texts[:2], texts[2:5], texts[5:8], texts[8:]]


def test_pack_unpack_round_trip():
    columns = [
        np.uint64([5, 2**64 - 1, 0]),
        np.array([0.5, -1, np.inf]),
        np.ones(3, bool),
    ]
    for size in (0, 1, 3):
        unpacked = blocks.unpack_columns(
            blocks.pack_columns(*(column[:size] for column in columns))
        )
        assert [column.tolist() for column in unpacked] == [
            column[:size].tolist() for column in columns
        ]
        assert [column.dtype for column in unpacked] == [
            column.dtype for column in columns
        ]
