"""Test substring deduplication against a brute-force index of all sliding windows."""

import math
import random

import numpy as np
import pytest

from quayside.llm import blocks, suffix_tree
from quayside.llm.arrays import RollingHash, mix64
from quayside.llm.substrings import partition_suffixes, remove_duplicate_substrings
from quayside.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    make_corpus_df,
    make_rows,
    generate_text,
    text,
    split_words,
)


def deduplicate_brute_force(rows, window):
    def sliding_windows(words):
        return (
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        )

    tokenized = [
        (row[0], math.inf if row[0] is None else row[0], split_words(row[1]))
        for row in rows
    ]
    min_rank = {}
    for _, rank, words in tokenized:
        for ngram in sliding_windows(words):
            min_rank[ngram] = min(min_rank.get(ngram, math.inf), rank)
    for doc_id, rank, words in tokenized:
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(words))
            if min_rank[ngram] < rank
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, remaining_words, len(words), len(removed)


def make_overlapping_texts(count):
    """Yield texts containing spans of 40 to 70 words taken from a shared passage."""
    rng = random.Random(1)
    shared_words = generate_text("shared", 400)
    for n in range(count):
        starts = rng.sample(range(330), 2)
        first, second = (
            " ".join(shared_words[start : start + rng.randint(40, 70)])
            for start in starts
        )
        yield f"{text(n, n % 7)} {first}\n{text(-n, n % 3)} {second}"


def make_random_texts(count):
    rng = random.Random(2)
    return [" ".join(rng.choices("aab", k=rng.randint(0, 40))) for _ in range(count)]


PASSAGES = [
    *make_overlapping_texts(60),
    "la " * 50,
    "la " * 49,
    text(1, 60),
    text(1, 60).upper(),
]


@pytest.mark.parametrize(
    ("texts", "window", "fan_out"),
    [(PASSAGES, 50, blocks.MAX_FAN_OUT), (make_random_texts(200), 9, 3)],
    ids=["passages", "two words, in several hops"],
)
def test_deduplication_matches_brute_force(spark, monkeypatch, texts, window, fan_out):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    rows = make_rows(texts)[::-1] + EDGE_CASE_ROWS
    result_df = remove_duplicate_substrings(
        make_corpus_df(spark, rows), window, suffixes_per_group=400, chunk_bytes=8_000
    )
    actual = [
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
        for row in result_df.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(deduplicate_brute_force(rows, window))


def test_repeats_are_maximal_and_include_source_doc_id(spark):
    docs = make_corpus_df(spark, make_rows(["a b c d", "x\ta  b\nc d\ny a b c"]))
    (row,) = remove_duplicate_substrings(docs, window=3).filter("doc_id = 1").collect()
    assert (row.text, row.repeats) == ("x\t\ny ", [(1, 5, 0), (6, 9, 0)])


def test_skewed_suffix_prefix_is_split_across_groups(spark):
    word_ids = np.arange(60_050, dtype=np.uint64)
    rolling_hash = RollingHash(mix64(np.where(word_ids % 3 == 0, 0, word_ids)))
    paths, labels = suffix_tree.encode_suffixes(rolling_hash, np.arange(60_000), 50)
    suffixes_df = create_local_df(
        spark, [(0, 0, blocks.pack_columns(paths))], blocks.BLOCK_SCHEMA
    )
    partitioner = partition_suffixes(suffixes_df, suffixes_per_group=2_000)
    assert [len(level) for level in partitioner.crowded] == [1, 0]
    assert np.bincount(partitioner.groups(paths, labels)).max() < 2_300


def test_empty_corpus(spark):
    assert remove_duplicate_substrings(make_corpus_df(spark, [])).collect() == []
