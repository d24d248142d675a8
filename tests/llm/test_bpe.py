"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import random

import pyarrow as pa
import pytest

from quayside.llm import bpe
from quayside.llm.vocabulary import Vocabulary
from quayside.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, make_corpus_df

TEXT_FRAGMENTS = [
    *"ab e'sStdm 09.!\n\t\r\x00\x1c\x85\xa0 é²٣語😀́՘",
    *("'ll", "'re", "'ve", "  ", "the", "ing", "aaaa", "===="),
    *("<|endoftext|>", "<|end", "oftext|>"),
]


def encode_texts(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_encoding_matches_reference_for_random_texts(
    vocabulary, tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 3000)
    rng = random.Random(1)
    encoder = bpe.Encoder(vocabulary)
    for _ in range(4):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(3000)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == encode_texts(
            tokenizer, texts
        )


def test_encoding_matches_reference_for_concatenated_tokens(vocabulary, tokenizer):
    rng = random.Random(2)
    tokens = [
        token_bytes.decode(errors="ignore").strip()
        for token_bytes in vocabulary.spellings
    ]
    texts = ["".join(rng.choices(tokens, k=3)) for _ in range(5000)]
    texts += [character * n for character in "a-. 0" for n in range(1, 140)]
    assert bpe.Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == encode_texts(
        tokenizer, texts
    )


def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer):
    texts = [row[1] or "" for row in EDGE_CASE_ROWS]
    actual = bpe.decode(
        bpe.encode(make_corpus_df(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    ).collect()
    expected = zip(
        [row[0] for row in EDGE_CASE_ROWS],
        encode_texts(tokenizer, texts),
        texts,
        strict=True,
    )
    assert sorted_rows(actual) == sorted_rows(expected)


def test_decode_handles_null_and_invalid_ids(spark, vocabulary, tokenizer):
    partial_char_ids = encode_texts(tokenizer, ["😀"])[0][:1]
    rows = [(None,), ([],), ([64, None, -1, 99_999, 65],), (partial_char_ids,)]
    decoded_df = bpe.decode(
        create_local_df(spark, rows, "ids array<int>").coalesce(1), vocabulary
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "ab", "�"]


def test_empty_corpus(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_corpus_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
