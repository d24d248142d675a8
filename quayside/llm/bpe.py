"""Trie-based byte-level BPE encoding, and the corresponding decoding.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix. Each prefix
of a word therefore needs only one piece of state, its last token: the unique token that is a
suffix of the prefix and does not merge with the preceding token. The distinct words of a chunk
are inserted into a trie, and a depth-first traversal computes that token once per node, no matter
how many words share the prefix.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    rechunk_batches,
    limit_arrow_batch_size,
    get_utf8_buffers,
)
from quayside.llm.expressions import sanitized_text
from quayside.llm.vocabulary import Vocabulary

# Each per-task cache (words, token pairs, transitions) is reset once it exceeds this many entries.
MAX_REMEMBERED = 500_000

# Words per trie. Batching sorted words keeps each trie small and shared prefixes together.
TRIE_WORDS = 4096

_TERMINAL_KEY = -1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each row, without a shuffle.

    Special tokens in the text are mapped to their IDs, but none are added. Null and empty texts
    produce no tokens. Null document IDs and duplicate rows are preserved, and empty input returns
    an empty result.
    """

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for chunk in rechunk_batches(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": encoder.encode(chunk["text"])}
            )

    text_df = docs.select(docs["doc_id"].cast("long"), sanitized_text())
    return limit_arrow_batch_size(text_df).mapInArrow(
        encode_partition, "doc_id bigint, ids array<int>"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column, replacing any existing one.

    A null array decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    token_bytes = pa.array([*vocabulary.spellings, b""], pa.binary())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(token_bytes) - 1
        tokens = token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        ends = np.cumsum(id_lists.value_lengths().fill_null(0), dtype=np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(np.insert(ends, 0, 0), tokens), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return limit_arrow_batch_size(encoded_df).withColumn(
        "text", F.arrow_udf(decode_batch, "string")("ids")
    )


class Encoder:
    """Per-task BPE encoder that caches word encodings across chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ids = {vocabulary.spellings[token]: token for token in vocabulary.origins}
        self._beginnings = {
            token[:n] for token in self._ids for n in range(1, len(token) + 1)
        }
        self._lengths = [len(token_bytes) for token_bytes in vocabulary.spellings]
        self._known = _build_word_table(
            (word, [id_]) for word, id_ in vocabulary.special.items()
        )
        self._pairs: dict[int, bool] = {}
        self._steps: dict[tuple[bytes, int], tuple[bytes, list[tuple[int, int]]]] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        for cache in (self._pairs, self._steps):
            if len(cache) > MAX_REMEMBERED:
                cache.clear()
        if len(self._known) > MAX_REMEMBERED:
            self._known = self._known[: len(self._vocabulary.special)]

        words, text_offsets = self._vocabulary.pretokenizer.split(texts)
        dict_encoded = words.dictionary_encode()
        data, offsets = get_utf8_buffers(
            self._encodings(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            (offsets[text_offsets] // 4).astype("i4"), data.view("i4")
        )

    def _encodings(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token IDs of each word. Only cache misses are inserted into a trie."""
        cached = self._known.filter(pc.is_in(self._known["word"], distinct_words))
        new_words = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, cached["word"]))
        )
        sorted_words = new_words.sort().to_numpy(zero_copy_only=False)
        new_batches = [
            _build_word_table(
                self._walk(_build_trie(sorted_words[start : start + TRIE_WORDS]))
            )
            for start in range(0, len(sorted_words), TRIE_WORDS)
        ]
        self._known = pa.concat_batches([self._known, *new_batches])
        word_table = pa.concat_batches([cached, *new_batches])
        return word_table["ids"].take(pc.index_in(distinct_words, word_table["word"]))

    def _walk(self, trie: dict) -> Iterator[tuple[bytes, list[int]]]:
        """Traverse the trie depth-first, yielding each word and its token IDs.

        ``last[n]`` is the last token in the encoding of the current path's first n bytes.
        """
        transitions = self._steps
        pair_cache = self._pairs
        vocab_size = len(self._lengths)
        last = [0]
        stack = [(byte, node, 1, b"") for byte, node in trie.items()]
        while stack:
            byte, node, depth, suffix = stack.pop()
            suffix, candidates = transitions.get((suffix, byte)) or self._step(
                suffix, byte
            )
            for token, length in candidates:
                if length == depth:
                    break
                previous = last[depth - length]
                is_valid_pair = pair_cache.get(
                    pair_key := previous * vocab_size + token
                )
                if is_valid_pair is None:
                    is_valid_pair = pair_cache[pair_key] = self._vocabulary.stay_apart(
                        previous, token
                    )
                if is_valid_pair:
                    break
            last[depth:] = (token,)
            for byte, child in node.items():
                if byte == _TERMINAL_KEY:
                    yield child, self._read_back(last)
                else:
                    stack.append((byte, child, depth + 1, suffix))

    def _step(self, suffix: bytes, byte: int) -> tuple[bytes, list[tuple[int, int]]]:
        """Compute and cache the transition for appending ``byte`` to the current path.

        Return the longest path suffix that is a token prefix, and the ID and length of every token
        that is a suffix of the path.
        """
        next_suffix = suffix + bytes([byte])
        while next_suffix not in self._beginnings:
            next_suffix = next_suffix[1:]
        suffixes = (next_suffix[start:] for start in range(len(next_suffix)))
        candidates = [
            (self._ids[token], len(token)) for token in suffixes if token in self._ids
        ]
        self._steps[suffix, byte] = next_suffix, candidates
        return next_suffix, candidates

    def _read_back(self, last: list[int]) -> list[int]:
        ids, depth = [], len(last) - 1
        while depth:
            ids.append(last[depth])
            depth -= self._lengths[last[depth]]
        return ids[::-1]


def _build_word_table(encodings: Iterable[tuple[bytes, list[int]]]) -> pa.RecordBatch:
    """Pack words and their int32 token IDs into a record batch, which is far smaller than a dict."""
    packed = {word: array("i", ids).tobytes() for word, ids in encodings}
    columns = [
        pa.array(list(column), pa.large_binary())
        for column in (packed, packed.values())
    ]
    return pa.record_batch(columns, ["word", "ids"])


def _build_trie(words: Iterable[bytes]) -> dict:
    """Build a byte trie of nested dicts. Terminal nodes store the word under ``_TERMINAL_KEY``."""
    root: dict = {}
    for word in words:
        node = root
        for byte in word:
            child = node.get(byte)
            if child is None:
                child = node[byte] = {}
            node = child
        node[_TERMINAL_KEY] = word
    return root
