"""Vectorized NumPy and Arrow helpers for processing text inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

CHUNK_BYTES = 2 << 20

# Added to each row's text size so that a chunk of empty texts is still bounded.
ROW_OVERHEAD_BYTES = 128

# Words up to this size use a vectorized hash, 8 bytes at a time. Longer ones are hashed in a loop.
SHORT_WORD_BYTES = 32

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at ``CHUNK_BYTES`` instead of 64 MB, unless the session sets a limit."""
    conf = df.sparkSession.conf
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(conf_key, None) is None:
        conf.set(conf_key, CHUNK_BYTES)
    return df


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into chunks whose ``text`` exceeds ``max_bytes`` by at most one document."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the n + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_point_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 code point, followed by the total byte length."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n contiguous segments to n + 1 offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[is_run_start(values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + np.uint64(_HASH_MULTIPLIER)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class HashedWords:
    """Byte spans and 64-bit hashes of the words in a batch of texts, split on ASCII whitespace.

    The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        data, offsets = get_utf8_buffers(texts)
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            starts,
            ends,
            _hash_spans(data, starts, ends),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


class RollingHash:
    """Computes the polynomial hash of any slice of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_HASH_MULTIPLIER, len(hashes)), out=self._sums[1:])
        self._inverses = _powers(pow(_HASH_MULTIPLIER, -1, 1 << 64), len(hashes) + 1)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(mix64(prefixes) + lengths.view(np.uint64))
    for offset in range(8, SHORT_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset)
        byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        hashes[active] = mix64(
            hashes[active] ^ (uint64_view[starts[active] + offset] & byte_masks)
        )
    for i in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes
