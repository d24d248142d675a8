"""Deduplicate long substrings across documents, keeping them only in the earliest document.

1. Prefilter windows by *minimizer*: the smallest hash among a window's half-length n-grams. A
   window can only be duplicated if its minimizer is. Adjacent windows share minimizers, so they
   are cheap to count, and suffixes with a unique minimizer (leaves of the suffix tree) are never
   shuffled. The filter has no false negatives.
2. Partition the remaining suffixes by variable-length prefix into groups that fit in memory.
3. Build each group's subtrees. Their full-depth nodes give the earliest document for each suffix.
4. Merge overlapping windows found in an earlier document into maximal repeats and remove them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import blocks, suffix_tree
from quayside.llm.arrays import (
    RollingHash,
    HashedWords,
    is_run_start,
    mix64,
    offsets_to_segment_ids,
    slice_bytes,
    concat_ranges,
    get_utf8_buffers,
)
from quayside.llm.blocks import (
    Block,
    Columns,
    ShardedTable,
    pack_columns,
    unpack_columns,
)
from quayside.llm.expressions import sanitized_text
from quayside.llm.suffix_tree import SubtreePartitioner
from quayside.scratch import Scratch

RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "repeats array<struct<start: bigint, end: bigint, first_doc_id: bigint>>"
)

# Limit each subtree to 1/N of a group so that hash partitioning yields balanced groups.
SUBTREES_PER_GROUP = 8

# Shard ids of a chunk's two blocks: its distinct suffixes and their start positions in words.
_SUFFIXES, _PLACES = 0, 1


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    suffixes_per_group: int = 1_000_000,
    chunk_bytes: int = blocks.CHUNK_BYTES,
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: doc_id, the remaining ``text`` with its original whitespace,
    n_words, n_removed and ``repeats`` (zero-based, end-exclusive word offsets). Windows are
    matched against the original input, and words are compared without normalization.

    Null and empty texts are returned as empty strings. Repeats within a document, or across rows
    with the same id, are kept. Null ids sort last. Empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    scratch = Scratch(docs.sparkSession)
    input_df = docs.select(docs["doc_id"].cast("long"), sanitized_text())
    chunks = blocks.store(
        blocks.chunk_documents(input_df, chunk_bytes), scratch.new_path()
    )
    candidates = _find_candidate_suffixes(
        chunks, window, blocks.estimate_num_shards(input_df), scratch
    )
    suffixes = candidates.filter(F.col("shard") == _SUFFIXES)
    matches = _search_subtrees(
        suffixes, partition_suffixes(suffixes, suffixes_per_group)
    )
    replies = [
        candidates.filter(F.col("shard") == _PLACES),
        blocks.store(matches, scratch.new_path()),
    ]
    return blocks.with_replies(
        chunks,
        replies,
        lambda *args: [_remove_chunk_repeats(window, *args)],
        RESULT_SCHEMA,
    )


def partition_suffixes(
    suffixes: DataFrame, suffixes_per_group: int
) -> SubtreePartitioner:
    """Build a partitioner by repeatedly extending prefixes that have too many suffixes.

    Only these oversized prefixes, a few per group, are collected to the driver. A single suffix
    that exceeds the limit because it occurs in many chunks is not split across groups.
    """
    max_subtree_size = max(1, suffixes_per_group // SUBTREES_PER_GROUP)
    partitioner = SubtreePartitioner(
        suffixes.sparkSession.sparkContext.defaultParallelism
    )
    for _ in range(suffix_tree.N_SYMBOLS):
        n_suffixes, oversized_prefixes = (
            _count_prefixes(suffixes, partitioner)
            .agg(
                F.sum("n"),
                F.collect_list(F.when(F.col("n") > max_subtree_size, F.col("prefix"))),
            )
            .first()
        )
        n_groups = max(
            partitioner.n_groups, (n_suffixes or 0) // suffixes_per_group + 1
        )
        partitioner = SubtreePartitioner(
            n_groups,
            [*partitioner.crowded, np.int64(oversized_prefixes).view(np.uint64)],
        )
        if not oversized_prefixes:
            break
    return partitioner


class _DocumentChunk:
    """A chunk's decoded documents and the start position of every full window."""

    def __init__(self, block: Block, window: int):
        self.docs = blocks.decode_documents(block)
        self.ids = self.docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.words = HashedWords.of(self.docs["text"])
        self.rows = offsets_to_segment_ids(self.words.bounds)
        self.starts = concat_ranges(
            self.words.bounds[:-1], np.maximum(self.words.counts - window + 1, 0)
        )


def _find_candidate_suffixes(
    chunks: DataFrame, window: int, n_shards: int, scratch: Scratch
) -> DataFrame:
    """Return each chunk's suffixes whose minimizer occurs more than once in the corpus."""

    def compute_minimizer_runs(block: Block) -> Iterator[Block]:
        chunk = _DocumentChunk(block, window)
        minimizers = _compute_minimizers(chunk.words.hashes, window)[chunk.starts]
        run_starts = np.flatnonzero(is_run_start(minimizers, chunk.rows[chunk.starts]))
        yield block._replace(
            data=pack_columns(run_starts, mix64(minimizers[run_starts]))
        )

    def count_minimizers(runs: Block) -> Columns:
        _, minimizers = unpack_columns(runs.data)
        return blocks.totals(minimizers, np.ones(len(minimizers), np.int64))

    def select_candidates(
        block: Block, runs: Columns, counts: Columns
    ) -> Iterator[pa.RecordBatch]:
        if counts:
            chunk, (run_starts, minimizers) = _DocumentChunk(block, window), runs
            is_shared = blocks.get_lookup_values(minimizers, counts)[0] > 1
            starts = chunk.starts[
                np.repeat(is_shared, np.diff(run_starts, append=len(chunk.starts)))
            ]
            yield from blocks.to_batches(
                _deduplicate_suffixes(block.origin, chunk, starts, window)
            )

    with Scratch(chunks.sparkSession) as local_scratch:
        runs = blocks.store(
            blocks.map_blocks(chunks, compute_minimizer_runs), local_scratch.new_path()
        )
        shared_minimizers = blocks.aggregate_by_key(
            blocks.map_blocks(
                runs,
                lambda block: blocks.partition_by_key(
                    block.origin, count_minimizers(block), n_shards
                ),
            ),
            n_shards,
            lambda minimizers, counts: (minimizers[counts > 1], counts[counts > 1]),
        )
        counts = blocks.lookup_keys(
            runs,
            lambda block: count_minimizers(block)[0],
            ShardedTable(shared_minimizers, n_shards, ["i8"]),
        )
        candidates = blocks.with_replies(
            chunks, [runs, counts], select_candidates, blocks.BLOCK_SCHEMA
        )
        return blocks.store(candidates, scratch.new_path())


def _compute_minimizers(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Compute each window's minimizer with a sliding minimum whose span doubles on each pass."""
    ngram_length = (window + 1) // 2
    min_hashes = RollingHash(word_hashes).of(
        np.arange(max(len(word_hashes) - ngram_length + 1, 0)), ngram_length
    )
    span, n_ngrams = 1, window - ngram_length + 1
    while span < n_ngrams:
        step = min(span, n_ngrams - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    return min_hashes


def _deduplicate_suffixes(
    origin: int, chunk: _DocumentChunk, starts: np.ndarray, window: int
) -> Iterator[Block]:
    """Collapse a chunk's identical suffixes into one slot so common passages are not hot keys."""
    paths, labels = suffix_tree.encode_suffixes(
        RollingHash(chunk.words.hashes), starts, window
    )
    order = np.lexsort((labels, paths))
    is_new_slot = is_run_start(paths[order], labels[order])
    slots = np.empty(len(starts), np.int32)
    slots[order] = np.cumsum(is_new_slot) - 1
    run_starts = np.flatnonzero(is_new_slot)
    doc_ids = chunk.ids[chunk.rows[starts[order]]]
    first_doc_ids = np.minimum.reduceat(doc_ids, run_starts)
    has_later_doc = np.maximum.reduceat(doc_ids, run_starts) > first_doc_ids
    suffixes = (
        paths[order[run_starts]],
        labels[order[run_starts]],
        first_doc_ids,
        has_later_doc,
    )
    yield Block(origin, _SUFFIXES, pack_columns(*suffixes))
    yield Block(origin, _PLACES, pack_columns(starts, slots))


def _count_prefixes(suffixes: DataFrame, partitioner: SubtreePartitioner) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.blocks_from_batches(batches):
            paths = partitioner.unsettled(unpack_columns(block.data)[0])
            prefixes = suffix_tree.get_prefixes(
                paths, len(partitioner.crowded) + 1
            ).view(np.int64)
            yield pa.record_batch(
                blocks.totals(prefixes, np.ones_like(prefixes)), ["prefix", "n"]
            )

    partial_counts = suffixes.mapInArrow(count_partition, "prefix bigint, n bigint")
    return partial_counts.groupBy("prefix").agg(F.sum("n").alias("n"))


def _search_subtrees(suffixes: DataFrame, partitioner: SubtreePartitioner) -> DataFrame:
    """Return (slot, earliest doc id) replies for suffixes that occur in multiple documents."""

    def build_request(block: Block) -> Columns:
        columns = unpack_columns(block.data)
        groups = partitioner.groups(*columns[:2])
        slots = np.argsort(groups, kind="stable")
        shard_keys = blocks.get_shard_start_keys(groups[slots], partitioner.n_groups)
        return (
            shard_keys,
            slots.astype(np.int32),
            *(column[slots] for column in columns),
        )

    def search_shard(table: Columns, *columns: np.ndarray) -> Columns:
        _, paths, labels, first_doc_ids, has_later_doc = columns
        shared_indices, earliest_doc_ids = suffix_tree.find_shared_suffixes(
            paths, labels, first_doc_ids, first_doc_ids + has_later_doc
        )
        input_order = np.argsort(shared_indices)
        return shared_indices[input_order], earliest_doc_ids[input_order]

    return blocks.query_shards(
        suffixes, build_request, search_shard, partitioner.n_groups
    )


def _remove_chunk_repeats(
    window: int, block: Block, positions: Columns, matches: Columns
) -> pa.RecordBatch:
    chunk = _DocumentChunk(block, window)
    starts, ends, source_doc_ids = _find_maximal_repeats(
        chunk, window, positions, matches
    )
    row_indices = chunk.rows[starts]
    n_docs = len(chunk.ids)
    doc_starts = chunk.words.bounds[row_indices]
    repeats = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts, source_doc_ids],
        ["start", "end", "first_doc_id"],
    )
    repeat_offsets = np.searchsorted(row_indices, np.arange(n_docs + 1)).astype(
        np.int32
    )
    text = _remove_spans(
        chunk.docs["text"], chunk.words.starts[starts], chunk.words.ends[ends - 1]
    )
    return pa.record_batch(
        {
            "doc_id": chunk.docs["doc_id"],
            "text": text,
            "n_words": chunk.words.counts,
            "n_removed": np.bincount(row_indices, ends - starts, n_docs).astype(
                np.int64
            ),
            "repeats": pa.ListArray.from_arrays(repeat_offsets, repeats),
        }
    )


def _find_maximal_repeats(
    chunk: _DocumentChunk, window: int, positions: Columns, matches: Columns
) -> Columns:
    """Merge overlapping windows seen in earlier documents into (start, end, earliest doc id)."""
    if not matches:
        return [np.zeros(0, np.int64)] * 3
    (starts, slots), (shared_slots, first_doc_ids) = positions, matches
    first_doc_by_slot = np.full(slots.max() + 1, np.iinfo(np.int64).max)
    first_doc_by_slot[shared_slots] = first_doc_ids
    is_repeat = first_doc_by_slot[slots] < chunk.ids[chunk.rows[starts]]
    starts = starts[is_repeat]
    source_doc_ids = first_doc_by_slot[slots[is_repeat]]
    is_span_start = np.diff(starts, prepend=-window) >= window
    ends = starts[np.roll(is_span_start, -1)] + window
    return (
        starts[is_span_start],
        ends,
        np.minimum.reduceat(source_doc_ids, np.flatnonzero(is_span_start)),
    )


def _remove_spans(texts: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove the given byte spans from the texts. Spans must be sorted and non-overlapping."""
    data, offsets = get_utf8_buffers(texts)
    retained_bytes = np.concatenate(
        [data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])]
    )
    cumulative_removed = np.concatenate(([0], np.cumsum(ends - starts)))
    return slice_bytes(
        retained_bytes, offsets - cumulative_removed[np.searchsorted(starts, offsets)]
    ).cast(pa.string())
