"""Count tokens per section or field, based on the tokenization of the whole document.

Encoding sections separately produces different tokens from those a model will see. Instead, each
document is encoded once and token character spans are interval-joined with section spans. Tokens
that overlap several sections are allocated by a rule, so section counts sum to the document total.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    lengths_to_offsets,
    code_point_offsets,
    rechunk_batches,
    limit_arrow_batch_size,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    get_utf8_buffers,
)
from quayside.llm.bpe import Encoder
from quayside.llm.expressions import find_all, sanitized_text
from quayside.llm.vocabulary import Vocabulary

# How to allocate a token that spans several sections: to the first, to the last, to the one with
# the largest character overlap (ties go to the earliest), or in proportion to each overlap.
AllocationRule = Literal["first", "last", "majority", "proportional"]

# Section patterns whose consecutive matches cover any text without gaps.
SENTENCE = r"(?s)(?=.)[^.!?\n]*+[.!?]*+\s*+"
LINE = r"(?s)(?=.)[^\n]*+\n*+"

COUNTS_SCHEMA = (
    "doc_id bigint, section int, start bigint, end bigint, n_tokens double, n_crossing bigint, "
    "doc_tokens bigint"
)


def count_by_section(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SENTENCE,
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Return token counts with one row per ``pattern`` match, indexed from 0 by ``section``.

    ``start`` and ``end`` are code point offsets. ``n_tokens`` is an integer unless the rule is
    "proportional". ``n_crossing`` is the number of tokens shared with another section, and
    ``doc_tokens`` is the document's total token count.

    A null or empty text yields one empty section. Null ids and duplicate rows are preserved.
    Empty input produces an empty result.
    """
    sections = find_all(sanitized_text(), pattern)
    return _count_section_tokens(docs, sanitized_text(), sections, vocabulary, rule)


def count_by_field(
    docs: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Like :func:`count_by_section`, for documents formed by concatenating several columns.

    Each separator counts toward the preceding ``field``. Null fields are treated as empty.
    """
    values = [F.coalesce(docs[name].cast("string"), F.lit("")) for name in fields]
    parts = [F.concat(value, F.lit(separator)) for value in values[:-1]] + values[-1:]
    parts = [F.make_valid_utf8(part) for part in parts]
    counts_df = _count_section_tokens(
        docs, F.concat(*parts), F.array(*parts), vocabulary, rule
    )
    return counts_df.withColumn("field", F.lit(list(fields))[F.col("section")])


def _count_section_tokens(
    docs: DataFrame,
    text: Column,
    sections: Column,
    vocabulary: Vocabulary,
    rule: AllocationRule,
) -> DataFrame:
    if rule not in get_args(AllocationRule):
        raise ValueError(f"the rule must be one of {get_args(AllocationRule)}")

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        token_byte_lengths = np.array(
            [len(token) for token in vocabulary.spellings], np.int32
        )
        for chunk in rechunk_batches(batches):
            yield _count_chunk(
                chunk, encoder.encode(chunk["text"]), token_byte_lengths, rule
            )

    lengths = F.transform(sections, lambda section: F.length(section)).alias("lengths")
    input_df = docs.select(docs["doc_id"].cast("long"), text.alias("text"), lengths)
    count_type = "double" if rule == "proportional" else "long"
    counts_df = limit_arrow_batch_size(input_df).mapInArrow(
        count_partition, COUNTS_SCHEMA
    )
    return counts_df.withColumn("n_tokens", F.col("n_tokens").cast(count_type))


def _count_chunk(
    chunk: pa.RecordBatch,
    token_ids: pa.ListArray,
    token_byte_lengths: np.ndarray,
    rule: AllocationRule,
) -> pa.RecordBatch:
    """Count tokens per section. Character offsets are chunk-relative until the output is built."""
    data, offsets = get_utf8_buffers(chunk["text"])
    char_byte_offsets = code_point_offsets(data)
    doc_offsets = np.searchsorted(char_byte_offsets, offsets)
    row_indices, section_numbers, starts, ends = _section_spans(
        chunk["lengths"], doc_offsets
    )

    # A token that contains only part of a multi-byte character spans that whole character.
    token_byte_offsets = lengths_to_offsets(
        token_byte_lengths[token_ids.flatten().to_numpy()]
    )
    token_ends = np.searchsorted(char_byte_offsets, token_byte_offsets)
    token_starts = token_ends[:-1] - (
        char_byte_offsets[token_ends[:-1]] != token_byte_offsets[:-1]
    )
    n_tokens, n_crossing = _allocate_tokens(
        token_starts, token_ends[1:], starts, ends, rule
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(row_indices),
            "section": section_numbers.astype(np.int32),
            "start": starts - doc_offsets[row_indices],
            "end": ends - doc_offsets[row_indices],
            "n_tokens": n_tokens,
            "n_crossing": n_crossing,
            "doc_tokens": token_ids.value_lengths().take(row_indices).cast(pa.int64()),
        }
    )


def _section_spans(
    lengths: pa.ListArray, doc_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each section's row index, number within its document, start and end."""
    n_sections = lengths.value_lengths().to_numpy()
    section_lengths = np.insert(
        lengths.flatten().to_numpy(),
        lengths_to_offsets(n_sections)[:-1][n_sections == 0],
        0,
    )
    row_offsets = lengths_to_offsets(np.maximum(n_sections, 1))
    char_offsets = lengths_to_offsets(section_lengths)
    if (char_offsets[row_offsets] != doc_offsets).any():
        raise ValueError("the matches of the pattern must make up the whole text")
    row_indices = offsets_to_segment_ids(row_offsets)
    return (
        row_indices,
        np.arange(len(row_indices)) - row_offsets[row_indices],
        char_offsets[:-1],
        char_offsets[1:],
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: AllocationRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's allocated token count and number of boundary-crossing tokens.

    Tokens and sections are both sorted, so the interval join uses binary search.
    """
    first_section = np.searchsorted(ends, token_starts, side="right")
    is_crossing = token_ends > ends[first_section]
    n_contained = np.bincount(first_section[~is_crossing], minlength=len(starts))

    first_section = first_section[is_crossing]
    token_starts = token_starts[is_crossing]
    token_ends = token_ends[is_crossing]
    n_sections = np.searchsorted(starts, token_ends) - first_section
    tokens, sections = offsets_to_segment_ids(
        lengths_to_offsets(n_sections)
    ), concat_ranges(first_section, n_sections)
    overlaps = np.minimum(token_ends[tokens], ends[sections])
    overlaps -= np.maximum(token_starts[tokens], starts[sections])
    tokens, sections, overlaps = (
        column[overlaps > 0] for column in (tokens, sections, overlaps)
    )

    if rule == "proportional":
        weights = overlaps / (token_ends - token_starts)[tokens]
    else:
        sort_key = {"first": sections, "last": -sections, "majority": -overlaps}[rule]
        weights = np.zeros(len(tokens))
        weights[np.lexsort((sections, sort_key, tokens))] = is_run_start(tokens)
    n_allocated = np.bincount(sections, weights, len(starts)).astype(np.float64)
    return n_contained + n_allocated, np.bincount(sections, minlength=len(starts))
