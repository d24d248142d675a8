"""Detect training documents that contain benchmark passages, allowing for word substitutions.

A spaced seed hashes only some of the words in a window, so it tolerates substitutions at the other
positions (Ma, Tromp and Li, "PatternHunter", 2002). Documents are joined to benchmark items on
their seeds. Each hit gives a candidate alignment, which is then verified word by word.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.expressions import (
    digest,
    find_all,
    indices,
    sanitized_text,
    with_columns_no_inline,
)
from quayside.llm.joins import (
    SizedDataFrame,
    measured,
    salted_join,
    bloom_prefilter,
    anti_join,
)
from quayside.scratch import Scratch

# Matching ignores case and punctuation.
WORD = r"[\p{L}\p{M}\p{N}]+"


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapThreshold:
    """Defines an overlap as at least ``min_equal`` matches within ``window`` aligned words.

    In a mask, 1 marks a hashed word and 0 an ignored one. The masks must be lossless: for every
    allowed combination of mismatch positions, some mask placement must hash only matching words.
    """

    window: int = 16
    min_equal: int = 13
    masks: tuple[str, ...] = ("1111111", "111010111", "110010010111", "11000100011011")

    def __post_init__(self) -> None:
        if not all(mask.startswith("1") and mask.endswith("1") for mask in self.masks):
            raise ValueError("a mask must start and end with 1")
        placements = [
            {start + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(
            range(self.window), self.window - self.min_equal
        ):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask survives replacements at {mismatches}")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: OverlapThreshold = OverlapThreshold(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the ``overlaps`` for each row of ``docs``.

    ``benchmark`` must have item_id and text columns. Each overlap is (start, end, item_id,
    n_equal), where start and end are zero-based word offsets in the document and end is exclusive.
    Every overlapping item is listed once per alignment. Items shorter than ``min_equal`` must
    match in full. Items shorter than every mask never match, since they could occur by chance.
    Null and empty texts never match either.

    Null IDs are preserved. Duplicate documents get the same result, and benchmark items are
    deduplicated. An empty benchmark flags no documents.
    """
    scratch = Scratch(docs.sparkSession)
    overlap = F.struct("start", "end", "item_id", "n_equal")
    overlaps_df = (
        _find_overlaps(docs, benchmark, threshold, scratch)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(overlap)).alias("overlaps"))
    )
    joined_df = docs.select("doc_id", _document_key()).join(
        measured(overlaps_df, scratch).side, "key", "left"
    )
    return joined_df.select(
        "doc_id",
        F.col("overlaps").isNotNull().alias("contaminated"),
        F.coalesce("overlaps", F.array()).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: OverlapThreshold = OverlapThreshold(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    scratch = Scratch(docs.sparkSession)
    return anti_join(
        docs,
        _document_key(),
        _find_overlaps(docs, benchmark, threshold, scratch),
        scratch,
    )


def _document_key() -> Column:
    return digest("doc_id", "text").alias("key")


def _word_hashes() -> Column:
    return F.transform(find_all(F.lower("text"), WORD), lambda word: F.xxhash64(word))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, threshold: OverlapThreshold, scratch: Scratch
) -> DataFrame:
    distinct_items = benchmark.select("item_id", sanitized_text()).distinct()
    item_key = F.monotonically_increasing_id().alias("item")
    items = measured(
        distinct_items.select(item_key, "item_id", _word_hashes().alias("words")),
        scratch,
    )
    texts = docs.select(_document_key(), sanitized_text())
    hits = measured(
        _find_candidate_alignments(texts, items, threshold, scratch), scratch
    )

    # Re-tokenize only the documents with a seed hit, and pass only their aligned words downstream.
    docs_with_hits = bloom_prefilter(texts, hits, "key").join(hits.side, "key")
    candidates = with_columns_no_inline(
        docs_with_hits.dropDuplicates(["key"]), words=_word_hashes()
    )
    passage_start = F.greatest("shift", F.lit(0))
    passage = F.slice(
        "words", passage_start + 1, F.col("shift") + F.col("item_size") - passage_start
    )
    passages = candidates.select("key", "words", F.inline("alignments")).select(
        "key", "item", "shift", passage_start.alias("first"), passage.alias("passage")
    )
    return _verify_alignments(salted_join(passages, items, "item", scratch), threshold)


def _find_candidate_alignments(
    texts: DataFrame,
    items: SizedDataFrame,
    threshold: OverlapThreshold,
    scratch: Scratch,
) -> DataFrame:
    """Collect the candidate alignments for each document with a seed hit.

    An alignment's ``shift`` is the word offset in the document at which the item would start.
    """
    item_seeds = _generate_seeds(items.rows, threshold).select(
        "seed",
        "item",
        F.col("start").alias("item_start"),
        F.size("words").alias("item_size"),
    )
    doc_seeds = _generate_seeds(
        with_columns_no_inline(texts, words=_word_hashes()), threshold
    ).select("key", "start", "seed")
    shift = (F.col("start") - F.col("item_start")).alias("shift")
    seed_index = measured(item_seeds, scratch)
    hits = salted_join(
        bloom_prefilter(doc_seeds, seed_index, "seed"), seed_index, "seed", scratch
    )
    return (
        hits.select("key", "item", "item_size", shift)
        .distinct()
        .groupBy("key")
        .agg(F.collect_list(F.struct("item", "item_size", "shift")).alias("alignments"))
    )


def _generate_seeds(df: DataFrame, threshold: OverlapThreshold) -> DataFrame:
    """Explode ``words`` into one ``seed`` row per ``start`` offset and mask that fits there."""
    words, start = F.col("words"), F.col("start")
    seeds = [
        F.when(
            start + len(mask) <= F.size(words),
            F.xxhash64(
                F.lit(mask_id),
                *(F.get(words, start + i) for i in _hashed_offsets(mask)),
            ),
        )
        for mask_id, mask in enumerate(threshold.masks)
    ]
    exploded_df = df.select("*", F.posexplode(words).alias("start", "word"))
    return exploded_df.select("*", F.explode(F.array(*seeds)).alias("seed")).filter(
        "seed IS NOT NULL"
    )


def _verify_alignments(aligned_df: DataFrame, threshold: OverlapThreshold) -> DataFrame:
    """Keep the alignments in which at least one window meets the threshold.

    The reported overlap spans from the first qualifying window to the last.
    """
    passage = F.col("passage")
    match_positions = F.col("equal")
    window_starts = F.col("dense")
    item_offset = F.col("first") - F.col("shift")
    lookahead = F.least(F.lit(threshold.min_equal), F.size("words")) - 1
    compared_df = with_columns_no_inline(
        aligned_df,
        equal=F.filter(
            indices(F.size(passage)),
            lambda i: passage[i] == F.col("words")[i + item_offset],
        ),
        dense=F.filter(
            indices(F.size(match_positions) - lookahead),
            lambda i: match_positions[i + lookahead] - match_positions[i]
            < threshold.window,
        ),
    )
    first_match = F.array_min(window_starts)
    last_match = F.array_max(window_starts) + lookahead
    return compared_df.filter(F.size(window_starts) > 0).select(
        "key",
        "item_id",
        (F.col("first") + match_positions[first_match]).alias("start"),
        (F.col("first") + match_positions[last_match] + 1).alias("end"),
        (last_match - first_match + 1).alias("n_equal"),
    )
