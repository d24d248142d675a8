"""An n-gram language model with Katz backoff.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context count.
The leftover probability mass goes to unseen words in proportion to their lower-order probability,
normalized so that every context sums to exactly 1 (Katz, "Estimation of Probabilities
from Sparse Data", 1987). No n-gram is pruned. The model is a set of tables, partitioned by the
64-bit hash of the n-gram, and never has to fit on one machine.

A text is tokenized into words, with ASCII letters lowercased, followed by one end token.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.files import Location
from quayside.llm import blocks
from quayside.llm.arrays import (
    HashedWords,
    rechunk_batches,
    distinct,
    limit_arrow_batch_size,
    mix64,
)
from quayside.llm.blocks import (
    Block,
    ShardedTable,
    pack_columns,
    unpack_columns,
    get_lookup_values,
)
from quayside.llm.expressions import sanitized_text
from quayside.scratch import Scratch

# Counts above this are reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Texts are joined to their counts in this many jobs to limit how much is shuffled at once.
N_WAVES = 3

SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)

_START, _END = mix64(np.array([1, 2], np.uint64))

_CONTEXT_TYPES = ["i8", "f8", "bool"]


@dataclass(frozen=True)
class KatzModel:
    """The location of a model's tables, along with its discounts and corpus statistics.

    ``discounts[n - 1][c]`` is the discount factor for an n-gram seen c times. A model saved
    without ``marks_set_aside`` lacks the last column of its :meth:`contexts` tables.
    """

    path: str
    n_shards: int
    discounts: Sequence[Sequence[float]]
    n_tokens: int
    n_distinct: int
    unigram_total: int
    unknown_probability: float
    marks_set_aside: bool = False

    @property
    def order(self) -> int:
        return len(self.discounts)

    @property
    def orders_to_look_up(self) -> range:
        """Orders of :meth:`counts` needed to score. Unigram counts come from contexts if possible."""
        return range(
            2 if self.order > 1 and self.marks_set_aside else 1, self.order + 1
        )

    def counts(self, spark: SparkSession, n: int) -> ShardedTable:
        """Return the table of n-gram counts."""
        return self._table(spark, f"counts-{n}", ["i8"])

    def contexts(self, spark: SparkSession, n: int) -> ShardedTable:
        """Return the table of denominators and log10 backoff weights for each n-gram context.

        The denominator is the context count, plus one if the last column flags a pseudocount.
        """
        dtypes = _CONTEXT_TYPES if self.marks_set_aside else _CONTEXT_TYPES[:-1]
        return self._table(spark, f"contexts-{n}", dtypes)

    def _table(self, spark: SparkSession, name: str, dtypes: list[str]) -> ShardedTable:
        blocks_df = spark.read.schema(blocks.BLOCK_SCHEMA).parquet(
            f"{self.path}/{name}"
        )
        return ShardedTable(blocks_df, self.n_shards, dtypes)


def good_turing_discounts(count_histogram: Mapping[int, int]) -> list[float]:
    """Return Katz discount factors for counts 0 to ``MAX_DISCOUNTED_COUNT + 1``, or 1 if invalid."""
    n = [count_histogram.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    factors = [1.0] * len(n)
    cutoff_ratio = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1] if n[1] else 1
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if n[count] and cutoff_ratio < 1:
            turing_ratio = (count + 1) * n[count + 1] / (count * n[count])
            factor = (turing_ratio - cutoff_ratio) / (1 - cutoff_ratio)
            factors[count] = factor if 0 < factor < 1 else 1.0
    return factors


def train(docs: DataFrame, order: int = 2, path: str | None = None) -> KatzModel:
    """Count all n-grams in the ``text`` column and write the model to a new directory.

    A null or empty text is one end token, and duplicate rows are all counted. A context with no
    discounted mass gets a pseudocount of one, so no word has zero probability. A model trained
    on no documents treats every token as the unknown word, with probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = limit_arrow_batch_size(docs.select(sanitized_text()))
    path = path or Scratch(spark).new_path()
    n_shards = blocks.estimate_num_shards(texts)
    discounts = []
    with Scratch(spark) as scratch:
        for n in range(1, order + 1):
            ngrams = blocks.store(_count_ngrams(texts, n, n_shards), scratch.new_path())
            count_histogram, n_tokens = _counts_of_counts(ngrams)
            discounts.append(good_turing_discounts(count_histogram))
            level = _NgramLevel(ngrams, n_shards, np.array(discounts[-1]), scratch)
            if n == 1:
                unigram_stats = _compute_unigram_stats(
                    count_histogram, n_tokens, discounts[0]
                )
                lower_order_probs = level.unigram_probabilities(
                    unigram_stats["unigram_total"]
                )
            else:
                contexts = blocks.store(
                    level.contexts(lower_order_probs), f"{path}/contexts-{n}"
                )
                lower_order_probs = level.probabilities(contexts) if n < order else None
            blocks.store(level.counts(), f"{path}/counts-{n}")
    model = KatzModel(path, n_shards, discounts, **unigram_stats, marks_set_aside=True)
    Location(spark, f"{path}/model.json").create_text(json.dumps(asdict(model)))
    return model


def load(spark: SparkSession, path: str) -> KatzModel:
    """Load a model written by :func:`train`."""
    metadata = json.loads(Location(spark, f"{path}/model.json").read_text())
    return KatzModel(**metadata | {"path": path})


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return one row per input row, with the log10 probability of the full text as ``score``.

    ``n_known`` counts the in-vocabulary tokens. ``unigram_score`` is a baseline: the
    log10 probability under add-one smoothed unigrams. A null or empty text is one end token.
    Null ids and duplicate rows are preserved, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    orders = range(1, model.order + 1)
    input_df = docs.select(docs["doc_id"].cast("long"), sanitized_text())
    output_scratch = Scratch(spark)

    def lookup(
        table: ShardedTable, key_fn: Callable[[_NgramHashes, int], np.ndarray], n: int
    ) -> DataFrame:
        def get_chunk_keys(chunk: Block) -> np.ndarray:
            return distinct(
                key_fn(_NgramHashes(blocks.decode_documents(chunk)["text"]), n)
            )

        return blocks.store(
            blocks.lookup_keys(chunks, get_chunk_keys, table), scratch.new_path()
        )

    def score_wave(wave: int) -> DataFrame:
        in_wave = F.pmod(F.xxhash64("origin"), F.lit(N_WAVES)) == wave
        wave_chunks, *replies = (
            df.filter(in_wave) for df in [chunks, *counts, *contexts]
        )
        return output_scratch.store(
            blocks.with_replies(
                wave_chunks, replies, partial(_score_chunk, model), SCORES_SCHEMA
            )
        )

    with Scratch(spark) as scratch, blocks.freeing_shuffles(spark):
        chunks = blocks.store(blocks.chunk_documents(input_df), scratch.new_path())
        descending_orders = reversed(model.orders_to_look_up)
        counts = [
            lookup(model.counts(spark, n), _NgramHashes.ngrams, n)
            for n in descending_orders
        ][::-1]
        contexts = [
            lookup(model.contexts(spark, n), _NgramHashes.contexts, n)
            for n in orders[1:]
        ]
        return reduce(DataFrame.union, map(score_wave, range(N_WAVES)))


class _NgramHashes:
    """Hashes of the n-gram ending at each token in a batch of texts, and of its context.

    An n-gram's hash is the hash of its suffix (all but the first word) plus its mixed context hash.
    """

    def __init__(self, texts: pa.Array):
        words = HashedWords.of(pc.ascii_lower(texts))
        self._hashes = np.insert(words.hashes, words.bounds[1:], _END)
        self.bounds = words.bounds + np.arange(len(words.bounds))

    def ngrams(self, n: int) -> np.ndarray:
        return self._hashes if n == 1 else self.ngrams(n - 1) + mix64(self.contexts(n))

    def contexts(self, n: int) -> np.ndarray:
        if n == 1:
            return np.zeros_like(self._hashes)
        contexts = np.roll(self.ngrams(n - 1), 1)
        contexts[self.bounds[:-1]] = _START
        return contexts


def _count_ngrams(texts: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Return blocks of (context, n-gram, count), sorted by context for better compression."""

    def sort_by_context(
        keys: np.ndarray, contexts: np.ndarray, counts: np.ndarray
    ) -> blocks.Columns:
        order = np.argsort(contexts)
        return contexts[order], keys[order], counts[order]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk in rechunk_batches(batches, blocks.CHUNK_BYTES):
            tokens = _NgramHashes(chunk["text"])
            ones = np.ones(tokens.bounds[-1], np.int64)
            partial_counts = blocks.totals(tokens.ngrams(n), tokens.contexts(n), ones)
            yield from blocks.to_batches(
                blocks.partition_by_key(partition_id, partial_counts, n_shards)
            )

    return blocks.aggregate_by_key(
        texts.mapInArrow(count_partition, blocks.BLOCK_SCHEMA),
        n_shards,
        sort_by_context,
    )


def _counts_of_counts(ngrams: DataFrame) -> tuple[dict[int, int], int]:
    """Return a histogram of n-gram counts, with large counts in one bin, and the token total."""

    def compute_histograms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks.blocks_from_batches(batches):
            counts = unpack_columns(block.data)[-1]
            capped = np.minimum(counts, MAX_DISCOUNTED_COUNT + 2)
            sums = blocks.totals(capped, np.ones_like(counts), counts)
            yield pa.record_batch(sums, ["count", "n_ngrams", "n_tokens"])

    shard_histograms = ngrams.mapInArrow(
        compute_histograms, "count bigint, n_ngrams bigint, n_tokens bigint"
    )
    rows = shard_histograms.groupBy("count").sum("n_ngrams", "n_tokens").collect()
    return {count: n_ngrams for count, n_ngrams, _ in rows}, sum(row[2] for row in rows)


def _compute_unigram_stats(
    count_histogram: dict[int, int], n_tokens: int, discounts: list[float]
) -> dict:
    leftover = sum(
        c * (1 - factor) * count_histogram.get(c, 0)
        for c, factor in enumerate(discounts)
    )
    total = n_tokens if leftover else n_tokens + 1
    return {
        "n_tokens": n_tokens,
        "n_distinct": sum(count_histogram.values()),
        "unigram_total": total,
        "unknown_probability": (leftover or 1) / total,
    }


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts[np.minimum(counts, len(discounts) - 1)]


@dataclass(frozen=True)
class _NgramLevel:
    """The materialized (context, n-gram, count) blocks of one order, and their derived tables."""

    ngrams: DataFrame
    n_shards: int
    discounts: np.ndarray
    scratch: Scratch

    def counts(self) -> DataFrame:
        def drop_contexts(block: Block) -> Iterator[Block]:
            yield _build_table_block(block, *unpack_columns(block.data)[1:])

        return blocks.map_blocks(self.ngrams, drop_contexts)

    def contexts(self, lower_order_probs: ShardedTable) -> DataFrame:
        """Compute each context's backoff weight: leftover mass / lower-order mass of unseen words."""
        discounts = self.discounts
        n_shards = self.n_shards

        def get_suffix_keys(block: Block) -> np.ndarray:
            contexts, keys, _ = unpack_columns(block.data)
            return distinct(keys - mix64(contexts))

        def index_suffixes(block: Block) -> Iterator[Block]:
            """Replace incompressible hashes with each suffix's reply index, all that the sums need."""
            contexts, keys, counts = unpack_columns(block.data)
            suffix_indices = np.unique(keys - mix64(contexts), return_inverse=True)[1]
            yield block._replace(
                data=pack_columns(contexts, suffix_indices.astype(np.int32), counts)
            )

        def sum_by_context(
            block: Block, reply: blocks.Columns
        ) -> Iterator[pa.RecordBatch]:
            contexts, suffix_indices, counts = unpack_columns(block.data)
            suffix_probs = reply[1][suffix_indices]
            partial_sums = blocks.totals(
                contexts,
                counts,
                counts - _apply_discounts(counts, discounts),
                suffix_probs,
            )
            return blocks.to_batches(
                blocks.partition_by_key(block.origin, partial_sums, n_shards)
            )

        def compute_backoff_weights(*columns: np.ndarray) -> blocks.Columns:
            contexts, counts, leftover, seen_mass = columns
            has_pseudocount = leftover == 0
            total = counts + has_pseudocount
            leftover_mass = np.where(has_pseudocount, 1, leftover) / total
            log_weights = np.log10(
                leftover_mass / np.maximum(1 - seen_mass, np.finfo(float).eps)
            )
            return contexts, total, log_weights, has_pseudocount

        replies = blocks.lookup_keys(self.ngrams, get_suffix_keys, lower_order_probs)
        indexed_ngrams = blocks.map_blocks(self.ngrams, index_suffixes)
        shard_sums = blocks.with_replies(
            indexed_ngrams, [replies], sum_by_context, blocks.BLOCK_SCHEMA
        )
        return blocks.aggregate_by_key(shard_sums, n_shards, compute_backoff_weights)

    def unigram_probabilities(self, total: int) -> ShardedTable:
        discounts = self.discounts

        def normalize_counts(block: Block) -> Iterator[Block]:
            _, keys, counts = unpack_columns(block.data)
            yield _build_table_block(
                block, keys, _apply_discounts(counts, discounts) / total
            )

        return ShardedTable(
            blocks.map_blocks(self.ngrams, normalize_counts), self.n_shards, ["f8"]
        )

    def probabilities(self, contexts: DataFrame) -> ShardedTable:
        """Compute each n-gram's probability, needed for the backoff weights of the next order."""
        discounts = self.discounts

        def normalize_counts(
            block: Block, reply: blocks.Columns
        ) -> Iterator[pa.RecordBatch]:
            context_keys, keys, counts = unpack_columns(block.data)
            probabilities = (
                _apply_discounts(counts, discounts)
                / get_lookup_values(context_keys, reply)[0]
            )
            return blocks.to_batches([_build_table_block(block, keys, probabilities)])

        table = ShardedTable(contexts, self.n_shards, _CONTEXT_TYPES)
        replies = blocks.lookup_keys(
            self.ngrams, lambda block: distinct(unpack_columns(block.data)[0]), table
        )
        probs_df = blocks.with_replies(
            self.ngrams, [replies], normalize_counts, blocks.BLOCK_SCHEMA
        )
        return ShardedTable(
            blocks.store(probs_df, self.scratch.new_path()), self.n_shards, ["f8"]
        )


def _build_table_block(block: Block, *columns: np.ndarray) -> Block:
    return block._replace(data=pack_columns(*blocks.totals(*columns)))


def _score_chunk(
    model: KatzModel, chunk: Block, *replies: blocks.Columns
) -> Iterator[pa.RecordBatch]:
    docs = blocks.decode_documents(chunk)
    tokens = _NgramHashes(docs["text"])
    reply_iter = iter(replies)
    counts = {
        n: get_lookup_values(tokens.ngrams(n), next(reply_iter))[0]
        for n in model.orders_to_look_up
    }
    contexts = {
        n: get_lookup_values(tokens.contexts(n), next(reply_iter))
        for n in range(2, model.order + 1)
    }
    if 1 not in counts:
        # Recover unigram counts from the bigram contexts: each word is the context of the next
        # token, and the start and end tokens have the same count.
        denominators, _, has_pseudocount = contexts[2]
        counts[1] = np.roll(denominators - has_pseudocount, -1)

    def compute_log_probs(n: int) -> np.ndarray:
        seen = np.flatnonzero(counts[n])
        if n == 1:
            total = model.unigram_total
            log_probs = np.full(len(counts[n]), np.log10(model.unknown_probability))
        else:
            denominators, log_weights, *_ = contexts[n]
            total = denominators[seen]
            log_probs = log_weights + compute_log_probs(n - 1)
        discounts = np.array(model.discounts[n - 1])
        log_probs[seen] = np.log10(_apply_discounts(counts[n][seen], discounts) / total)
        return log_probs

    add_one_log_probs = np.log10(
        (counts[1] + 1) / (model.n_tokens + model.n_distinct + 1)
    )
    doc_starts = tokens.bounds[:-1]
    yield pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": np.diff(tokens.bounds),
            "n_known": np.add.reduceat(counts[1] > 0, doc_starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(add_one_log_probs, doc_starts),
            "score": np.add.reduceat(compute_log_probs(model.order), doc_starts),
        }
    )
