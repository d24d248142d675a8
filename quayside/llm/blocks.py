"""Aggregations and joins over one key per corpus word, using only a few bytes per key.

A shuffled Spark row takes about 30 bytes, five times the size of the word it represents. To avoid
that overhead, each row here is a *block*: compressed columns holding all keys from one document
chunk (``origin``) that fall in one hash range (``shard``). Spark shuffles and groups the blocks,
and NumPy merges them. Keys are deduplicated per chunk, so even hot keys do not cause shard skew.

With a very large number of shards, a single shuffle would produce tiny blocks. In that case,
blocks are shuffled in several stages into progressively finer ranges and merged between stages,
so block size does not shrink as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise, takewhile
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    rechunk_batches,
    limit_arrow_batch_size,
    is_run_start,
    mix64,
)

BLOCK_SCHEMA = "origin bigint, shard int, data binary"

# Target bytes of text per chunk and per shard. A shard holds the keys for that much text.
CHUNK_BYTES = 8 << 20
SHARD_BYTES = 16 << 20

# Maximum number of ranges that data is split into in one shuffle stage.
MAX_FAN_OUT = 256

# With more shards than this, each task processes several shards sequentially.
MAX_TASKS = 200_000

# Buffered blocks are partially aggregated once they hold more than this many keys.
MAX_PENDING_KEYS = 2_000_000

# Blocks are large and already compressed, and readers load a whole row group into memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}

Columns = Sequence[np.ndarray]


class Block(NamedTuple):
    origin: int
    shard: int
    data: bytes
    part: int = 0


@dataclass(frozen=True)
class ShardedTable:
    """A table with one block per shard: sorted distinct keys and values with dtypes ``types``."""

    blocks: DataFrame
    n_shards: int
    types: Sequence[str]


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress numeric columns. The first is delta-encoded and should hold sorted integers.

    Each column is split into byte planes (all first bytes, then all second bytes, and so on), so
    low-entropy bytes compress to almost nothing.
    """
    columns = (np.diff(columns[0], prepend=columns[0].dtype.type(0)), *columns[1:])
    planes = [
        np.ascontiguousarray(column)
        .view(np.uint8)
        .reshape(-1, column.itemsize)
        .T.tobytes()
        for column in columns
    ]
    compressor = zstandard.ZstdCompressor(1).compressobj(size=sum(map(len, planes)))
    parts = [" ".join(column.dtype.str for column in columns).encode(), b"\n"]
    flush_bytes = max(len(columns[0]), 1024)
    for plane in map(memoryview, planes):
        for start in range(0, len(plane), flush_bytes):
            parts.append(compressor.compress(plane[start : start + flush_bytes]))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack_columns(data: bytes) -> list[np.ndarray]:
    header, body = data.split(b"\n", 1)
    dtypes = [np.dtype(name) for name in header.decode().split()]
    plane_ends = np.cumsum([dtype.itemsize for dtype in dtypes])
    planes = np.frombuffer(zstandard.decompress(body), np.uint8).reshape(
        plane_ends[-1], -1
    )
    deltas, *other_columns = (
        np.ascontiguousarray(column_planes.T).reshape(-1).view(dtype)
        for column_planes, dtype in zip(
            np.split(planes, plane_ends[:-1]), dtypes, strict=True
        )
    )
    return [np.cumsum(deltas, dtype=deltas.dtype), *other_columns]


def concat_columns(parts: Iterable[Columns]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def totals(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys and the per-key sum of each value column.

    Hash (``uint64``) columns keep one value per key instead of being summed.
    """
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = np.flatnonzero(is_run_start(keys))
    return [keys[run_starts]] + [
        (
            col[order[run_starts]]
            if col.dtype == np.uint64
            else np.add.reduceat(col[order], run_starts)
        )
        for col in values
    ]


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition keys into shards, so concatenating the shards preserves sort order."""
    return ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int32
    )


def get_shard_start_keys(shards: np.ndarray, n_shards: int) -> np.ndarray:
    return ((shards.astype(np.uint64) << 32) + (n_shards - 1)) // n_shards << 32


def partition_by_key(origin: int, columns: Columns, n_shards: int) -> Iterator[Block]:
    """Partition rows for the first shuffle stage. The first column must hold sorted hash keys."""
    return _partition_by_range(_plan_shuffle_stages(n_shards)[0], origin, columns)


def to_batches(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    for origin, shard, data, _ in blocks:
        yield pa.record_batch(
            {"origin": [origin], "shard": pa.array([shard], pa.int32()), "data": [data]}
        )


def blocks_from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield Block(*(value.as_py() for value in row))


def map_blocks(
    blocks: DataFrame, map_fn: Callable[[Block], Iterable[Block]]
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks_from_batches(batches):
            yield from to_batches(map_fn(block))

    return blocks.mapInArrow(process_partition, BLOCK_SCHEMA)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each job's shuffle files as soon as it finishes."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def store(blocks: DataFrame, path: str) -> DataFrame:
    """Materialize the blocks as Parquet at ``path`` and read them back."""
    with freeing_shuffles(blocks.sparkSession):
        blocks.write.options(**_PARQUET_OPTIONS).parquet(path)
    return blocks.sparkSession.read.schema(BLOCK_SCHEMA).parquet(path)


def estimate_num_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> int:
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        n_bytes // shard_bytes + 1, docs.sparkSession.sparkContext.defaultParallelism
    )


def chunk_documents(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Serialize ``docs`` into blocks with unique origin IDs, which are stable only once stored."""

    def serialize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for chunk in rechunk_batches(batches, chunk_bytes):
            rows = chunk.drop_columns("origin")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                stream.write(rows)
            yield Block(chunk["origin"][0].as_py(), 0, sink.getvalue().to_pybytes())

    indexed_df = limit_arrow_batch_size(docs).withColumn(
        "origin", F.monotonically_increasing_id()
    )
    return indexed_df.mapInArrow(
        lambda batches: to_batches(serialize_chunks(batches)), BLOCK_SCHEMA
    )


def decode_documents(chunk: Block) -> pa.RecordBatch:
    return pa.ipc.open_stream(chunk.data).read_next_batch()


def aggregate_by_key(
    blocks: DataFrame,
    n_shards: int,
    finalize_fn: Callable[..., Columns] = lambda *columns: columns,
) -> DataFrame:
    """Sum :func:`partition_by_key` output by key and apply ``finalize_fn``, one block per shard."""

    def aggregate_shard(shard: int, shard_blocks: Iterator[Block]) -> Iterator[Block]:
        pending, n_pending = [], 0
        for block in shard_blocks:
            if n_pending > MAX_PENDING_KEYS:
                pending = [totals(*concat_columns(pending))]
                n_pending = 0
            pending.append(unpack_columns(block.data))
            n_pending += len(pending[-1][0])
        pending = concat_columns(pending)
        yield Block(shard, shard, pack_columns(*finalize_fn(*totals(*pending))))

    return _map_shards(
        _run_relay_stages(blocks, n_shards, partial(_partition_by_range, n_shards)),
        n_shards,
        aggregate_shard,
    )


def query_shards(
    askers: DataFrame,
    request_fn: Callable[[Block], Columns],
    reply_fn: Callable[..., Columns],
    n_shards: int,
    table: DataFrame | None = None,
) -> DataFrame:
    """Shuffle requests to their shards and route the replies back, for :func:`with_replies`.

    ``request_fn`` maps each block in ``askers`` to sorted hash keys, a *slot* index that identifies
    each row within that block, and any extra columns. ``reply_fn`` receives a shard's ``table``
    columns followed by all of its request columns except the slots. It returns the indices of the
    rows it replies to, followed by their value columns.
    """

    def build_requests(block: Block) -> Iterator[Block]:
        keys, *other_columns = request_fn(block)
        return partition_by_key(
            block.origin,
            [keys, np.full(len(keys), block.origin), *other_columns],
            n_shards,
        )

    def build_replies(shard: int, shard_blocks: Iterator[Block]) -> Iterator[Block]:
        shard_blocks = list(shard_blocks)
        table_columns = (
            unpack_columns(shard_blocks.pop(0).data)
            if shard_blocks[0].origin < 0
            else []
        )
        if shard_blocks:
            keys, origins, slots, *other_columns = concat_columns(
                unpack_columns(block.data) for block in shard_blocks
            )
            indices, *values = reply_fn(table_columns, keys, *other_columns)
            origins = origins[indices]
            rows = _sort_columns(
                [mix64(origins.view(np.uint64)), origins, slots[indices], *values]
            )
            is_single_stage = len(_plan_shuffle_stages(n_shards)) == 1
            yield from (
                _partition_by_origin(shard, rows)
                if is_single_stage
                else partition_by_key(shard, rows, n_shards)
            )

    shard_inputs = _run_relay_stages(
        map_blocks(askers, build_requests),
        n_shards,
        partial(_partition_by_range, n_shards),
    )
    if table is not None:
        shard_inputs = table.withColumn("origin", F.lit(-1).cast("long")).union(
            shard_inputs
        )
    return _run_relay_stages(
        _map_shards(shard_inputs, n_shards, build_replies),
        n_shards,
        _partition_by_origin,
    )


def lookup_keys(
    askers: DataFrame, key_fn: Callable[[Block], np.ndarray], table: ShardedTable
) -> DataFrame:
    """Look up each block's sorted keys in ``table``.

    Replies contain a slot and the table's values for each key. Missing keys get zeros.
    """
    dtypes = table.types

    def build_request(block: Block) -> Columns:
        keys = key_fn(block)
        return keys, np.arange(len(keys), dtype=np.int32)

    def lookup_in_shard(table_columns: Columns, requested_keys: np.ndarray) -> Columns:
        table_columns = table_columns or [
            np.zeros(0, dtype) for dtype in ("u8", *dtypes)
        ]
        keys, *values = (np.pad(column, (0, 1)) for column in table_columns)
        indices = np.searchsorted(keys[:-1], requested_keys)
        indices[keys[indices] != requested_keys] = -1
        return np.arange(len(requested_keys)), *(column[indices] for column in values)

    return query_shards(
        askers, build_request, lookup_in_shard, table.n_shards, table.blocks
    )


def get_lookup_values(keys: np.ndarray, reply: Columns) -> Columns:
    """Return the values for each key, given the reply to a lookup of the distinct keys."""
    slots = np.unique(keys, return_inverse=True)[1]
    return [column[slots] for column in reply[1:]]


def with_replies(
    askers: DataFrame,
    replies: Sequence[DataFrame],
    work: Callable[..., Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Cogroup ``askers`` and ``replies`` by origin and call ``work`` on each group.

    ``work`` receives the requesting block and one argument per DataFrame in ``replies``: the reply
    columns sorted by slot, or an empty list if there was no reply.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, (requester, *reply_blocks) in groupby(
            blocks_from_batches(batches), attrgetter("origin")
        ):
            parts = [
                _sort_columns(
                    concat_columns(
                        unpack_columns(block.data)
                        for block in reply_blocks
                        if block.part == part
                    )
                )
                for part in range(n_parts)
            ]
            yield from work(requester, *parts)

    n_parts = len(replies)
    combined_df = askers.withColumn("part", F.lit(-1))
    for part, blocks in enumerate(replies):
        combined_df = combined_df.union(blocks.withColumn("part", F.lit(part)))
    grouped_df = combined_df.repartition("origin").sortWithinPartitions(
        "origin", "part", "shard"
    )
    return grouped_df.mapInArrow(process_partition, schema)


def _plan_shuffle_stages(n_shards: int) -> list[int]:
    """Return the number of hash ranges at each shuffle stage."""
    powers = (MAX_FAN_OUT**stage for stage in count(1))
    return [*takewhile(lambda n_ranges: n_ranges < n_shards, powers), n_shards]


def _run_relay_stages(
    blocks: DataFrame,
    n_shards: int,
    final_partitioner: Callable[[int, Columns], Iterable[Block]],
) -> DataFrame:
    """Run all shuffle stages after the first.

    Each range is salted into one relay partition per shard it covers, to balance the load.
    """

    def merge_and_partition(
        partitioner: Callable, relay_id: int, relay_blocks: Iterator[Block]
    ) -> Iterable[Block]:
        return partitioner(
            relay_id,
            _sort_columns(
                concat_columns(unpack_columns(block.data) for block in relay_blocks)
            ),
        )

    for n_ranges, n_next_ranges in pairwise(_plan_shuffle_stages(n_shards)):
        n_salts = n_shards // n_ranges
        relay_id = F.col("shard") * n_salts + F.pmod(F.hash("origin"), F.lit(n_salts))
        partitioner = (
            final_partitioner
            if n_next_ranges == n_shards
            else partial(_partition_by_range, n_next_ranges)
        )
        blocks = _map_shards(
            blocks.withColumn("shard", relay_id),
            n_shards,
            partial(merge_and_partition, partitioner),
        )
    return blocks


def _map_shards(
    blocks: DataFrame,
    n_shards: int,
    work: Callable[[int, Iterator[Block]], Iterable[Block]],
) -> DataFrame:
    """Call ``work`` once per shard with an iterator over its blocks, ordered by origin."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_blocks in groupby(
            blocks_from_batches(batches), attrgetter("shard")
        ):
            yield from to_batches(work(shard, shard_blocks))

    grouped_df = blocks.repartitionById(min(n_shards, MAX_TASKS), "shard")
    return grouped_df.sortWithinPartitions("shard", "origin").mapInArrow(
        process_partition, BLOCK_SCHEMA
    )


def _partition_by_range(
    n_ranges: int, sender: int, columns: Columns
) -> Iterator[Block]:
    for range_id, data in _pack_runs(get_shard_ids(columns[0], n_ranges), columns):
        yield Block(sender, range_id, data)


def _partition_by_origin(sender: int, columns: Columns) -> Iterator[Block]:
    _, origins, *reply = columns
    for origin, data in _pack_runs(origins, reply):
        yield Block(origin, sender, data)


def _pack_runs(group_ids: np.ndarray, columns: Columns) -> Iterator[tuple[int, bytes]]:
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(group_ids)), len(group_ids)]
    ):
        yield int(group_ids[start]), pack_columns(
            *(column[start:end] for column in columns)
        )


def _sort_columns(columns: Columns) -> Columns:
    if not columns or (columns[0][:-1] <= columns[0][1:]).all():
        return columns
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]
