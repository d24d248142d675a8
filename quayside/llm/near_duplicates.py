"""Group near-duplicate documents with HyperMinHash.

Every text is sketched, and exact duplicates are collapsed into one node. LSH banding finds
candidate pairs of nodes, whose similarity is estimated and then verified. The connected
components of the resulting links are the duplicate groups, each identified by its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import hyperminhash
from quayside.llm.arrays import rechunk_batches, limit_arrow_batch_size, slice_bytes
from quayside.llm.expressions import digest, sanitized_text
from quayside.llm.hyperminhash import SimilarityConfig
from quayside.llm.joins import join_to_aggregate, keyed, measured
from quayside.llm.linking import SimilarityLinker
from quayside.operators.conflicts import connected_components
from quayside.scratch import Scratch

SKETCHES_SCHEMA = "doc_id bigint, digest binary, n_shingles bigint, sketch binary"

# Approximate number of shingles per block. Each sketch register counts as one shingle.
BLOCK_SHINGLES = 1_000_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    The similarity threshold is inclusive. Null texts and texts without words are never linked.
    Duplicate rows each produce an output row. Null ids sort last, and sharing an id does not link
    rows. Empty input returns an empty result.
    """
    components = _assign_components(
        docs, similarity, block_shingles, Scratch(docs.sparkSession)
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return components.select("doc_id", "n_shingles", "component_id", is_kept)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row with the smallest id per duplicate group, preserving all columns."""
    scratch = Scratch(docs.sparkSession)
    components = _assign_components(docs, similarity, block_shingles, scratch)
    key = digest("doc_id", F.hex("digest")).alias("key")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col(
        "is_first_text"
    )
    key_stats = components.groupBy(key).agg(
        F.max(is_canonical).alias("wins"), F.count("*").alias("n_rows")
    )
    duplicate_keys = measured(
        key_stats.filter("NOT wins OR n_rows > 1").drop("n_rows"), scratch
    )

    keyed_docs = keyed(
        docs, digest(F.col("doc_id").cast("long"), F.hex(_text_digest()))
    )
    unique_docs = keyed_docs.join(duplicate_keys.side, "key", "left_anti").select(
        "row.*"
    )
    if duplicate_keys.rows.filter("wins").isEmpty():
        return unique_docs
    canonical_copies = keyed_docs.join(
        duplicate_keys.side.filter("wins"), "key", "left_semi"
    )
    return unique_docs.union(canonical_copies.dropDuplicates(["key"]).select("row.*"))


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256))


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int, scratch: Scratch
) -> DataFrame:
    texts = docs.select(
        docs["doc_id"].cast("long"), _text_digest().alias("digest"), sanitized_text()
    )
    sketches = scratch.store(_sketch_texts(texts, similarity))
    nodes = scratch.store(
        sketches.groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("n_copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "sketch")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    with Scratch(docs.sparkSession) as link_scratch:
        links = SimilarityLinker(
            texts,
            nodes.filter("n_shingles > 0"),
            similarity,
            block_shingles,
            link_scratch,
        ).run()
        roots = connected_components(links, scratch)

    labels = measured(_label_components(nodes, roots, scratch), scratch)
    joined = join_to_aggregate(sketches.drop("sketch"), labels, "digest", "n_copies")
    component_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
        F.col("component_id")
    )
    return joined.withColumn("component_id", component_id)


def _sketch_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            hashes, offsets = hyperminhash.compute_shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            data = hyperminhash.compute_sketches(hashes, offsets).view(np.uint8)
            packed = slice_bytes(
                data.reshape(-1), np.arange(len(chunk) + 1) * data.shape[1]
            )
            columns = [
                chunk["doc_id"],
                chunk["digest"],
                np.diff(offsets),
                packed.cast(pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "digest", "n_shingles", "sketch"])

    return limit_arrow_batch_size(texts).mapInArrow(sketch_partition, SKETCHES_SCHEMA)


def _label_components(
    nodes: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Label each distinct text with its component's smallest id and flag the canonical text."""
    node_metadata = nodes.select("node", "digest", "first_id", "n_copies")
    with_roots = scratch.store(
        node_metadata.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    sort_key = F.struct(
        F.col("first_id").isNull().alias("is_null"), "first_id", "digest"
    )
    canonical_nodes = (
        with_roots.groupBy("root")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
        .selectExpr(
            "root", "n_nodes", "first.first_id AS lowest_id", "first.digest AS winner"
        )
    )
    return join_to_aggregate(
        with_roots, measured(canonical_nodes, scratch), "root", "n_nodes", "left"
    ).select(
        "digest",
        "n_copies",
        F.coalesce("lowest_id", "first_id").alias("component_id"),
        (F.coalesce("winner", "digest") == F.col("digest")).alias("is_first_text"),
    )
