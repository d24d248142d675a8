"""Find similarity links between sketched texts (nodes) without materializing candidate pairs.

1. Nodes with a matching LSH band share a bucket. Overlapping buckets are merged into a
   *neighbourhood*, so a text is shuffled once rather than once per band.
2. Each neighbourhood is split into blocks that fit in a task and keep the load balanced. Its most
   central text is replicated to every block. Within a block, pairs with a matching band are scored
   from their sketches, then verified on their full shingle sets. Pairs never become rows.
3. In a multi-block neighbourhood, nodes outside the largest component may still link across
   blocks. If they fit in one block, it is compared with every other block. Otherwise, an exact
   prefix filter on each text's rarest shingles first regroups the nodes, which prunes those that
   only share boilerplate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm import hyperminhash
from quayside.llm.hyperminhash import SimilarityConfig
from quayside.llm.joins import (
    SizedDataFrame,
    join_to_aggregate,
    measured,
    bloom_prefilter,
)
from quayside.llm.tiles import LINKS_SCHEMA, link_tile
from quayside.operators.conflicts import connected_components
from quayside.scratch import Scratch

# Blocks are shrunk to spread work across all tasks, but not below this many texts.
MIN_BLOCK_TEXTS = 32


class SimilarityLinker:
    """Finds links that yield the same connected components as linking all similar pairs."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityConfig,
        block_shingles: int,
        scratch: Scratch,
    ):
        self._texts = texts
        self._nodes = nodes
        self._scratch = scratch
        self._similarity = similarity
        self._block_shingles = block_shingles

    def run(self) -> DataFrame:
        store = self._scratch.store
        band = F.explode(_bands(self._similarity)).alias("bucket")
        banded = store(self._nodes.select("node", "n_shingles", band))
        singletons = banded.withColumn("component", F.col("node"))
        members = measured(self._neighbourhoods(singletons), self._scratch)
        contents = store(self._contents(members.rows))
        rows_per_task = _target_rows_per_task(members)
        with_block_counts = self._with_totals(
            members.rows,
            "home",
            n_blocks=F.greatest(
                self._n_blocks(F.lit(True)), F.ceil(F.count("*") / rows_per_task)
            ),
            centre=F.max_by("node", "n_meetings"),
        )
        links = store(
            self._judge(self._tiles_within_blocks(with_block_counts), contents)
        ).distinct()
        multi_block = with_block_counts.filter("n_blocks > 1").select(
            "home", "node", "n_shingles"
        )
        return (
            links
            if multi_block.isEmpty()
            else self._across_blocks(multi_block, links, contents, rows_per_task)
        )

    def _across_blocks(
        self,
        multi_block: DataFrame,
        links: DataFrame,
        contents: DataFrame,
        rows_per_task: int,
    ) -> DataFrame:
        """Return ``links`` as node-to-root links, plus the cross-block links in ``multi_block``."""
        store = self._scratch.store
        roots = connected_components(links, self._scratch)
        star_links = roots.filter("node > root").toDF("high", "low")
        component = F.coalesce("root", "node").alias("component")
        labeled = store(
            multi_block.join(roots, "node", "left").select(
                *multi_block.columns, component
            )
        )
        unresolved = self._with_outsiders(labeled, rows_per_task)
        max_outer_blocks = unresolved.agg(F.max("n_outer")).first()[0]
        if not max_outer_blocks:
            return star_links
        if max_outer_blocks > 1:
            nodes_to_regroup = (
                unresolved.filter("n_outer > 1").select("node", "component").distinct()
            )
            texts = contents.join(
                measured(nodes_to_regroup, self._scratch).side, "node"
            )
            regrouped = store(self._neighbourhoods(store(self._rarest_shingles(texts))))
            # Prefix-filter neighbourhood ids must not collide with the LSH neighbourhood ids.
            rekeyed = regrouped.withColumn("home", F.bitwise_not("home")).select(
                *labeled.columns
            )
            single_outer_block = unresolved.filter("n_outer = 1")
            unresolved = single_outer_block.unionByName(
                self._with_outsiders(rekeyed, rows_per_task)
            )
        return star_links.union(
            self._judge(self._tiles_across_blocks(unresolved), contents)
        ).distinct()

    def _neighbourhoods(self, bucketed: DataFrame) -> DataFrame:
        """Return one row per node and neighbourhood, skipping single-component buckets.

        A bucket's neighbourhood id, ``home``, is the lowest component that shares a bucket with
        one of its members. ``n_meetings`` sums a node's bucket sizes and measures its centrality.
        """
        bucket_stats = bucketed.groupBy("bucket").agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.count("*").alias("n"),
        )
        mixed_buckets = measured(
            bucket_stats.filter("low < high").drop("high"), self._scratch
        )
        min_component = F.min("low").over(Window.partitionBy("node"))
        joined = join_to_aggregate(bucketed, mixed_buckets, "bucket", "n").withColumn(
            "nearest", min_component
        )
        joined = self._scratch.store(joined.drop("low").withColumnRenamed("n", "size"))
        assigned = self._with_totals(joined, "bucket", home=F.min("nearest"))
        members = assigned.groupBy("home", "node", "n_shingles", "component")
        return members.agg(F.sum("size").alias("n_meetings"))

    def _rarest_shingles(self, contents: DataFrame) -> DataFrame:
        """Bucket texts by their rarest shingles (prefix filtering).

        Every linked pair is guaranteed to share a bucket: a text's prefix has more shingles than
        a similar text can be missing, and all texts use the same shingle order.
        """
        shingle = F.explode(_shingles(self._similarity)).alias("bucket")
        shingles = self._scratch.store(
            contents.select("node", "n_shingles", "component", shingle)
        )
        shared_counts = (
            shingles.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(F.desc("n"), "bucket")
        return (
            join_to_aggregate(
                shingles, measured(shared_counts, self._scratch), "bucket", "n"
            )
            .withColumn("place", F.row_number().over(frequency_window).cast("long"))
            .filter(
                100 * F.col("place") >= self._similarity.percent * F.col("n_shingles")
            )
            .drop("n", "place")
        )

    def _contents(self, members: DataFrame) -> DataFrame:
        """Return the sketch, bands and text of each candidate node, filtering out other texts."""
        candidates = measured(members.select("node").distinct(), self._scratch)
        candidate_nodes = self._nodes.join(candidates.side, "node")
        digests = measured(candidate_nodes.select("digest", "n_copies"), self._scratch)
        prefiltered = bloom_prefilter(self._texts.drop("doc_id"), digests, "digest")
        texts = join_to_aggregate(prefiltered, digests, "digest", "n_copies")
        distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
        return candidate_nodes.join(distinct_texts, "digest").select(
            "node", "n_shingles", "sketch", "text", _bands(self._similarity)
        )

    def _tiles_within_blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each neighbourhood into blocks, with one tile per block.

        Large neighbourhoods are partitioned twice, so the components of their blocks overlap.
        Copies often resemble their original more than each other, so the central node is
        replicated to every block of the first round.
        """
        rounds = F.sequence(F.lit(0), (F.col("n_blocks") > 1).cast("int"))
        is_replicated = (F.col("node") == F.col("centre")) & (F.col("deal") == 0)
        hashed_block = F.array(F.pmod(F.xxhash64("node", "deal"), "n_blocks"))
        blocks = F.when(
            is_replicated, F.sequence(F.lit(0), F.col("n_blocks") - 1)
        ).otherwise(hashed_block)
        return members.withColumn("deal", F.explode(rounds)).select(
            "home",
            "node",
            "component",
            F.col("deal").alias("left"),
            F.explode(blocks).alias("right"),
            F.lit(0).alias("side"),
        )

    def _with_outsiders(self, members: DataFrame, rows_per_task: int) -> DataFrame:
        """Keep multi-component neighbourhoods and add their block counts.

        ``n_main`` counts blocks in the largest component and ``n_outer`` those outside it. Outer
        nodes are replicated to each main block, so load balancing does not shrink main blocks
        below the number of outer nodes.
        """
        component_sizes = members.groupBy("home", "component").count()
        main_components = component_sizes.groupBy("home").agg(
            F.max_by("component", "count").alias("main"), F.sum("count").alias("n")
        )
        in_main = F.col("component") == F.col("main")
        with_main = join_to_aggregate(
            members, measured(main_components, self._scratch), "home", "n"
        ).drop("n")
        n_tasks = F.ceil(
            F.count_if(in_main) / F.greatest(F.count_if(~in_main), F.lit(rows_per_task))
        )
        n_main = F.greatest(self._n_blocks(in_main), n_tasks)
        with_block_counts = self._with_totals(
            with_main, "home", n_outer=self._n_blocks(~in_main), n_main=n_main
        )
        return with_block_counts.filter("n_outer > 0")

    def _tiles_across_blocks(self, members: DataFrame) -> DataFrame:
        """Pair each outer block with every block. Main-component blocks are numbered last."""
        in_main = F.col("component") == F.col("main")
        n_outer = F.col("n_outer")
        n_main = F.col("n_main")
        node_hash = F.xxhash64("node")
        block = F.when(in_main, n_outer + F.pmod(node_hash, n_main)).otherwise(
            F.pmod(node_hash, n_outer)
        )
        n_other_blocks = F.when(in_main, n_outer).otherwise(n_outer + n_main)
        other_block = F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
        paired = members.select("*", block.alias("block"), other_block.alias("other"))
        return paired.select(
            "home",
            "node",
            "component",
            F.least("block", "other").alias("left"),
            F.greatest("block", "other").alias("right"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
        )

    def _judge(self, tiles: DataFrame, contents: DataFrame) -> DataFrame:
        similarity = self._similarity
        return (
            tiles.join(contents.hint("merge"), "node")
            .groupBy("home", "left", "right")
            .applyInArrow(lambda members: link_tile(members, similarity), LINKS_SCHEMA)
        )

    def _n_blocks(self, condition: Column) -> Column:
        weight = F.least(
            F.col("n_shingles") + hyperminhash.N_BUCKETS, F.lit(self._block_shingles)
        )
        return F.ceil(
            F.sum(F.when(condition, weight).otherwise(0)) / self._block_shingles
        )

    def _with_totals(self, df: DataFrame, key: str, **totals: Column) -> DataFrame:
        aggregates = [total.alias(name) for name, total in totals.items()]
        groups = df.groupBy(key).agg(F.count("*").alias("n"), *aggregates)
        return join_to_aggregate(df, measured(groups, self._scratch), key, "n").drop(
            "n"
        )


def _target_rows_per_task(members: SizedDataFrame) -> int:
    """Return the rows per task of an evenly balanced shuffle, at least ``MIN_BLOCK_TEXTS``."""
    n_tasks = int(members.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(members.n_rows // n_tasks, MIN_BLOCK_TEXTS)


def _bands(similarity: SimilarityConfig) -> Column:
    def compute_keys(sketches: pa.Array) -> pa.Array:
        registers = np.frombuffer(b"".join(sketches.to_pylist()), np.uint16)
        keys = hyperminhash.compute_band_keys(
            registers.reshape(-1, hyperminhash.N_BUCKETS), similarity.band_width
        )
        offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
        return pa.ListArray.from_arrays(offsets, keys.reshape(-1))

    return F.arrow_udf(compute_keys, "array<bigint>")("sketch").alias("bands")


def _shingles(similarity: SimilarityConfig) -> Column:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = hyperminhash.compute_shingle_sets(
            texts, similarity.shingle_words
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))

    return F.arrow_udf(compute_shingles, "array<bigint>")("text")
