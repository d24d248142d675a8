"""Group the loads that touch the same ids. Separate groups can be merged independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.scaling import (
    sort_with_index,
    add_running_totals,
    enable_skew_join,
)
from quayside.scratch import Scratch


def assign_conflict_groups(accepted: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each load a group, identified by its lowest ``load_id``, and a position in that group.

    Each load gets an edge only to the first load of each of its ids. This yields the same
    connected components as linking all pairs, with at most one edge per row.
    """
    id_load_pairs = scratch.store(accepted.select("id", "load_id").distinct())
    shared_ids = (
        id_load_pairs.groupBy("id")
        .agg(F.min("load_id").alias("low"), F.count("*").alias("n_loads"))
        .filter("n_loads > 1")
    )
    edges = (
        id_load_pairs.join(enable_skew_join(shared_ids), "id")
        .select(F.col("load_id").alias("high"), "low")
        .filter("high > low")
        .distinct()
    )
    roots = connected_components(edges, scratch).withColumnRenamed("node", "load_id")
    loads = id_load_pairs.select("load_id").distinct().join(roots, "load_id", "left")
    return _with_group_positions(
        loads.withColumn("group_id", F.coalesce("root", "load_id")), scratch
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` with its ``root``, the lowest node in its connected component.

    ``edges`` must be distinct pairs with ``high > low``. Uses the large-star/small-star algorithm
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which needs only about
    log n iterations for a chain of n nodes. It converges when every edge points to a root.
    """
    is_unconverged = (F.col("root") < F.col("node")) & (F.col("n_links") > 1)
    while True:
        edges = scratch.store(edges)
        nodes, metrics = scratch.store_measured(
            _find_min_neighbours(edges), n_unsettled=F.count_if(is_unconverged)
        )
        if not metrics["n_unsettled"]:
            return nodes.select("node", "root")
        edges = _small_star_step(_large_star_step(edges, nodes))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    return symmetric_edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("root"), F.count("*").alias("n_links")
    )


def _large_star_step(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(nodes, F.col("low") == F.col("node"))
    return joined.select("high", F.col("root").alias("low")).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("centre"))
    joined = edges.join(enable_skew_join(min_neighbours), "high")
    return joined.selectExpr(
        "IF(low = centre, high, low) AS high", "centre AS low"
    ).distinct()


def _with_group_positions(loads: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each load's group size and 1-based position within its group.

    One group may hold nearly all loads, so rows are numbered globally and then offset per group.
    """
    sorted_loads = sort_with_index(loads, ["group_id", "load_id"], scratch)
    numbered = add_running_totals(
        sorted_loads.rows, sorted_loads.n_ranges, {"place": F.lit(1)}
    )
    groups = numbered.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.min("place").alias("first_place")
    )
    position = (F.col("place") - F.col("first_place") + 1).alias("merge_position")
    joined = numbered.join(enable_skew_join(groups), "group_id")
    return joined.select("load_id", "group_id", "group_size", position)
