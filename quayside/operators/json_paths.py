"""Discover every path in a column of JSON strings, at any nesting depth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json_values import json_type, strict_json
from quayside.operators.scaling import with_pushdown_barrier
from quayside.scratch import Scratch

# Documents nested deeper than this require multiple passes.
LEVELS_PER_PASS = 12

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NAME_OR_STRING_VALUE = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")'
_UP_TO_NEXT_NUMBER = rf'\G(?<before>(?:"{_STRING_BODY}"|[^"\d-]++)*+)-?\d[\d.eE+-]*+'

_SHAPE_COLUMNS = ["shape_id", "n_rows", "first_date", "last_date"]

# Expands a node with a non-null value into an entry for its type, followed by its children.
_EXPAND_NODE_SQL = """concat(
    array(struct(path, CAST(NULL AS VARIANT) AS value, json_type)),
    CASE IF(value IS NULL, NULL, json_type)
        WHEN 'object' THEN transform(map_entries(CAST(value AS MAP<STRING, VARIANT>)), child ->
            struct(concat(path, '.', child.key) AS path, child.value AS value, NULL AS json_type))
        WHEN 'array' THEN transform(CAST(value AS ARRAY<VARIANT>), child ->
            struct(concat(path, '[]') AS path, child AS value, NULL AS json_type))
        ELSE array() END)"""


def profile_json_paths(
    df: DataFrame,
    scratch: Scratch,
    json_column: str = "event_metadata",
    date_column: str = "event_date",
) -> DataFrame:
    """Return the occurrence count, row count and first and last date for each path and JSON type.

    Most documents differ only in their string and number values. Those are masked first, so each
    distinct shape is traversed once regardless of how many rows share it.
    """
    shapes = (
        with_pushdown_barrier(df, "is_json", f"{strict_json(json_column)} IS NOT NULL")
        .filter("is_json")
        .groupBy(_mask_json_values(json_column).alias("shape"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        )
    )
    roots = shapes.withColumns(
        {
            "shape_id": F.unhex(F.sha2("shape", 256)),
            "path": F.lit("$"),
            "value": F.parse_json("shape"),
            "json_type": F.lit(None).cast("string"),
        }
    )
    return (
        _walk(roots, scratch)
        .groupBy("path", "json_type", *_SHAPE_COLUMNS)
        .count()
        .groupBy("path", "json_type")
        .agg(
            F.sum(F.col("count") * F.col("n_rows")).alias("n_values"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def _mask_json_values(json_column: str) -> Column:
    """Replace every string value with an empty string and every number with 0 in valid JSON."""
    strings_masked = F.regexp_replace(json_column, _NAME_OR_STRING_VALUE, "$1$2$3")
    return F.regexp_replace(strings_masked, _UP_TO_NEXT_NUMBER, "${before}0")


def _walk(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the nodes and all their descendants. Expanding a node sets its ``value`` to null."""
    node_type = F.coalesce("json_type", F.expr(json_type("value")))
    expanded_nodes = F.inline(F.expr(_EXPAND_NODE_SQL))
    completed_dfs = []
    while True:
        for _ in range(LEVELS_PER_PASS):
            nodes = nodes.withColumn("json_type", node_type).select(
                *_SHAPE_COLUMNS, expanded_nodes
            )
        nodes, metrics = scratch.store_measured(nodes, n_unopened=F.count("value"))
        completed_dfs.append(nodes.filter("value IS NULL"))
        if not metrics["n_unopened"]:
            return reduce(DataFrame.unionByName, completed_dfs)
        nodes = nodes.filter("value IS NOT NULL")
