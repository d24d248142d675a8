"""Compare events by value, using null-safe equality, exact strings and canonical JSON metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import events
from quayside.functions.json_values import canonicalize_json
from quayside.operators.scaling import with_pushdown_barrier


def canonicalize_variants(df: DataFrame) -> DataFrame:
    """Convert VARIANT columns, which cannot be compared directly, to canonical JSON strings."""
    variant_columns = [name for name, sql_type in df.dtypes if sql_type == "variant"]
    canonical_columns = {
        name: F.expr(canonicalize_json(name)) for name in variant_columns
    }
    return events.variants_to_json(df).withColumns(canonical_columns)


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a SHA-256 hash of each event's non-key columns, which is cheaper to shuffle than them."""
    scalar_fields = ", ".join(f"{name} AS {name}" for name in events.VALUE_COLUMNS[:-1])
    json_sql = f"to_json(struct({scalar_fields}, {canonicalize_json('json_text')} AS {events.METADATA_COLUMN}))"
    serialized = df.withColumn("json_text", F.to_json(events.METADATA_COLUMN))
    return with_pushdown_barrier(
        serialized, "fingerprint", f"unhex(sha2({json_sql}, 256))"
    ).drop("json_text")
