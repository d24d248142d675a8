"""SQL expressions that classify values and infer a column's type from the resulting counts."""

from __future__ import annotations

from quayside.functions.conversions import (
    EU_DATE,
    ISO_DATE,
    NUMBER,
    TIME_OF_DAY,
    US_DATE,
    parse_iso_date,
    parse_exact_integer,
)
from quayside.functions.json_values import strict_json
from quayside.functions.quoting import matches

# Minimum fraction of JSON values, or of dates in a single format, needed to infer that type.
TYPE_INFERENCE_THRESHOLD = 0.8

# Maps each column profile counter to the value kinds it counts.
PROFILE_COUNTERS = {
    "n_values": (
        "json",
        "date",
        "no_such_date",
        "time",
        "us",
        "eu",
        "whole",
        "number",
        "text",
    ),
    "n_json": ("json",),
    "n_iso": ("date", "no_such_date"),
    "n_us": ("us",),
    "n_eu": ("eu",),
    "n_timestamp": ("date", "time"),
    "n_number": ("whole", "number"),
    "n_whole": ("whole",),
}


def value_kind(trimmed: str) -> str:
    """Return SQL that classifies a trimmed value as the first matching ``PROFILE_COUNTERS`` kind."""
    is_valid_date = f"{parse_iso_date(f'left({trimmed}, 10)')} IS NOT NULL"
    has_time = matches(trimmed, rf"{ISO_DATE}[ T]{TIME_OF_DAY}(?:\.\d+)?")
    return f"""CASE
        WHEN {trimmed} IS NULL THEN NULL
        WHEN left({trimmed}, 1) IN ('{{', '[')
            THEN IF({strict_json(trimmed)} IS NULL, 'text', 'json')
        WHEN {matches(trimmed, NUMBER)} THEN IF({parse_exact_integer(trimmed)} IS NULL, 'number', 'whole')
        WHEN ascii({trimmed}) NOT BETWEEN ascii('0') AND ascii('9') THEN 'text'
        WHEN {matches(trimmed, ISO_DATE)} THEN IF({is_valid_date}, 'date', 'no_such_date')
        WHEN {matches(trimmed, US_DATE)} THEN 'us'
        WHEN {matches(trimmed, EU_DATE)} THEN 'eu'
        WHEN {has_time} AND {is_valid_date} THEN 'time'
        ELSE 'text' END"""


def value_shape(trimmed: str) -> str:
    """Cheaper :func:`value_kind` that only distinguishes JSON, numbers, date formats and text."""
    return f"""CASE
        WHEN {trimmed} IS NULL THEN NULL
        WHEN left({trimmed}, 1) IN ('{{', '[')
            THEN IF({strict_json(trimmed)} IS NULL, 'text', 'json')
        WHEN {matches(trimmed, NUMBER)} THEN 'number'
        WHEN octet_length({trimmed}) <> 10 THEN 'text'
        WHEN {matches(trimmed, ISO_DATE)} THEN 'date'
        WHEN {matches(trimmed, US_DATE)} THEN 'us'
        WHEN {matches(trimmed, EU_DATE)} THEN 'eu'
        ELSE 'text' END"""


def infer_column_type() -> str:
    """The type of a column, from its ``COUNTERS``. Different date shapes do not add up."""
    return f"""CASE
        WHEN n_values = 0 THEN 'VARCHAR'
        WHEN n_json >= {TYPE_INFERENCE_THRESHOLD} * n_values THEN 'VARIANT'
        WHEN greatest(n_iso, n_us, n_eu) >= {TYPE_INFERENCE_THRESHOLD} * n_values THEN 'DATE'
        WHEN n_timestamp = n_values THEN 'DATE'
        WHEN n_whole = n_values THEN 'INTEGER'
        WHEN n_number = n_values THEN 'FLOAT'
        ELSE 'VARCHAR' END"""
