"""Convert strings to the five column types. Invalid input yields null, never an error.

Every cast is guarded by a regex because Spark's casts are too permissive: they parse ``5d`` as
a number and ``2024`` as a date, and they turn ``1.7`` into the integer 2.
"""

from __future__ import annotations

from quayside.functions.json_values import strict_json
from quayside.functions.quoting import literal, matches

# Maps the column types used in table DDL to Spark types.
SPARK_TYPES = {
    "INTEGER": "BIGINT",
    "FLOAT": "DOUBLE",
    "DATE": "DATE",
    "VARCHAR": "STRING",
    "VARIANT": "VARIANT",
}

# Supported date formats: yyyy-MM-dd, MM/dd/yyyy and dd-MM-yyyy.
ISO_DATE = r"\d{4}-\d{2}-\d{2}"
US_DATE = r"\d{2}/\d{2}/\d{4}"
EU_DATE = r"\d{2}-\d{2}-\d{4}"

TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
NUMBER = rf"{DECIMAL_NUMBER}|[+-]?(?i:inf)"

ASCII_WHITESPACE = " \t\n\r\f\v"


def trim_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(ASCII_WHITESPACE)})"


def parse_exact_integer(text: str) -> str:
    """Parse a decimal number that is exactly a 64-bit integer: 007, 7.0 and 0.7e1 all yield 7.

    A number is an integer if its last non-zero digit precedes the decimal point after applying
    the exponent. This is checked by counting digits, which avoids any loss of precision.
    """
    strip_pattern = literal(r"\A[+-]|[0.]*(?:[eE].*)?\z|\.")
    n_significant_digits = f"length(regexp_replace({text}, {strip_pattern}, ''))"
    n_integer_digits = f"length(regexp_extract({text}, '^[+-]?([0-9]*)', 1))"
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)', 1) AS DOUBLE), 0)"
    return f"""CASE
        WHEN {matches(text, "[+-]?[0-9]+")} THEN try_cast({text} AS BIGINT)
        WHEN NOT {matches(text, DECIMAL_NUMBER)} THEN NULL
        WHEN {matches(text, "[+-]?[0.]+(?:[eE].*)?")} THEN 0L
        WHEN {n_significant_digits} <= {n_integer_digits} + {exponent}
            THEN try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT) END"""


def parse_iso_date(iso_text: str) -> str:
    """Parse a yyyy-MM-dd string. Invalid calendar dates, including any in year 0, yield null."""
    return f"try_cast(replace({iso_text}, '0000-', 'none') AS DATE)"


def to_integer(text: str) -> str:
    return parse_exact_integer(f"trim({text})")


def to_float(text: str) -> str:
    trimmed = trim_whitespace(text)
    return f"IF({matches(trimmed, NUMBER)}, try_cast({trimmed} AS DOUBLE), NULL)"


def to_date(text: str) -> str:
    """Parse a date in any supported format. A time component after yyyy-MM-dd is ignored."""
    text = f"trim({text})"
    first = f"left({text}, 2)"
    second = f"substr({text}, 4, 2)"
    year = f"substr({text}, 7)"
    return parse_iso_date(
        f"""CASE
        WHEN {matches(text, ISO_DATE + "(?s:[ T].*)?")} THEN left({text}, 10)
        WHEN {matches(text, US_DATE)} THEN concat_ws('-', {year}, {first}, {second})
        WHEN {matches(text, EU_DATE)} THEN concat_ws('-', {year}, {second}, {first}) END"""
    )


def to_timestamp(text: str) -> str:
    """Parse a yyyy-MM-ddTHH:mm:ss timestamp with up to six fractional-second digits."""
    is_valid_format = matches(
        text, rf"(?!0000){ISO_DATE}T{TIME_OF_DAY}(?:\.\d{{1,6}})?"
    )
    return f"IF({is_valid_format}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


CONVERSIONS = {
    "INTEGER": to_integer,
    "FLOAT": to_float,
    "DATE": to_date,
    "VARIANT": strict_json,
}


def convert(text: str, column_type: str) -> str:
    """Convert a string expression to ``column_type``, which must be a key of ``SPARK_TYPES``."""
    return text if column_type == "VARCHAR" else CONVERSIONS[column_type](text)
