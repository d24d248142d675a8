"""Split a CSV record into fields.

Spark's CSV reader silently repairs malformed quoting and supports only one null token. The
loader must reject malformed lines and report why, so the dialect is defined here as a regex: a
field that starts with a double quote ends at its closing quote, a doubled quote inside it is an
escaped quote, and any other quote or backslash is a literal character.
"""

from __future__ import annotations

from collections.abc import Sequence

from quayside.functions.quoting import literal, is_in

# Tokens that are loaded as null. NA is excluded because it is also a country code.
NULL_TOKENS = ("", "NULL", "null")

# Common missing-value markers, which type inference ignores.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long fields.
UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
FIELD = rf'{UNCLOSED_QUOTED_FIELD}"|[^",][^,]*+|'


def split_raw_fields(record: str) -> str:
    """Split a record into raw fields, quotes included, stopping at the first malformed field."""
    field_pattern = literal(rf"\G({FIELD}),")
    return f"regexp_extract_all(concat({record}, ','), {field_pattern}, 1)"


def count_fields(record: str, fields: str) -> str:
    """Count the fields from :func:`split_raw_fields`; null if malformed quoting truncated them."""
    return f"IF(array_join({fields}, ',') = {record}, size({fields}), NULL)"


def parse_field(raw_field: str, null_tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Unquote a raw field. Null tokens, quoted or not, yield null."""
    raw_null_tokens = [*null_tokens, *(f'"{token}"' for token in null_tokens)]
    return f"""CASE
        WHEN {is_in(raw_field, raw_null_tokens)} THEN NULL
        WHEN startswith({raw_field}, '"') THEN replace(substr({raw_field}, 2, length({raw_field}) - 2), '""', '"')
        ELSE {raw_field} END"""


def parse_header_names(fields: str) -> str:
    """Unquote header fields from :func:`split_raw_fields`. No name is null, not even ``NULL``."""
    return f"transform({fields}, raw -> coalesce({parse_field('raw', [''])}, ''))"
