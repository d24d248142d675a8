"""Parse JSON into VARIANT, extract fields without errors, and canonicalize for comparison."""

from __future__ import annotations

from quayside.functions.quoting import literal, matches

# Matches a JSON string containing only a plain decimal number that fits in a double.
_NUMERIC_STRING = r'\A"(-?0*\d{1,308}(?:\.\d+)?)"\z'

# Matches the to_json output for a number originally in scientific notation: 100.0 or 1.0E7.
_PRINTED_DOUBLE = r"\d(?:\.0|E-?\d+)(?:[,\]}]|\z)"
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-0\.0(?!\d)|\d[\d.]*(?:E-?\d+)?|-|[^"\d-]+'


def strict_json(text: str) -> str:
    """Parse a string into a VARIANT, yielding null unless it is exactly one JSON value.

    ``try_parse_json`` stops after the first value and ignores trailing content. An object whose
    only closing brace is the last character cannot have trailing content. Any other input is a
    single value if and only if it parses both as an array element and as an object field value.
    """
    return f"""CASE
        WHEN startswith({text}, '{{') AND instr({text}, '}}') = length({text})
            THEN try_parse_json({text})
        WHEN try_parse_json(concat('[', {text}, ']')) IS NOT NULL
            THEN variant_get(try_parse_json(concat('{{"v":', {text}, '}}')), '$.v') END"""


def extract_field(variant: str, path: str) -> str:
    """Extract a field as a VARIANT. A missing field yields SQL null; JSON null is preserved."""
    return f"try_variant_get({variant}, {literal(path)})"


def extract_field_text(variant: str, path: str) -> str:
    """Extract a field as a decoded string, or JSON if not a string; null if missing or JSON null."""
    return f"try_variant_get({variant}, {literal(path)}, 'string')"


def member_number(variant: str, path: str, sql_type: str = "DOUBLE") -> str:
    """Extract a JSON number or a plain decimal string as a number. Anything else yields null.

    Spark's own conversion also accepts booleans and strings such as ``"1e3"`` or ``"NaN"``. Here
    those stay in their serialized JSON form, which the cast rejects.
    """
    field_json = f"to_json({extract_field(variant, path)})"
    return f"try_cast(regexp_replace({field_json}, {literal(_NUMERIC_STRING)}, '$1') AS {sql_type})"


def member_integer(variant: str, path: str) -> str:
    """``member_number`` rounded half away from zero; null beyond 64 bits."""
    return f"try_cast({member_number(variant, path, 'DECIMAL(38, 0)')} AS BIGINT)"


def json_type(variant: str) -> str:
    """Return the JSON type of a value: object, array, string, number, boolean or null."""
    return f"""CASE left(schema_of_variant({variant}), 4)
        WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array' WHEN 'STRI' THEN 'string'
        WHEN 'BIGI' THEN 'number' WHEN 'DECI' THEN 'number' WHEN 'DOUB' THEN 'number'
        WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null' END"""


def canonicalize_json(json_text: str) -> str:
    """Normalize the output of ``to_json`` so that equal values serialize identically.

    Keys are already sorted and decimals stripped of trailing zeros. Only numbers originally in
    scientific notation serialize differently, so they are expanded to plain decimals here.
    """
    tokens = f"regexp_extract_all({json_text}, {literal(_JSON_TOKEN)}, 0)"
    normalized = (
        f"array_join(transform({tokens}, piece -> {_to_plain_decimal('piece')}), '')"
    )
    return (
        f"IF({json_text} RLIKE {literal(_PRINTED_DOUBLE)}, {normalized}, {json_text})"
    )


def _to_plain_decimal(token: str) -> str:
    """Format a double without an exponent or trailing zeros. Other JSON tokens are unchanged."""
    digits = f"replace(substring_index({token}, 'E', 1), '.')"
    exponent = f"int(substring_index({token}, 'E', -1))"
    expanded = f"""CASE
        WHEN NOT contains({token}, 'E') THEN {token}
        WHEN {exponent} < 0 THEN concat('0.', repeat('0', -{exponent} - 1), {digits})
        ELSE overlay(concat({digits}, repeat('0', {exponent})), '.', {exponent} + 2, 0) END"""
    trimmed = f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {expanded}))"
    is_decimal = matches(token, r"\d+\..*")
    return f"CASE WHEN {token} = '-0.0' THEN '0' WHEN {is_decimal} THEN {trimmed} ELSE {token} END"
