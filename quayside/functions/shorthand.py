"""Translate the warehouse shorthand used in filters and ad-hoc queries into Spark SQL.

Analysts write ``event_metadata:amount > 100`` and ``event_metadata:user_id::INT``. Spark rejects
the first, and the second fails on any malformed or 64-bit value. This module rewrites such JSON
paths to use the lenient field extractors; all parsing is left to Spark.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from quayside.functions.conversions import to_date
from quayside.functions.implied_types import (
    FLAGS,
    NUMBER_OR_REFUSE,
    SORT_KEY,
    TEXT,
    TYPE_NAME,
    implied_type,
    is_unnamed_result,
)
from quayside.functions.json_values import (
    extract_field,
    member_integer,
    member_number,
    extract_field_text,
    strict_json,
)
from quayside.functions.quoting import IDENTIFIER, literal, matches, quote

# Maps warehouse type names to Spark types. All integer and floating-point types are 64-bit.
TYPE_ALIASES = {
    **dict.fromkeys(
        ("INT", "INTEGER", "SMALLINT", "TINYINT", "LONG", "NUMBER"), "BIGINT"
    ),
    **dict.fromkeys(("FLOAT", "FLOAT4", "FLOAT8", "REAL"), "DOUBLE"),
    **dict.fromkeys(("VARCHAR", "CHAR", "TEXT"), "STRING"),
}

_QUOTED_NAME = r'"(?:[^"]|"")*+"'
_BACKTICKED_NAME = r"`(?:[^`]|``)*+`"
_NAME = rf"(?:{IDENTIFIER}|{_QUOTED_NAME}|{_BACKTICKED_NAME})"
_PATH_STEP = rf"[.:]{IDENTIFIER}|[.:]{_QUOTED_NAME}|\[\d+\]|\['[^']*'\]"
_JSON_NUMBER = r"-?\d+(?:\.\d+)?(?:E-?\d+)?"
_COMMENT = r"--[^\r\n]*|/\*.*?\*/"

_QUOTED_TOKEN = re.compile(rf"{TEXT}|{_QUOTED_NAME}|{_BACKTICKED_NAME}", FLAGS)

# Also matches quoted tokens, so that their contents are never mistaken for a path or a cast.
_SHORTHAND = re.compile(
    rf"(?<!\w)(?P<column>{_NAME}(?:\.{_NAME})*)(?=:)(?P<path>(?:{_PATH_STEP})+)"
    rf"(?:\s*::\s*(?P<path_type>{TYPE_NAME}))?"
    rf"|::\s*(?P<cast>{TYPE_NAME})"
    rf"|\bAS\s+(?=(?:{'|'.join(TYPE_ALIASES)})\b)(?P<cast_as>{TYPE_NAME})(?=\s*\))"
    rf"|\b(?P<date_function>DATEADD|DATEDIFF)\s*\(\s*'(?P<unit>\w+)'"
    rf"|{_QUOTED_TOKEN.pattern}",
    FLAGS,
)


def expand_shorthand(
    sql: str,
    json_string_columns: Collection[str] = (),
    qualifier: str | None = None,
    column_types: Mapping[str, str] | None = None,
) -> str:
    """Rewrite JSON paths, type names, ``"quoted"`` identifiers and ``DATEADD('day', ...)``.

    A path without a ``::`` cast is typed by :func:`~quayside.functions.implied_types.implied_type`.
    ``json_string_columns`` lists the lowercase names of columns that store JSON as a string
    rather than a VARIANT. ``column_types`` gives the SQL types of the columns that a path may be
    compared with. Comments are stripped, as is the ``qualifier`` prefix on identifiers.
    """

    def rewrite_match(found: re.Match) -> str:
        if found["column"]:
            return _rewrite_json_path(found, json_string_columns, column_types or {})
        if found["cast"]:
            return "::" + _to_spark_type(found["cast"])
        if found["cast_as"]:
            return "AS " + _to_spark_type(found["cast_as"])
        if found["date_function"]:
            return f"{found['date_function']}({found['unit']}"
        return _requote(found)

    strip_pattern = _COMMENT + (rf"|\b{re.escape(qualifier)}" if qualifier else "")
    cleanup_regex = re.compile(rf"({_QUOTED_TOKEN.pattern})|{strip_pattern}", FLAGS)
    return _SHORTHAND.sub(
        rewrite_match, cleanup_regex.sub(lambda found: found[1] or " ", sql)
    )


def to_spark_json_path(path: str) -> str:
    """Convert a path such as ``basket[0].sku`` or ``"odd key".b`` to Spark's JSON path syntax."""
    steps = path if path.startswith((":", "[")) else f":{path}"
    if not re.fullmatch(f"(?:{_PATH_STEP})+", steps):
        raise ValueError(f"{path!r} is not a JSON path")
    return "$" + "".join(map(_convert_path_step, re.findall(_PATH_STEP, steps)))


def extract_typed_field(variant: str, path: str, sql_type: str) -> str:
    """Return SQL that extracts a field as ``sql_type``, or null if it cannot be cast."""
    match sql_type.partition("(")[0]:
        case "VARIANT":
            return extract_field(variant, path)
        case "STRING":
            return extract_field_text(variant, path)
        case "BIGINT":
            return member_integer(variant, path)
        case "DOUBLE" | "DECIMAL" | "NUMERIC":
            return member_number(variant, path, sql_type)
        case "DATE":
            return to_date(extract_field_text(variant, path))
        case _:
            return f"try_cast({extract_field_text(variant, path)} AS {sql_type})"


def blank_string_literals(sql: str) -> str:
    """Empty the string literals in expanded SQL so that only executable code is inspected."""
    return _QUOTED_TOKEN.sub(
        lambda found: found[0] if found[0].startswith("`") else "''", sql
    )


def _requote(found: re.Match) -> str:
    token = found[0]
    if token.startswith('"'):
        return quote(token[1:-1].replace('""', '"'))
    # Escape ${...}, since Spark applies variable substitution even inside string literals.
    return token.replace("${", r"$\{")


def _to_spark_type(type_name: str) -> str:
    base_type, paren, type_args = type_name.upper().partition("(")
    base_type = base_type.split()[0]
    if base_type == "NUMBER" and type_args:
        base_type = "DECIMAL"
    return TYPE_ALIASES.get(base_type, base_type + paren + type_args)


def _rewrite_json_path(
    found: re.Match,
    json_string_columns: Collection[str],
    column_types: Mapping[str, str],
) -> str:
    column = _QUOTED_TOKEN.sub(_requote, found["column"])
    is_json_string = column.rpartition(".")[2].strip("`").lower() in json_string_columns
    variant = strict_json(column) if is_json_string else column
    path = to_spark_json_path(found["path"])
    before = found.string[: found.start()]
    after = found.string[found.end() :]
    field_name = re.findall(r"[^\W\d]\w*", f"member {found['path']}")[-1]
    target_type = found["path_type"] or implied_type(
        before, after, field_name, column_types
    )

    text = extract_field_text(variant, path)
    number = f"IF({matches(text, _JSON_NUMBER)}, try_cast({text} AS DOUBLE), NULL)"
    if target_type == SORT_KEY:
        decimal_value = f"try_cast({text} AS DECIMAL(38, 0))"
        return f"IF({text} IS NULL, NULL, struct({number} IS NULL, {number}, {decimal_value}, {text}))"
    if target_type == NUMBER_OR_REFUSE:
        error_message = literal(
            f"{found[0]} is ordered but not always a plain number: add a ::TYPE"
        )
        expr = f"IF({text} IS NULL OR abs({number}) < {2**53}, {number}, raise_error({error_message}))"
    else:
        expr = extract_typed_field(variant, path, _to_spark_type(target_type))
    return (
        f"{expr} AS {quote(field_name)}" if is_unnamed_result(before, after) else expr
    )


def _convert_path_step(step: str) -> str:
    if step.startswith("["):
        return step
    return f"[{step[1:]}]" if step.endswith('"') else f".{step[1:]}"
