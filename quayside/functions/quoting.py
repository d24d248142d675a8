"""Quote and escape identifiers and literals for safe use in SQL strings."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime

IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]*"
MAX_NAME_LENGTH = 255


def is_identifier(name: str) -> bool:
    return len(name) <= MAX_NAME_LENGTH and re.fullmatch(IDENTIFIER, name) is not None


def quote(name: str) -> str:
    """Quote a column or table name with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def qualified_name(namespace: str, name: str) -> str:
    return f"{quote(namespace)}.{quote(name)}"


def literal(value: str | int | date | datetime | None) -> str:
    """Format a SQL literal. Datetimes use TIMESTAMP_NTZ so the session time zone has no effect."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, int):
        return f"{value:d}L"
    # Escape ${...}, since Spark applies variable substitution even inside string literals.
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"


def is_in(expr: str, values: Iterable[str | int]) -> str:
    return f"{expr} IN ({', '.join(map(literal, values))})"


def matches(expr: str, pattern: str) -> str:
    """Build a full-match regex predicate. Unlike ``$``, the anchor rejects a trailing newline."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return f"({expr} RLIKE {anchored})"
