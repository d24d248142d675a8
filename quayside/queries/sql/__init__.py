"""DuckDB SQL reference implementations of the queries, used to verify results in tests.

Each file is named after its query and reads the dataset's tables by name. ``@name`` includes
another file as a subquery, and ``@name(rows)`` also binds that file's ``$rows`` to a relation.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"@(?P<name>\w+)(?:\((?P<rows>@?\w+)\))?")


def statement(name: str) -> str:
    """Return the fully expanded SQL for a query or shared fragment."""
    sql_dir = files(__name__)
    query_path = sql_dir / f"{name}.sql"
    fragment_path = sql_dir / "parts" / f"{name}.sql"
    return expand_includes(
        (query_path if query_path.is_file() else fragment_path).read_text(
            encoding="utf-8"
        )
    )


def expand_includes(text: str) -> str:
    """Recursively replace each ``@name`` include in the SQL text with a subquery."""

    def render_subquery(match: re.Match) -> str:
        return f"(\n{statement(match['name'])})".replace(
            "$rows", expand_includes(match["rows"] or "$rows")
        )

    return _INCLUDE_PATTERN.sub(render_subquery, text)
