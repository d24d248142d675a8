"""Default view definitions for the event table."""

from __future__ import annotations

from datetime import date

from quayside import events
from quayside.functions.quoting import literal
from quayside.storage.views import ViewCatalog

GERMANY_EVENTS = "GERMANY_EVENTS"
RECENT_SIGNUPS = "RECENT_SIGNUPS"
ROLLING_SIGNUPS = "RECENT_SIGNUPS_7D"

# Filter and columns of each view deployed on every load. RECENT_SIGNUPS has no date filter.
DEFAULT_VIEWS = {
    GERMANY_EVENTS: ("country = 'DE'", events.FLAT_COLUMNS),
    RECENT_SIGNUPS: (
        "event_type = 'signup'",
        (
            "id",
            "name",
            "country",
            "event_date",
            "user_id",
            "session_duration",
            "event_metadata",
        ),
    ),
}

# Filters for the custom views that analysts request most often.
COMMON_FILTERS = {
    "US_EVENTS": "country='US'",
    "FR_EVENTS": "country='FR'",
    "ALL_PURCHASES": "event_type='purchase'",
    "ALL_SIGNUPS": "event_type='signup'",
    "RECENT_EVENTS": "event_date >= '2025-01-05'",
    "LONG_SESSIONS": "event_metadata:session_duration > 30",
    "DE_SIGNUPS": "country='DE' AND event_type='signup'",
    "US_HIGH_VALUE": "country='US' AND event_metadata:amount > 50",
}


def default_view_names(table: str) -> list[str]:
    """Return the names of a table's default views.

    For any table but the main one, names are prefixed with the table name to avoid collisions.
    """
    prefix = "" if table.upper() == events.PARENT_TABLE else f"{table.upper()}_"
    return [prefix + name for name in DEFAULT_VIEWS]


def deploy_default_views(
    views: ViewCatalog, table: str = events.PARENT_TABLE
) -> list[str]:
    """Create or replace the ``DEFAULT_VIEWS`` over a table, and return their names."""
    names = default_view_names(table)
    for name, (filter_text, columns) in zip(names, DEFAULT_VIEWS.values(), strict=True):
        views.deploy(views.define(name, filter_text, table, columns))
    return names


def deploy_rolling_signups(
    views: ViewCatalog, today: date | None = None, table: str = events.PARENT_TABLE
) -> None:
    """Deploy a view of the signups in the last seven days.

    If ``today`` is omitted, the window is relative to the current date at query time.
    """
    start_date_expr = f"date_sub({literal(today) if today else 'current_date()'}, 7)"
    filter_text = f"event_type = 'signup' AND event_date >= {start_date_expr}"
    columns = (*events.COLUMNS, "user_id", "session_duration")
    views.deploy(views.define(ROLLING_SIGNUPS, filter_text, table, columns))
