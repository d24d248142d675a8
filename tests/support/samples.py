"""Small event files and tables for the tests. All people and events in them are fictional."""

import json
import os

from quayside import events
from quayside.operators import staging
from quayside.session import create_local_df
from tests.support import rules
from tests.support.odd_dataset import HEADER

# Five sample event files with known counts: an initial load, its update, and three later files.
FIRST_FILE = HEADER + """
1,John,DE,signup,2025-01-01,"{""user_id"": 123, ""session_duration"": 45,""amount"": 120.5}"
2,Maria,FR,purchase,2025-01-02,"{""user_id"": 456, ""amount"": 120.5}"
3,Hans,DE,signup,2025-01-03,"{""user_id"": 789, ""session_duration"": 30}"
4,Pierre,FR,signup,2025-01-04,"{""user_id"": 101, ""session_duration"": 60}"
5,Anna,DE,purchase,2025-01-05,"{""user_id"": 123, ""amount"": 250.0}"
6,Klaus,DE,signup,2025-01-06,"{""user_id"": 202, ""session_duration"": 15}"
7,Sophie,US,purchase,2025-01-07,"{""user_id"": 303, ""amount"": 75.25}"
8,John,DE,purchase,2025-01-08,"{""user_id"": 123, ""amount"": 99.99}"
"""
UPDATED_FILE = HEADER + """
1,John,DE,signup,2025-01-01,"{""user_id"": 123, ""session_duration"": 90}"
2,Maria,FR,purchase,2025-01-02,"{""user_id"": 456, ""amount"": 120.5}"
3,Hans,DE,signup,2025-01-03,"{""user_id"": 789, ""session_duration"": 30}"
4,Pierre,FR,signup,2025-01-04,"{""user_id"": 101, ""session_duration"": 60}"
5,Anna,DE,purchase,2025-01-05,"{""user_id"": 123, ""amount"": 250.0}"
6,Klaus,DE,signup,2025-01-06,"{""user_id"": 202, ""session_duration"": 15}"
7,Sophie,US,purchase,2025-01-07,"{""user_id"": 303, ""amount"": 75.25}"
8,John,DE,purchase,2025-01-08,"{""user_id"": 123, ""amount"": 99.99}"
9,Emma,UK,signup,2025-01-09,"{""user_id"": 404, ""session_duration"": 55}"
10,Lucas,DE,purchase,2025-01-10,"{""user_id"": 505, ""amount"": 199.99}"
"""
LATER_FILES = [
    HEADER + """
101,Alice,US,signup,2026-01-10,"{""user_id"": 501, ""session_duration"": 120}"
102,Bob,UK,purchase,2026-01-11,"{""user_id"": 502, ""amount"": 89.99}"
103,Charlie,CA,signup,2026-01-12,"{""user_id"": 503, ""session_duration"": 45}"
104,Diana,US,purchase,2026-01-13,"{""user_id"": 504, ""amount"": 199.50}"
105,Eve,UK,signup,2026-01-14,"{""user_id"": 505, ""session_duration"": 90}"
""",
    HEADER + """
201,Frank,JP,purchase,2026-01-15,"{""user_id"": 601, ""amount"": 350.00}"
202,Grace,AU,signup,2026-01-15,"{""user_id"": 602, ""session_duration"": 75}"
203,Henry,JP,signup,2026-01-16,"{""user_id"": 603, ""session_duration"": 55}"
204,Ivy,AU,purchase,2026-01-16,"{""user_id"": 604, ""amount"": 125.75}"
""",
    HEADER + """
301,Jack,BR,signup,2026-01-17,"{""user_id"": 701, ""session_duration"": 30}"
302,Kate,MX,purchase,2026-01-17,"{""user_id"": 702, ""amount"": 450.00}"
303,Leo,BR,purchase,2026-01-18,"{""user_id"": 703, ""amount"": 67.25}"
""",
]


def parse_event_rows(csv_text):
    """Return the raw string fields of each event in a CSV file, skipping the header."""
    return [rules.split_line(line) for line in csv_text.splitlines()[1:]]


def make_event_row(event_id, country, event_type, event_date, metadata):
    """Build one event row of raw string fields."""
    return (
        str(event_id),
        f"Person {event_id}",
        country,
        event_type,
        event_date,
        json.dumps(metadata),
    )


def make_signup_csv(*ids_and_names):
    """Build an event CSV with one German signup per "id,name" string."""
    return "".join(
        [
            f"{HEADER}\n",
            *(f"{id_and_name},DE,signup,,\n" for id_and_name in ids_and_names),
        ]
    )


def write_landing_file(folder, name, content, second=0):
    """Write a file to a landing folder with its mtime ``second`` seconds after a fixed base time."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (1_740_000_000 + second,) * 2)
    return str(path)


def populate_event_table(warehouse, raw_rows):
    schema = ", ".join(f"{name} string" for name in events.COLUMNS)
    raw_df = create_local_df(warehouse.spark, raw_rows, schema)
    warehouse.table(events.PARENT_TABLE).overwrite(staging.typed_rows(raw_df))


def read_ids_and_names(warehouse, relation=events.PARENT_TABLE):
    """Return the rows of a table or view as sorted "id,name" strings."""
    rows = warehouse.read(relation).select("id", "name").collect()
    return sorted(
        f"{'' if event_id is None else event_id},{name}" for event_id, name in rows
    )
