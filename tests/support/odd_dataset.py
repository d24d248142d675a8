"""A small dataset in which nearly every row is an edge case.

All data is synthetic, including the corrupted lines, JSON and archives.
"""

import gzip
import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.sources.dataset import SCHEMAS
from tests.support.models.view_requests import FILTERS

HEADER = "id,name,country,event_type,event_date,event_metadata"

VALID_IDS = [
    "1",
    "1",
    "1",
    " 7 ",
    "007",
    "7.0",
    "0.7e1",
    "+7",
    "70E-1",
    "-3",
    "0",
    "-0.0",
    "0e999",
    "1e1",
    "12.",
    "9007199254740993",
    "9007199254740993.000",
    "9223372036854775807",
    "-9223372036854775808",
    None,
    None,
]
INVALID_IDS = [
    "7.5",
    "5d",
    "abc",
    " ",
    "1,000",
    "9223372036854775808",
    "1e19",
    "1e-1",
    "\t7",
    "NaN",
    "inf",
    "0x10",
    "٧",
    "7.00000000000000000000000000000000000000001",
    "1e99999999999",
    "e5",
    ".",
]
DATES = [
    "2025-01-01",
    "2025-01-31",
    "2025-02-22",
    "2025-02-21",
    "2025-02-28 23:59:59",
    "2025-02-18Tanything",
    " 2025-02-25 ",
    "02/03/2025",
    "02-03-2025",
    "2024-02-29",
    "1970-01-01",
    "2026-01-01",
    "1582-10-10",
    "2025-02-29",
    "13/01/2025",
    "31-04-2025",
    "2025-1-5",
    "20250105",
    "2025-01-05x",
    "0000-01-01",
    "01/02/2025 10:00",
    "junk",
    None,
]
JSON_FIELD_VALUES = [
    "1",
    "2",
    "3",
    "1000",
    "45",
    "30",
    "30.25",
    "100",
    "100.01",
    "2.5",
    "-2.5",
    "1.005",
    "2.675",
    "0.125",
    "1e2",
    "1.5E3",
    "3000000001",
    "9223372036854775807",
    "9223372036854775807.5",
    "1e19",
    '"12"',
    '"100.5"',
    '"-0.5"',
    '"007"',
    '"1e3"',
    '" 5"',
    '"5\\n"',
    '"+5"',
    '"5."',
    '"NaN"',
    '"guest"',
    '""',
    "null",
    "true",
    "[1]",
    '{"value": 1}',
]
JSON_DOCUMENTS = [
    None,
    "null",
    "7",
    '"text"',
    "true",
    "[]",
    "{}",
    ' {"user_id": 1} ',
    '[{"user_id": 1}]',
    '{"User_ID": 5}',
    '{"user_id": 1, "user_id": 2}',
    '{"\\u0075ser_id": 3}',
    '{"amount": 100.0}',
    '{"amount":1e2}',
    '{"amount": 100}',
    '{"a": 1, "b": 12000000}',
    '{"b": 1.2e7, "a": 1.0}',
    '{"n": 0.00000015}',
    '{"n": 1.5e-7}',
    '{"s": "1.0E7}"}',
    '{"a.b": 1, "a": {"b": "x:1", "": [[1, "2"], [null], []]}, "k9": -1, "q\\"": "é😀"}',
    '{"deep": ' * 30 + "1" + "}" * 30,
    '{"user_id": 1',
    '{"user_id": 1} x',
    '{"user_id": 1}}',
    '{"user_id": 1}]',
    "[1],",
    "1, 2",
    '1, "v": 2',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    " ",
    "user_id=1",
]
NAMES = [
    "Ada",
    "Ada",
    "ada",
    "Ada ",
    "O'Neil, Bo",
    'Cy "C" D',
    "back\\slash",
    "Zo\u00eb",
    "Zoe\u0308",
    "NA",
    "Null",
    None,
]
COUNTRIES = ["DE", "DE", "de", " DE", "US", "FR", "NA", None]
EVENT_TYPES = [
    "signup",
    "signup",
    "purchase",
    "purchase",
    "purchase",
    "signup ",
    "Signup",
    None,
]
MALFORMED_LINES = [
    "",
    "",
    " ",
    ",,,,,",
    ",,,,",
    ",,,,,,",
    '"',
    '""',
    '1,"open,DE,signup,,',
    '1,"a"b,DE,signup,,',
    '1,"a" ,DE,signup,,',
    '2,a"b,DE,signup,,',
    '3, "a,DE,signup,,',
    '4,"a\\",DE,signup,,',
    '5,"""",DE,signup,,"x""',
    "x,too,few",
    '"NULL","null","",Null,NA,',
]
HEADERS = [
    HEADER,
    HEADER,
    HEADER,
    "\ufeff" + HEADER,
    "\ufeff\ufeff" + HEADER,
    "\ufeff",
    HEADER.upper().replace(",", ", "),
    '\ufeff"id"' + HEADER[2:],
    "id,country,name,event_type,event_date,event_metadata",
    HEADER + ",extra",
    "id,id,country,event_type,event_date,event_metadata",
    '"id,name',
    "",
    "5,Ada,DE,signup,2025-01-01,{}",
    None,
]
FEED_VALUES = {
    "key": ["1", "2", "3", "007", "3.0", " 4 ", "1e1", ""],
    "whole": ["1", "2024", "007", "1.0", "1e3", "\t5", "NA", "None"],
    "number": [
        "1.5",
        "-0.0",
        "0",
        ".5",
        "inf",
        "-INF",
        "+Inf",
        "1e-3",
        " 2.50 ",
        "2.5",
        "1e30",
        "n/a",
    ],
    "date": [
        "2025-01-01",
        "2025-01-02",
        " 2025-01-03",
        "2025-02-30",
        "01/02/2025",
        "#N/A",
    ],
    "time": ["2025-01-01 10:00:00", "2025-01-01T23:59:59.123456789", "2025-01-02"],
    "json": ['{"a": 1}', "[]", ' {"a": [1, "x,y"]}', "[1]", "{}", '{"a": 1} x', "<NA>"],
    "text": [
        "x",
        "é",
        "😀",
        "\uffff",
        "5d",
        "infinity",
        "2025-01-01 24:00:00",
        "1,5",
        '"q"',
        " ",
        "31-12-2024",
        "7",
    ],
    "empty": ["", "NULL", "nan"],
}
FEEDS = {
    "orders": [
        ("id", "key"),
        ("größe", "number"),
        ("Day", "date"),
        ("payload", "json"),
        ("line", "text"),
    ],
    "Orders": [("n", "whole"), ("at", "time"), ("fax", "empty")],
    "odd name; `x`": [
        ("a, b", "text"),
        ("", "whole"),
        ("dup", "date"),
        ("DUP", "number"),
        ("_load_id", "json"),
    ],
    "single": [("only.`one`", "key")],
}
OBJECT_NAMES = [
    *(f"batch_{number}.csv" for number in range(14)),
    "_hidden.csv",
    ".csv",
    "a b:c*[1]%20.csv",
    "b\u00fcro.csv",
    "bu\u0308ro.csv",
    "Batch_1.csv",
    "upper.CSV",
    "x.csv.gz",
    "x.csv ",
    "archive/a.csv",
    "archive/2024/b.csv",
    "archive/",
    "archive//c.csv",
    "archive",
    "logs/run.json",
    "metadata/x.csv",
]
QUERY_TAGS = [
    "event_etl",
    "event_etl",
    "event_etl",
    "EVENT_ETL",
    "event_etl ",
    "",
    None,
]
SQL_STATEMENTS = [
    "SELECT 1",
    "\n\t select 2",
    "\x0bMerge into t",
    "(select 3)",
    "/* c */ select",
    "éa",
    "copy2",
    "",
    None,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
}


def write_dataset(folder, **tables):
    """Write each table to Parquet from a list of tuples. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in map(str.split, ddl.split(","))
            }
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def csv_line(fields, quote_all=False):
    def format_field(field):
        needs_quotes = quote_all or any(character in field for character in ',"\n')
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join(format_field(field or "") for field in fields)


class EdgeCaseDataset:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, folder):
        tables = {name: list(getattr(self, name)()) for name in sorted(SCHEMAS)}
        for rows in tables.values():
            self.random.shuffle(rows)
        return write_dataset(folder, **tables)

    def time(self):
        offset = self.pick(
            [
                0,
                0,
                1,
                60_000_000,
                299_999_999,
                300_000_000,
                450_000_000,
                3_600_000_000,
                -1,
            ]
        )
        return datetime(2025, 2, self.pick([11, 22, 26, 27, 27, 28])) + timedelta(
            microseconds=offset
        )

    def document(self):
        if self.random.random() < 0.35:
            return self.pick(JSON_DOCUMENTS)
        names = self.random.sample(
            ["user_id", "session_duration", "amount"], self.pick([2, 3, 3])
        )
        json_fields = [
            f'"{name}": {self.pick(JSON_FIELD_VALUES[: self.pick([3, 14, 99, 99])])}'
            for name in names
        ]
        return (
            "{" + ", ".join(json_fields + self.pick([[], ['"channel": "web"']])) + "}"
        )

    def event_texts(self, id_pool, bad=False):
        event_id = self.pick(INVALID_IDS) if bad else self.pick(id_pool)
        return (
            event_id,
            self.pick(NAMES),
            self.pick(COUNTRIES),
            self.pick(EVENT_TYPES),
            self.pick(DATES),
            self.document(),
        )

    def batch(self, batch_no):
        """Generate the rows of one file or load. IDs overlap with many or only adjacent batches."""
        id_pool = VALID_IDS + [str(self.random.randrange(60)) for _ in range(20)]
        if batch_no % 10 >= 4:
            id_pool = [str(100 + batch_no), str(101 + batch_no), None]
        rows = [self.event_texts(id_pool) for _ in range(self.random.randrange(14))]
        rows += [self.event_texts(id_pool, bad=True)] * (batch_no % 7 == 3)
        resent_row = (
            "500",
            "Ada",
            "DE",
            "signup",
            "2025-01-01",
            self.pick(JSON_DOCUMENTS[12:19]),
        )
        return rows + rows[:1] + [resent_row] * (batch_no % 10 < 4)

    def event_lines(self):
        previous_files = []
        for batch_no in range(60):
            lines = [
                csv_line(row, quote_all=batch_no % 5 == 0)
                for row in self.batch(batch_no)
            ]
            lines += self.random.sample(MALFORMED_LINES, batch_no % 4)
            self.random.shuffle(lines)
            if batch_no % 6 == 5:
                earlier = self.pick(previous_files)
                lines = self.pick(
                    [earlier, ["", *earlier, ""], earlier[::-1], earlier + earlier]
                )
            previous_files.append(lines)
            numbered_lines = enumerate([self.pick(HEADERS), *lines], 1)
            yield from (
                (batch_no - 3, line_no, line)
                for line_no, line in numbered_lines
                if line is not None
            )

    def bucket_uploads(self):
        for upload_id in range(-2, 66):
            yield upload_id, self.pick(OBJECT_NAMES), self.time(), self.pick(
                [None, 0, 10, 2**40]
            )

    def processed_files(self):
        return [(name,) for name in [*OBJECT_NAMES[::3], "gone.csv"]]

    def staging_events(self):
        for batch_no in range(40):
            for line_no, row in enumerate(self.batch(batch_no), 2):
                yield batch_no * 1_000_003 - 5, line_no, self.time(), *row

    def parent_events(self):
        dates = [
            None,
            date(1970, 1, 1),
            *(date(2025, 1, day) for day in (1, 4, 5, 8, 9, 31)),
        ]
        dates += [
            date(2024, 12, 31),
            date(2025, 2, 1),
            date(2025, 2, 21),
            date(2025, 2, 22),
            date(2026, 1, 1),
        ]
        ids = [
            None,
            None,
            1,
            7,
            9007199254740992,
            9007199254740993,
            *range(20, 50),
            *range(1000, 1100),
        ]
        rows = [
            (
                self.pick(ids),
                *self.event_texts([None])[1:4],
                self.pick(dates),
                self.document(),
            )
            for _ in range(400)
        ]
        rows += [
            (500, "Ada", "DE", "signup", date(2025, 1, 1), document)
            for document in JSON_DOCUMENTS
        ]
        return rows + rows[:20] + [(2000, None, None, None, None, None)] * 2

    def events(self):
        for i in range(200):
            props = self.pick(
                [f'{{"k": {self.pick(JSON_FIELD_VALUES)}}}'] * 4
                + ['{"K": 99}', '{"k": 99} x', "[99]", None]
            )
            yield i // 2, self.time(), self.pick([1, None]), self.pick(
                EVENT_TYPES
            ), 1.5, props

    def feed_lines(self):
        for table, schema in FEEDS.items():
            yield 0, table, 1, self.pick(['"never closed', ""])
            for file_id in range(8):
                columns = list(schema)
                if file_id > 3:
                    columns = self.random.sample(
                        [*schema, ("new", "whole")], len(schema)
                    )
                    columns[0] = (
                        columns[0][0].swapcase(),
                        self.pick(list(FEED_VALUES)),
                    )
                if file_id:
                    yield file_id, table, 1, csv_line(name for name, _ in columns)
                for line_no in range(2, 2 if file_id == 3 else self.pick([7, 12, 17])):
                    line = csv_line(self.pick(FEED_VALUES[kind]) for _, kind in columns)
                    yield (
                        file_id,
                        table,
                        line_no,
                        self.pick(
                            [line] * 9 + ["", line + ",x", line[: len(line) // 2]]
                        ),
                    )
        yield 1, "headless", 2, "1,2"

    def stage_files(self):
        for batch_no in range(12):
            records = [csv_line(row) for row in self.batch(batch_no)] + [
                '9,"two\nlines","cr\r\nlf",lone\rcr,,"{\n}"'
            ]
            records += self.random.sample(MALFORMED_LINES, 3)
            self.random.shuffle(records)
            header = self.pick(
                [HEADER, HEADER, "", '"multi\nline",header', "\ufeff" + HEADER]
            )
            content = (
                self.pick(["\n", "\r\n"]).join([header, *records])
                + self.pick(["", "\n", "\r\n", "\r"])
            ).encode()
            yield (
                f"b\u00fcro {batch_no}.csv.gz",
                gzip.compress(content[:100]) + gzip.compress(content[100:]),
            )
        valid_csv = f"{HEADER}\n1,a,b,c,d,e\n".encode()
        yield "cut.csv.gz", gzip.compress(valid_csv * 50)[:-5]
        yield "checksum.csv.gz", gzip.compress(valid_csv)[:-8] + bytes(8)
        yield "trailing.csv.gz", gzip.compress(valid_csv) + b"junk"
        yield "latin.csv.gz", gzip.compress(valid_csv + b"\xe9")
        yield "plain.csv.gz", valid_csv
        yield "empty.csv.gz", b""

    def landed_files(self):
        generator = EdgeCaseDataset(seed=3)
        prefixes = ["", "", "partner", "partner/", "archive/", "archive/logs/", "logs/"]
        for batch_no in range(40):
            records = [
                *map(csv_line, generator.batch(batch_no)),
                *generator.random.sample(MALFORMED_LINES, 2),
            ]
            records += [f'{batch_no},"two\n\n1,a,b,c,d,e",DE,,,"{{\r\n""amount"": 1}}"']
            generator.random.shuffle(records)
            content = generator.pick(["\n", "\r\n"]).join([HEADER, *records]).encode()
            content = generator.pick(
                [content] * 9 + [b"", HEADER.encode(), content + b"\xe9"]
            )
            yield -batch_no, generator.pick(prefixes) + generator.pick(
                OBJECT_NAMES[10:]
            ), generator.time(), content

    def ledger_documents(self):
        full_ledger = json.dumps(
            [*OBJECT_NAMES, "a.csv", "a.csv", '"],\\', ""], indent=2
        )
        valid = [
            None,
            "[]",
            " [ ]\n",
            full_ledger,
            '["a.csv", 1e5, null, ["b"], {"c": 1}, "\\u00e9"]',
        ]
        invalid = [
            "",
            full_ledger[:-1],
            full_ledger[:40],
            '["e",]',
            '["f"] x',
            '["g"][]',
            '{"h": []}',
            "null",
        ]
        invalid += ['["i", NaN]', '["j" "k"]', "['l']", '["m\n"]', "\ufeff[]", "[01]"]
        return enumerate([*invalid, *valid, "[1]", full_ledger])

    def query_history(self):
        for query_id in range(300):
            yield (
                query_id,
                self.pick(SQL_STATEMENTS),
                self.pick(QUERY_TAGS),
                self.time(),
                self.pick([None, 0, 300, 1500, query_id]),
            )
        yield 300, "SELECT 0", None, datetime(2025, 3, 9, 2, 30), 0
        yield 301, "SELECT NULL", "event_etl", datetime(1969, 12, 31, 23, 59, 59), None

    def run_logs(self):
        bodies = ["", "[]", "null", "{}"]
        for _ in range(260):
            started_at = self.time()
            counts = [
                self.pick([5, 70, 900, 900, 5.0, "5", None, True, 2**63])
                for _ in range(3)
            ]
            log = {
                "file": self.pick(OBJECT_NAMES[: self.pick([2, 99])]),
                "status": self.pick(
                    [
                        "success",
                        "success",
                        "error",
                        "error",
                        "error",
                        "Error",
                        "pending",
                    ]
                ),
                "started_at": started_at.isoformat(),
                "completed_at": (
                    started_at
                    + timedelta(seconds=self.pick([0, 1.5, 60, 60, 4000, -1]))
                ).isoformat(),
                "error": self.pick([None, "locked", "Locked", "é", "", 5]),
                "etl_result": {
                    "rows_staged": counts[0],
                    "merge_result": self.pick(
                        [{"merge_result": counts[1], "total_rows": counts[2]}] * 5 + [3]
                    ),
                    "duration_seconds": self.pick([1.5, 2, 1e-7, "3", None]),
                },
            }
            if self.random.random() < 0.15:
                invalid_timestamps = [
                    "2025-02-30T00:00:00",
                    "2025-02-01 00:00:00",
                    "2025-02-01T00:00:00Z",
                    "2025-02-01T00:00:60",
                ]
                edge_case_values = [
                    *invalid_timestamps,
                    "2025-02-01T00:00:00.1234567",
                    "2025-02-01T00:00:00.5",
                    None,
                    5,
                ]
                log[self.pick(list(log))] = self.pick(edge_case_values)
            body = json.dumps(log, indent=2)
            bodies += self.pick(
                [[body]] * 12
                + [[body, body], [body, body + "\n"], [body[:-9]], [body + body]]
            )
        return enumerate(bodies, 1000)

    def view_requests(self):
        names = [
            "low",
            "LOW",
            "Middle",
            "middle",
            "high",
            "top",
            "parent_events",
            "no name",
        ]
        filters = [*FILTERS, *FILTERS, None, "id >", "id = 1; DROP VIEW low"]
        for request_id in range(30):
            command = self.pick(["create"] * 9 + ["drop", "CREATE"])
            view = self.pick(names), self.pick([None, None, *names]), self.pick(filters)
            yield request_id, self.time(), command, *view, self.pick(
                [True, True, False]
            )
