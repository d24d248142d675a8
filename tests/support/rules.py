"""Pure-Python reference implementations of the scalar rules, independent of the library's regexes."""

import json
import math
import re
from datetime import date, datetime
from decimal import MAX_EMAX, MIN_EMIN, ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

NULL_TOKENS = {"", "NULL", "null"}
MISSING_VALUE_TOKENS = NULL_TOKENS | {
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
    "NaN",
    "None",
    "n/a",
    "nan",
}
WHITESPACE = " \t\n\r\f\v"
EXACT_DECIMAL_CONTEXT = Context(
    prec=1000, rounding=ROUND_HALF_UP, Emin=MIN_EMIN, Emax=MAX_EMAX
)


def full_match(pattern, text):
    return re.fullmatch(pattern, text, re.ASCII | re.DOTALL)


def read_record(text, start=0):
    """Parse the CSV record at ``start``.

    Return its fields (None if the quoting is malformed) and the offset of the next record.
    """
    fields, pos = [], start
    while True:
        field = []
        if text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos >= len(text):
                    return None, pos
                field.append(text[pos])
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        else:
            while pos < len(text) and not text.startswith((",", "\n", "\r\n"), pos):
                field.append(text[pos])
                pos += 1
        fields.append("".join(field))
        if text.startswith(",", pos):
            pos += 1
            continue
        at_record_end = pos == len(text) or text.startswith(("\n", "\r\n"), pos)
        return (fields if at_record_end else None), (
            text.find("\n", pos) + 1 or len(text)
        )


def split_line(line):
    return read_record(line)[0]


def to_staged_fields(fields, num_columns):
    if fields is None or len(fields) != num_columns:
        return None
    return [None if field in NULL_TOKENS else field for field in fields]


def is_decimal(text):
    return bool(full_match(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text))


def is_number(text):
    return is_decimal(text) or text.lower() in ("inf", "+inf", "-inf")


def to_bigint(text):
    if not is_decimal(text):
        return None
    mantissa, _, exponent = text.lower().partition("e")
    value = Fraction(mantissa) * Fraction(10) ** max(
        -2000, min(2000, int(exponent or 0))
    )
    return int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None


def to_id(text):
    return None if text is None else to_bigint(text.strip(" "))


def is_bad_id(text):
    return text is not None and to_id(text) is None


def to_float(text):
    return (
        float(text) if text is not None and is_number(text.strip(WHITESPACE)) else None
    )


def to_date(text):
    for pattern in (
        r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)(?:[ T].*)?",
        r"(?P<month>\d\d)/(?P<day>\d\d)/(?P<year>\d{4})",
        r"(?P<day>\d\d)-(?P<month>\d\d)-(?P<year>\d{4})",
    ):
        if match := full_match(pattern, (text or "").strip(" ")):
            try:
                return date(
                    **{part: int(digits) for part, digits in match.groupdict().items()}
                )
            except ValueError:
                return None
    return None


def to_timestamp(text):
    try:
        match = full_match(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", text)
        return datetime.fromisoformat(text) if match else None
    except (TypeError, ValueError):
        return None


class JsonValue:
    """A parsed JSON value that compares by value."""

    def __init__(self, value):
        self.value = value
        self.key = self._spell(value)

    @classmethod
    def _spell(cls, value):
        if isinstance(value, dict):
            members = (f"{name!r}:{cls._spell(value[name])}" for name in sorted(value))
            return "{" + ",".join(members) + "}"
        if isinstance(value, list):
            return "[" + ",".join(map(cls._spell, value)) + "]"
        return (
            str(EXACT_DECIMAL_CONTEXT.normalize(value or 0))
            if json_type(value) == "number"
            else repr(value)
        )

    def __eq__(self, other):
        return isinstance(other, JsonValue) and self.key == other.key

    def __hash__(self):
        return hash(self.key)

    def __repr__(self):
        return self.key


def to_json(text):
    try:
        return (
            None
            if text is None
            else JsonValue(json.loads(text, parse_float=Decimal, parse_constant=int))
        )
    except ValueError:
        return None


def json_type(value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def member(document, *path):
    value = document.value if document else None
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def as_decimal(value):
    if json_type(value) == "number" or (
        isinstance(value, str) and full_match(r"-?\d+(\.\d+)?", value)
    ):
        return Decimal(value)
    return None


def as_float(value):
    number = as_decimal(value)
    return None if number is None or math.isinf(float(number)) else float(number)


def as_integer(value):
    number = as_decimal(value)
    if number is None:
        return None
    rounded = int(number.to_integral_value(ROUND_HALF_UP))
    return rounded if -(2**63) <= rounded < 2**63 else None


def cents(amount):
    return int(
        EXACT_DECIMAL_CONTEXT.to_integral_value(
            EXACT_DECIMAL_CONTEXT.multiply(Decimal(repr(amount)), 100)
        )
    )


def profile_column(values):
    """Return the eight profile counters for a column's non-null values."""
    texts = [value.strip(WHITESPACE) for value in values if value is not None]

    def is_timestamp(text):
        match = full_match(
            r"(\d{4}-\d\d-\d\d)(?:[ T](\d\d:\d\d:\d\d)(?:\.\d+)?)?", text
        )
        return match and to_timestamp(f"{match[1]}T{match[2] or '00:00:00'}")

    predicates = (
        lambda text: True,
        lambda text: text.startswith(("{", "[")) and to_json(text),
        lambda text: full_match(r"\d{4}-\d\d-\d\d", text),
        lambda text: full_match(r"\d\d/\d\d/\d{4}", text),
        lambda text: full_match(r"\d\d-\d\d-\d{4}", text),
        is_timestamp,
        is_number,
        lambda text: to_bigint(text) is not None,
    )
    return tuple(
        sum(bool(predicate(text)) for text in texts) for predicate in predicates
    )


def column_type(values):
    n, n_json, n_iso, n_us, n_eu, n_timestamp, n_number, n_integer = profile_column(
        values
    )
    if n == 0:
        return "VARCHAR"
    if 5 * n_json >= 4 * n:
        return "VARIANT"
    if 5 * max(n_iso, n_us, n_eu) >= 4 * n or n_timestamp == n:
        return "DATE"
    return "INTEGER" if n_integer == n else "FLOAT" if n_number == n else "VARCHAR"


CONVERTERS = {
    "INTEGER": to_id,
    "FLOAT": to_float,
    "DATE": to_date,
    "VARIANT": to_json,
    "VARCHAR": lambda text: text,
}
