"""Streaming reader for files containing a single, arbitrarily long JSON array of names."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterable, Iterator
from io import TextIOWrapper
from itertools import batched
from typing import TextIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from quayside.sources.records import resolve_uri

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_CHARS = 1 << 20

# An element that is still incomplete beyond this length is treated as corrupt.
MAX_ELEMENT_CHARS = 64 << 20

_NAMES_SCHEMA = pa.schema(
    {"ledger_id": pa.int64(), "object_name": pa.string(), "damage": pa.string()}
)
_WHITE_SPACE = re.compile(r"[ \t\r\n]*")
_AFTER_ELEMENT = re.compile(r"[ \t\r\n]*([,\]])")


def read_names(files_df: DataFrame) -> DataFrame:
    """Return one ``object_name`` row per string in the array at each ``ledger_id``'s ``uri``.

    Each file ends with a sentinel row with a null name. Its ``damage`` is null if the file is
    missing or is exactly one strictly valid JSON array. Otherwise it holds the error message, and
    the file's names must be discarded.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch.to_pylist())
        rows = (
            (file["ledger_id"], *row)
            for file in files
            for row in _read_name_list(file["uri"])
        )
        for chunk in batched(rows, 10_000):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=_NAMES_SCHEMA)

    partitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism
    )
    return partitioned_df.mapInArrow(
        read_partition, "ledger_id bigint, object_name string, damage string"
    )


def _read_name_list(uri: str) -> Iterator[tuple[str | None, str | None]]:
    filesystem, path = resolve_uri(uri)
    error_message = None
    try:
        with TextIOWrapper(
            filesystem.open_input_file(path), "utf-8", newline=""
        ) as stream:
            for element in _JsonArrayScanner(stream).elements():
                if isinstance(element, str):
                    yield element.encode(errors="replace").decode(), None
    except FileNotFoundError:
        pass
    except (OSError, ValueError, RecursionError) as error:
        error_message = str(error)
    yield None, error_message


class _JsonArrayScanner:
    def __init__(self, stream: TextIO):
        self._stream, self._text, self._at = stream, "", 0
        # NaN and Infinity are invalid JSON, and int() rejects them. Numeric values are unused.
        self._decoder = json.JSONDecoder(
            parse_constant=int, parse_int=len, parse_float=len
        )

    def elements(self) -> Iterator[object]:
        if self._peek() != "[":
            raise ValueError("the document is no array")
        self._at += 1
        is_closed = self._peek() == "]"
        self._at += is_closed
        while not is_closed:
            element, is_closed = self._element()
            yield element
        if self._peek():
            raise ValueError("text follows the array")

    def _element(self) -> tuple[object, bool]:
        """Parse the next element and return it with a flag indicating the end of the array.

        An element is complete only once the following comma or bracket has been read.
        """
        self._peek()
        while True:
            try:
                element, end = self._decoder.raw_decode(self._text, self._at)
                if delimiter_match := _AFTER_ELEMENT.match(self._text, end):
                    self._at = delimiter_match.end()
                    return element, delimiter_match[1] == "]"
            except json.JSONDecodeError:
                pass
            if len(self._text) - self._at > MAX_ELEMENT_CHARS or not self._read_more():
                raise ValueError("the array is cut off or holds what is no JSON")

    def _peek(self) -> str:
        """Skip whitespace and peek at the next character. Return an empty string at EOF."""
        while True:
            self._at = _WHITE_SPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_more():
                return self._text[self._at : self._at + 1]

    def _read_more(self) -> bool:
        chunk = self._stream.read(CHUNK_CHARS)
        self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)
