"""List files and split them into CSV records on the executors.

Spark's built-in readers are unsuitable for a landing directory. They skip empty files and names
starting with ``_`` or ``.``, fail on names containing a colon, fail the whole job on one
unreadable file, and cannot split files with multiline records. Instead, tasks open files by URI
and stream them in bounded chunks. Parsing records into fields is still done by Spark.
"""

from __future__ import annotations

import gzip
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from io import BufferedReader
from itertools import batched
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Uncompressed files larger than this are split across multiple tasks.
SPLIT_BYTES = 64 << 20
PIECE_BYTES = 1 << 20
MIN_TASK_BYTES = 1 << 20

# A longer record fails the whole file, as it almost certainly indicates an unclosed quote.
MAX_RECORD_BYTES = 128 << 20

EMPTY_FILE_ERROR = "the file is empty"
UNDECODABLE_FILE_ERROR = "the file cannot be decompressed or decoded"

_RECORDS_SCHEMA = pa.schema(
    {
        "upload_id": pa.int64(),
        "line_no": pa.int64(),
        "line": pa.string(),
        "damage": pa.string(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"read": pa.bool_(), "n": pa.int64(), "open": pa.bool_()})
_QUOTED_FIELD = rb'"[^"]*+(?:""[^"]*+)*+"'

# Matches a record and its newline. The second alternative consumes the rest on an unclosed quote.
_RECORD_PATTERN = re.compile(
    rb'((?:%b,|(?!")[^,\n]*+,)*+(?:%b|(?!"))[^\n]*+\n)|.+'
    % (_QUOTED_FIELD, _QUOTED_FIELD),
    re.DOTALL,
)
_LINE_PATTERN = re.compile(rb"([^\n]*+\n)|.+", re.DOTALL)


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List a file or a directory's files as ``name``, ``uri``, ``modified_ns`` and ``size_bytes``.

    The listing is non-recursive and runs in one task, so names are never collected to the driver.
    """

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_uri(uri)
        path_info = filesystem.get_file_info(path)
        is_dir = path_info.type == fs.FileType.Directory
        listing = (
            filesystem.get_file_info(fs.FileSelector(path)) if is_dir else [path_info]
        )
        for _ in _iter_rows(batches):
            for entries in batched(
                (entry for entry in listing if entry.is_file), 10_000
            ):
                yield pa.record_batch(
                    {
                        "name": [entry.base_name for entry in entries],
                        "uri": [
                            f"{uri}/{entry.base_name}" if is_dir else uri
                            for entry in entries
                        ],
                        "modified_ns": [entry.mtime_ns for entry in entries],
                        "size_bytes": [entry.size for entry in entries],
                    }
                )

    schema = "name string, uri string, modified_ns bigint, size_bytes bigint"
    return spark.range(0, 1, 1, 1).mapInArrow(list_entries, schema)


def read_records(
    files_df: DataFrame, n_bytes: int, largest: int, multiline: bool
) -> DataFrame:
    """Read the listed files into one row per record, with ``upload_id``, ``line_no`` and ``line``.

    Quoted fields may contain line breaks if ``multiline`` is set, and always in ``.gz`` files. A
    file that cannot be fully read also produces a row with the error message in ``damage``, and
    its other rows must be discarded.
    """
    files_df = files_df.select("upload_id", "uri", "modified_ns", "size_bytes")
    should_split = (F.col("size_bytes") > SPLIT_BYTES) & ~F.col("uri").endswith(".gz")
    splits_df = files_df.filter(~should_split).selectExpr(
        "*", "0L AS start", "size_bytes AS end", "false AS in_quotes", "1L AS line_no"
    )
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_bytes // SPLIT_BYTES, min(n_bytes // MIN_TASK_BYTES + 1, parallelism)
    )
    if largest > SPLIT_BYTES:
        splits_df = splits_df.unionByName(
            _plan_splits(files_df.filter(should_split), n_partitions, multiline)
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for split in _iter_rows(batches):
            for record_batch in _read_split(split, multiline):
                buffer.append(record_batch)
                buffered_bytes += record_batch.nbytes
                if buffered_bytes >= PIECE_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    partitioned_df = (
        splits_df.repartition(n_partitions)
        if n_partitions > 1
        else splits_df.coalesce(1)
    )
    return partitioned_df.mapInArrow(
        read_partition, "upload_id bigint, line_no bigint, line string, damage string"
    )


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a filesystem and path."""
    scheme, host, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}/"
    )
    return filesystem, root.rstrip("/") + path


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _plan_splits(files_df: DataFrame, n_partitions: int, multiline: bool) -> DataFrame:
    """Split files into byte ranges, each with its first record number and initial quote state.

    Neither can be determined from a split alone. Splits are first scanned speculatively in
    parallel, once for each initial quote state, and the results are then resolved sequentially
    from the start of each file. Splits that follow an unreadable one get a ``line_no`` of 0.
    """

    def scan_both_quote_states(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in _iter_rows(batches):
            outcomes = [
                _scan_split(split, in_quotes, multiline)
                for in_quotes in (False, multiline)
            ]
            outcomes_array = pa.array([outcomes], pa.list_(_SCAN_RESULT_TYPE))
            yield pa.RecordBatch.from_pylist([split]).append_column(
                "outcomes", outcomes_array
            )

    def resolve_start_states(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in _iter_rows(batches):
            if split["start"] == 0:
                in_quotes, line_no = False, 1
            outcome = split.pop("outcomes")[in_quotes]
            yield pa.RecordBatch.from_pylist(
                [split | {"in_quotes": in_quotes, "line_no": line_no}]
            )
            in_quotes = outcome["open"]
            line_no = line_no + outcome["n"] if line_no and outcome["read"] else 0

    ranges_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, size_bytes - 1, {SPLIT_BYTES}L)) AS start"
    ).selectExpr("*", f"least(start + {SPLIT_BYTES}, size_bytes) AS end")
    ranges_ddl = ", ".join(map(" ".join, ranges_df.dtypes))
    outcomes_ddl = "outcomes array<struct<read: boolean, n: bigint, open: boolean>>"
    return (
        ranges_df.repartition(n_partitions)
        .mapInArrow(scan_both_quote_states, f"{ranges_ddl}, {outcomes_ddl}")
        .repartition("upload_id")
        .sortWithinPartitions("upload_id", "start")
        .mapInArrow(
            resolve_start_states, f"{ranges_ddl}, in_quotes boolean, line_no bigint"
        )
    )


def _scan_split(split: dict, in_quotes: bool, multiline: bool) -> dict:
    """Count the records that start in a split and report whether it ends inside quotes."""
    n_records = 0
    try:
        with _open_split(split) as stream:
            for chunk in _iter_chunks(stream, split["end"]):
                records = (_RECORD_PATTERN if multiline else _LINE_PATTERN).findall(
                    b'"' * in_quotes + chunk
                )
                n_records, in_quotes = (
                    n_records + len(records) - in_quotes,
                    not records[-1],
                )
    except OSError:
        return {"read": False, "n": 0, "open": False}
    return {"read": True, "n": n_records, "open": in_quotes}


def _read_split(split: dict, multiline: bool) -> Iterator[pa.RecordBatch]:
    line_no = split["line_no"]
    error_message = None if split["size_bytes"] else EMPTY_FILE_ERROR
    try:
        if not line_no:
            raise OSError("an earlier part could not be read")
        for records in _iter_records(split, multiline):
            lines = pc.replace_substring_regex(
                pa.array(records).cast(pa.string()), r"\r?\n\z", ""
            )
            line_numbers = np.arange(line_no, line_no + len(lines))
            upload_ids = np.full(len(lines), split["upload_id"])
            null_errors = pa.nulls(len(lines), pa.string())
            yield pa.record_batch(
                [upload_ids, line_numbers, lines, null_errors], schema=_RECORDS_SCHEMA
            )
            line_no += len(lines)
    except (EOFError, gzip.BadGzipFile, zlib.error, pa.ArrowInvalid):
        error_message = UNDECODABLE_FILE_ERROR
    except OSError as error:
        error_message = f"the file cannot be read: {error}"
    if error_message:
        error_row = {"upload_id": split["upload_id"], "damage": error_message}
        yield pa.RecordBatch.from_pylist([error_row], _RECORDS_SCHEMA)


def _iter_records(split: dict, multiline: bool) -> Iterator[list[bytes]]:
    """Yield batches of the records that start in a split. The last may extend as far as EOF."""
    is_gzip = split["uri"].endswith(".gz")
    pattern = _RECORD_PATTERN if multiline or is_gzip else _LINE_PATTERN
    with _open_split(split) as raw_stream:
        stream, end = (
            (gzip.GzipFile(fileobj=raw_stream), sys.maxsize)
            if is_gzip
            else (raw_stream, split["end"])
        )
        if split["in_quotes"]:
            _read_rest_of_record(stream)
        for chunk in _iter_chunks(stream, end):
            records = pattern.findall(chunk)
            if not records[-1]:
                records[-1] = chunk[sum(map(len, records)) :] + _read_rest_of_record(
                    stream
                )
            yield records


@contextmanager
def _open_split(split: dict) -> Iterator[BinaryIO]:
    """Open the file at the first line that starts in the split.

    Raises ``OSError`` on exit if the file has changed since it was listed.
    """
    filesystem, path = resolve_uri(split["uri"])
    with BufferedReader(filesystem.open_input_file(path), PIECE_BYTES) as stream:
        if split["start"]:
            stream.seek(split["start"] - 1)
            _read_line(stream)
        yield stream
    file_info = filesystem.get_file_info(path)
    if (
        file_info.size != split["size_bytes"]
        or abs(file_info.mtime_ns - split["modified_ns"]) >= 10**9
    ):
        raise OSError("it has changed since it was listed")


def _iter_chunks(stream: BinaryIO, end: int) -> Iterator[bytes]:
    """Yield chunks of complete lines, through the last line that starts before ``end``."""
    while (remaining := end - stream.tell()) > 0 and (
        chunk := stream.read(min(remaining, PIECE_BYTES))
    ):
        yield chunk if chunk.endswith(b"\n") else chunk + _read_line(stream)


def _read_rest_of_record(stream: BinaryIO) -> bytes:
    """Read the remaining lines of a record, starting from inside a quoted field."""
    remainder = bytearray()
    while line := _read_line(stream, len(remainder)):
        remainder += line
        if _RECORD_PATTERN.match(b'"' + line)[1]:
            break
    return bytes(remainder)


def _read_line(stream: BinaryIO, bytes_read: int = 0) -> bytes:
    line = stream.readline(MAX_RECORD_BYTES + 1)
    if bytes_read + len(line) > MAX_RECORD_BYTES:
        raise OSError(f"a record is longer than {MAX_RECORD_BYTES} bytes")
    return line
