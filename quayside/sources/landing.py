"""List the files uploaded to the landing zone and read their lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.files import Location
from quayside.functions.quoting import literal
from quayside.operators.discovery import get_latest_uploads, filter_event_files
from quayside.operators.scaling import (
    SORT_INDEX,
    SortedRows,
    sort_with_index,
    join_file_metadata,
)
from quayside.operators.staging import strip_byte_order_mark
from quayside.scratch import Scratch
from quayside.session import configure
from quayside.sources import records

TableReader = Callable[[], DataFrame]

ORDER_BY_ARRIVAL = ("uploaded_at", "object_name")
ORDER_BY_NAME = ("object_name",)
ORDER_BY_UPLOAD = ("uploaded_at", "upload_id")

CSV_SUFFIXES = (".csv", ".csv.gz")

_MODIFIED_UTC = (
    "timestampadd(MICROSECOND, modified_ns DIV 1000, TIMESTAMP_NTZ'1970-01-01')"
)


class LandingSource(Protocol):
    """A source of uploaded files.

    ``order`` lists the :meth:`uploads` columns that define the load order. Files loaded later
    take precedence.
    """

    order: Sequence[str]
    prefix: str

    def uploads(self) -> DataFrame:
        """Return each upload's ``upload_id``, ``object_name``, ``uploaded_at``, ``size_bytes``."""

    def read(self, queue: SortedRows) -> DataFrame:
        """Return ``upload_id``, ``line_no`` and ``line`` for every line of the queued uploads.

        ``queue`` comes from :func:`build_upload_queue`. An unreadable file produces a row with
        the error message in ``damage``, and its lines must be discarded.
        """


def build_upload_queue(
    uploads_df: DataFrame, order: Sequence[str], scratch: Scratch
) -> SortedRows:
    """Sort and materialize the uploads, collecting the statistics used to plan the read."""
    return sort_with_index(
        uploads_df,
        order,
        scratch,
        n_bytes=F.try_sum("size_bytes"),
        largest=F.max("size_bytes"),
        name_bytes=F.sum(F.octet_length("object_name")),
        first_id=F.min("upload_id"),
        last_id=F.max("upload_id"),
    )


class LandingFolder:
    """A landing source for a single file or the files directly under a directory or bucket prefix.

    Hidden files are included. To avoid partial reads, producers should upload with a different
    suffix and then rename. With ``multiline=False`` each line is one record, so an unmatched quote
    corrupts only that line. ``upload_log_df`` is the bucket's optional upload log; its IDs and
    timestamps override those derived from the file listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        prefix: str = "",
        order: Sequence[str] = ORDER_BY_ARRIVAL,
        multiline: bool = True,
        upload_log_df: DataFrame | None = None,
    ):
        self.order = order
        self.prefix = prefix
        self._spark = configure(spark)
        self._location = Location(spark, path)
        self._multiline = multiline
        self._announced = upload_log_df

    def uploads(self) -> DataFrame:
        """List uploads with one non-recursive listing, so other directories are never scanned."""
        if not self._location.exists():
            raise QuaysideError(f"{self._location.absolute()} does not exist")
        prefix_dir = "".join(self.prefix.rpartition("/")[:2])
        uri = f"{self._location.absolute().rstrip('/')}/{prefix_dir}".removesuffix("/")
        listing_df = records.list_files(self._spark, uri).selectExpr(
            f"xxhash64({literal(prefix_dir)}, name, modified_ns, size_bytes) AS upload_id",
            f"concat({literal(prefix_dir)}, name) AS object_name",
            f"{_MODIFIED_UTC} AS uploaded_at",
            "size_bytes",
            "uri",
            "modified_ns",
        )
        return listing_df if self._announced is None else self._as_announced(listing_df)

    def csv_files(self, suffixes: Sequence[str] = CSV_SUFFIXES) -> DataFrame:
        """List the files matching ``suffixes``. A single-file path is returned unfiltered."""
        if self._location.is_file():
            return self.uploads()
        return get_latest_uploads(
            filter_event_files(self.uploads(), self.prefix, suffixes)
        )

    def read(self, queue: SortedRows) -> DataFrame:
        size_stats = queue.measured["n_bytes"] or 0, queue.measured["largest"] or 0
        return records.read_records(queue.rows, *size_stats, self._multiline)

    def _as_announced(self, listing_df: DataFrame) -> DataFrame:
        latest_df = get_latest_uploads(self._announced).select(
            "object_name", F.struct("*").alias("known")
        )
        overrides = {
            name: F.coalesce(f"known.{name}", name) for name in ORDER_BY_UPLOAD
        }
        return (
            listing_df.join(latest_df, "object_name", "left")
            .withColumns(overrides)
            .drop("known")
        )


class FolderContents(NamedTuple):
    """The ``lines`` of readable files, plus the unreadable files and their ``damage`` messages."""

    lines: DataFrame
    damaged: DataFrame
    n_damaged: int


def read_files(
    landing: LandingFolder, scratch: Scratch, suffixes: Sequence[str] = CSV_SUFFIXES
) -> FolderContents:
    """Read a directory's files once, adding ``object_name`` and a ``file_id`` in load order."""
    queue = build_upload_queue(landing.csv_files(suffixes), landing.order, scratch)
    records_df, metrics = scratch.store_measured(
        landing.read(queue), n=F.count("damage")
    )
    files_df = queue.rows.select(
        "upload_id", F.col(SORT_INDEX).alias("file_id"), "object_name"
    )
    errors_df = records_df.filter("damage IS NOT NULL").dropDuplicates(["upload_id"])
    valid_files_df = (
        files_df.join(errors_df, "upload_id", "left_anti") if metrics["n"] else files_df
    )
    corrupt_files_df = files_df.join(errors_df, "upload_id").select(
        "object_name", "damage"
    )
    joined_df = join_file_metadata(
        records_df,
        valid_files_df,
        ["upload_id"],
        queue.n_rows,
        queue.measured["name_bytes"],
    )
    lines_df = joined_df.select("file_id", "object_name", "line_no", "line")
    return FolderContents(
        lines_df, corrupt_files_df, corrupt_files_df.count() if metrics["n"] else 0
    )


def read_feed(
    landing: LandingFolder, table_name: str, scratch: Scratch
) -> FolderContents:
    """Read a directory's CSV files as feed lines, stripping BOMs and adding ``table_name``."""
    contents = read_files(landing, scratch)
    if not contents.n_damaged and contents.lines.isEmpty():
        raise QuaysideError("the folder holds no CSV files")
    lines_df = strip_byte_order_mark(contents.lines).withColumn(
        "table_name", F.lit(table_name)
    )
    return contents._replace(lines=lines_df)


class UploadLog:
    """A landing source backed by two tables: the full upload history and each upload's lines.

    Each table is passed as a reader function, so that every poll sees newly added rows.
    """

    order = ORDER_BY_UPLOAD

    def __init__(self, read_uploads: TableReader, lines: TableReader, prefix: str = ""):
        self.prefix = prefix
        self._uploads = read_uploads
        self._lines = lines

    @classmethod
    def of_lines(cls, lines: TableReader) -> UploadLog:
        """Derive an upload log from a lines table, naming and ordering uploads by ``upload_id``."""

        def read_uploads() -> DataFrame:
            upload_ids_df = lines().select("upload_id").distinct()
            return upload_ids_df.selectExpr(
                "upload_id",
                "string(upload_id) AS object_name",
                "CAST(NULL AS TIMESTAMP_NTZ) AS uploaded_at",
                "CAST(NULL AS BIGINT) AS size_bytes",
            )

        return cls(read_uploads, lines)

    def as_of(self, cutoff: datetime) -> UploadLog:
        """Return a point-in-time view containing only uploads at or before ``cutoff``."""
        cutoff_filter = f"uploaded_at <= {literal(cutoff)}"
        return UploadLog(
            lambda: self._uploads().filter(cutoff_filter), self._lines, self.prefix
        )

    def uploads(self) -> DataFrame:
        return self._uploads()

    def read(self, queue: SortedRows) -> DataFrame:
        """Read the lines of the queued uploads.

        IDs roughly increase over time, so filtering on the ID range lets the scan skip old uploads.
        """
        id_range = queue.measured["first_id"], queue.measured["last_id"]
        lines_df = self._lines().filter(F.col("upload_id").between(*id_range))
        queued_lines_df = join_file_metadata(
            lines_df, queue.rows.select("upload_id"), ["upload_id"], queue.n_rows
        )
        return queued_lines_df.withColumn("damage", F.lit(None).cast("string"))
