"""List the contents of the landing area and find the files that still need to be loaded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.scaling import enable_skew_join

# Bucket folders reserved for the watcher's own metadata and logs.
RESERVED_FOLDERS = ("metadata/", "logs/")


def filter_event_files(
    uploads: DataFrame, prefix: str = "", suffixes: Sequence[str] = (".csv",)
) -> DataFrame:
    """Keep uploads that are CSV files directly under the prefix. Matching is case-sensitive."""
    name = F.col("object_name")
    is_csv = reduce(or_, map(name.endswith, suffixes))
    is_reserved = reduce(or_, map(name.startswith, RESERVED_FOLDERS))
    is_nested = F.locate("/", name, len(prefix) + 1) > 0
    return uploads.filter(is_csv & name.startswith(prefix) & ~is_nested & ~is_reserved)


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each object name, with all of its columns."""
    value_columns = [name for name in uploads.columns if name != "object_name"]
    latest = F.max_by(
        F.struct(*value_columns), F.struct("uploaded_at", "upload_id")
    ).alias("newest")
    return uploads.groupBy("object_name").agg(latest).select("object_name", "newest.*")


def list_entries(uploads: DataFrame, prefixes: Sequence[str] = ("",)) -> DataFrame:
    """List each prefix one level deep, aggregating nested objects by folder."""
    is_folder = F.col("slash") > 0
    entry = F.when(is_folder, F.left("object_name", "slash")).otherwise(
        F.col("object_name")
    )
    return (
        get_latest_uploads(uploads)
        .withColumn("prefix", F.explode(F.lit(list(prefixes))))
        .filter(F.startswith("object_name", "prefix"))
        .withColumn(
            "slash", F.position(F.lit("/"), "object_name", F.length("prefix") + 1)
        )
        .groupBy("prefix", entry.alias("entry"), is_folder.alias("is_folder"))
        .agg(
            F.count("*").alias("n_objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("uploaded_at").alias("last_modified"),
        )
    )


def filter_not_in_ledger(uploads: DataFrame, ledger: DataFrame) -> DataFrame:
    return uploads.join(ledger.select("object_name"), "object_name", "left_anti")


def filter_in_ledger(uploads: DataFrame, ledger: DataFrame) -> DataFrame:
    return uploads.join(ledger.select("object_name"), "object_name", "left_semi")


def new_files(uploads: DataFrame, ledger: DataFrame, prefix: str = "") -> DataFrame:
    """Return the latest upload of each event file whose name is not in the ledger."""
    return filter_not_in_ledger(
        get_latest_uploads(filter_event_files(uploads, prefix)), ledger
    )


def new_or_changed_files(
    uploads: DataFrame, ledger: DataFrame, prefix: str = ""
) -> DataFrame:
    """Return :func:`new_files` plus the files that have been replaced since they were loaded.

    Ledger entries without an ``upload_id`` fall back to comparing ``loaded_at``.
    """
    entries = ledger.select(
        "object_name", F.struct("upload_id", "loaded_at").alias("entry")
    )
    is_replaced = F.coalesce(
        F.col("upload_id") != F.col("entry.upload_id"),
        F.col("uploaded_at") > F.col("entry.loaded_at"),
    )
    return (
        get_latest_uploads(filter_event_files(uploads, prefix))
        .join(entries, "object_name", "left")
        .filter(F.isnull("entry") | is_replaced)
        .drop("entry")
    )


def get_last_load_times(runs: DataFrame) -> DataFrame:
    """Return the latest start time and latest completion time among each file's successful runs."""
    return (
        runs.filter("status = 'success'")
        .groupBy(F.col("file").alias("object_name"))
        .agg(
            F.max("started_at").alias("last_loaded_at"),
            F.max("completed_at").alias("last_success_at"),
        )
    )


def missed_reuploads(
    uploads: DataFrame, ledger: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return files in the ledger that were re-uploaded after their last successful run started."""
    return (
        filter_event_files(uploads)
        .join(
            enable_skew_join(filter_in_ledger(get_last_load_times(runs), ledger)),
            "object_name",
        )
        .filter("uploaded_at > last_loaded_at")
        .groupBy("object_name", "last_loaded_at")
        .agg(F.count("*").alias("n_missed"), _latest_upload())
        .select(
            "object_name",
            "last_loaded_at",
            "n_missed",
            "newest.upload_id",
            "newest.uploaded_at",
        )
    )


def _latest_upload() -> Column:
    return F.max(F.struct("uploaded_at", "upload_id", "size_bytes")).alias("newest")
