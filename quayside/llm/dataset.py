"""Readers for corpus tables, exported as ``NAME.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.files import Location
from quayside.operators.scaling import repartition_small_input
from quayside.sources.dataset import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (doc_id, text, lang, source, n_chars).

    A single small file is repartitioned across the available cores.
    """
    path = table_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    location = Location(spark, path)
    return (
        repartition_small_input(docs, location.size()) if location.is_file() else docs
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (item_id, text) that must be excluded from training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))
