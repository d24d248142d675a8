"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss and is computed only once, however often it is read.
It also gives the optimizer accurate size statistics, so Spark broadcasts it only when it is
small and can apply skew join optimization otherwise.
"""

from __future__ import annotations

import logging
import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from quayside.errors import SPARK_ERRORS, QuaysideError, format_error
from quayside.files import ManagedFolder, write_parquet

log = logging.getLogger(__name__)


def get_scratch_root(spark: SparkSession) -> str:
    """The library's folder under ``spark.checkpoint.dir``. Only local runs may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise QuaysideError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/quayside"


class Scratch:
    """A unique directory for intermediate tables.

    When used as a context manager, the directory is deleted on exit. Otherwise it is retained,
    like a checkpoint, because lazily evaluated DataFrames may still read from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(spark, get_scratch_root(spark))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        try:
            self._folder.remove()
        except SPARK_ERRORS as cleanup_error:
            log.warning(
                "%s could not be removed: %s",
                self._folder.path,
                format_error(cleanup_error),
            )

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame by writing it to Parquet and reading it back."""
        return self.store_measured(df)[0]

    def store_measured(
        self, df: DataFrame, **metric_exprs: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize the DataFrame and compute aggregate metrics in the same pass."""
        path = self.new_path()
        metrics = write_parquet(df, path, **metric_exprs)
        return self._spark.read.schema(df.schema).parquet(path), metrics

    def store_partitioned(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Materialize the DataFrame partitioned by ``partition_col`` to allow partition pruning."""
        path = self.new_path()
        df.write.partitionBy(partition_col).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
