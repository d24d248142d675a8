"""Shared Spark session, dataset and warehouse fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from quayside.session import STARTUP_SETTINGS, configure
from quayside.storage.warehouse import Warehouse
from tests.support.odd_dataset import EdgeCaseDataset, write_dataset

SESSION_OPTIONS = STARTUP_SETTINGS | {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.log.level": "OFF",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    # Results must not depend on the session time zone, so test in one with daylight saving time.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_configs = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    builder = SparkSession.builder.master("local[*]").config(
        map=SESSION_OPTIONS | dir_configs
    )
    return configure(builder.getOrCreate())


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configs for the duration of the test."""
    original_configs = {}

    def set_configs(overrides):
        for key, value in overrides.items():
            original_configs.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_configs
    for key, value in original_configs.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture(scope="session")
def sample_dataset():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory):
    return EdgeCaseDataset(seed=2).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each ``(name, dataset)`` test case in the module to a future of its columns and rows.

    The module's ``QUERIES`` run concurrently because each is too small to use all cores.
    """

    def run_query(name, dataset_dir):
        df = request.module.QUERIES[name](spark, dataset_dir)
        return df.columns, df.collect()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["dataset"])
        for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(run_query, name, request.getfixturevalue(dataset))
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)
