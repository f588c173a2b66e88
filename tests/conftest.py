"""Shared Spark session and dataset fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from tests.odd_data import generate_edge_case_tables
from tests.rows import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Use UTC+05:45 to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class _Datasets(dict):
    def __missing__(self, name):
        pytest.skip(f"the {name} sample needs TEST_DATA_DIR")


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return dataset directories by name: edge cases, an empty dataset and two external samples.

    Tests that request a sample are skipped if ``TEST_DATA_DIR`` is not set.
    """
    dataset_dirs = _Datasets(
        odd=write_dataset(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        empty=write_dataset(tmp_path_factory.mktemp("empty")),
    )
    if "TEST_DATA_DIR" in os.environ:
        samples_dir = Path(os.environ["TEST_DATA_DIR"])
        dataset_dirs.update(
            small=str(samples_dir / "sf0.001"), medium=str(samples_dir / "sf0.01")
        )
    return dataset_dirs


@pytest.fixture(scope="module")
def run_cases(request, spark):
    """Run a function for each selected ``case`` in the module and return futures keyed by case.

    On tiny inputs, single-threaded query planning dominates, so cases run concurrently.
    """
    # PySpark starts this server on the first foreachBatch, but that startup is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        item.callspec.params["case"] for item in items if "case" in item.fixturenames
    ]

    def run(function):
        with ThreadPoolExecutor(5) as pool:
            return {case: pool.submit(function, case) for case in dict.fromkeys(cases)}

    return run
