"""Shared pytest fixtures: a local Spark session and test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from fleetgauge.runtime import build_spark_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Fixed overhead dominates the runtime on tiny tables; these settings reduce it.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_spark_session("fleetgauge-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    """Return the root directory of the sample tables for all scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that appends a file to each given table and returns the landing path."""
    return lambda **tables: write_tables(tmp_path / "landed", **tables)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark settings for the duration of the test."""
    with ExitStack() as cleanup:

        def override_conf(settings):
            for key, value in settings.items():
                previous_value = spark.conf.get(key, None)
                if previous_value is None:
                    cleanup.callback(spark.conf.unset, key)
                else:
                    cleanup.callback(spark.conf.set, key, previous_value)
                spark.conf.set(key, value)

        yield override_conf
