from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import basins
from wellstar.session import build_session

pytest.register_assert_rewrite("tests.comparison")

# The tests plan thousands of tiny queries, so per-query overhead dominates the runtime.
FAST_STARTUP_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"
    ),
    # Without native libraries, Hadoop spawns a process for every file, including checksum files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    catalog_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    session = build_session("local[*]", FAST_STARTUP_CONF | catalog_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so that small tables span several tasks, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def land(tmp_path) -> Callable[..., str]:
    """Return a function that writes the example inputs to a new directory, with optional table overrides."""
    return lambda **overrides: basins.write(
        tmp_path / "landing", basins.make_example_inputs() | overrides
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return basins.write(
        tmp_path_factory.mktemp("messy"), basins.generate_dirty_inputs()
    )


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return basins.write(
        tmp_path_factory.mktemp("example"), basins.make_example_inputs()
    )
