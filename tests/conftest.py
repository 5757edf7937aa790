import os
import sys
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from millrace.session import build_session
from millrace.sources.tables import SCHEMAS
from tests import awkward
from tests.support import write_tables

# Tuned for thousands of tiny jobs, which finish too quickly to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=vfork"] if sys.platform == "linux" else []),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.build_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def set_config(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_config
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable automatic broadcast joins, so joins use the same strategy as on large datasets."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
