from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.dirty_shop import generate_dirty_tables
from tests.support import write_shop_tables
from tillworks.plans.daily import Locations
from tillworks.session import CHECKPOINT_DIR_KEY, build_session
from tillworks.sinks.parquet import ParquetStore

# Disable the optimising JIT compiler: its overhead outweighs the gain for short jobs on small tables.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:+UseParallelGC -Xmn1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path) -> ParquetStore:
    return ParquetStore(spark, tmp_path / "store")


@pytest.fixture
def at(spark, tmp_path) -> Locations:
    return Locations.under(spark, str(tmp_path))


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def dirty_shop(tmp_path_factory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("dirty"), generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("empty"), {})
