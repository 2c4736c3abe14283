import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from stockflow import Warehouse
from stockflow.session import build_session
from tests.messy import generate_messy_tables
from tests.tables import Tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Spark would otherwise keep the plans of the last thousand queries on the heap.
        "spark.sql.ui.retainedExecutions": "20",
        # Plant timestamps are timezone-naive, so a session time zone with DST must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("stockflow tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so that small datasets are split across partitions as on a cluster."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def data_folder(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def warehouse_of(
    spark: SparkSession, tmp_path_factory
) -> Callable[[Tables], Warehouse]:
    """Return a factory that writes test rows as input tables and opens them as a `Warehouse`."""
    return lambda tables: Warehouse.open(
        spark, write_tables(tmp_path_factory.mktemp("tables"), tables)
    )
