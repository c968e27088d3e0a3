import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from parcelvoice.session import STARTUP_SETTINGS
from parcelvoice.sources.warehouse import Warehouse
from tests.made_up import generate_dirty_drops, generate_dirty_tables
from tests.support import write_drops, write_raw


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=STARTUP_SETTINGS)
        # This zone has DST transitions at midnight, which exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Santiago")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("untidy")
    write_drops(data_dir, generate_dirty_drops())
    return write_raw(data_dir, **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_drops(data_dir, {})
    return write_raw(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
