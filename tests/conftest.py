"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from statloom import session
from statloom.sources.warehouse import Warehouse
from tests.rough_tables import write_dirty_tables
from tests.support import write_table

_SHORT_JOB_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", _SHORT_JOB_JVM_OPTIONS)
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark_session.sparkContext.setLogLevel("OFF")
    return spark_session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample tables."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of the smallest sample tables."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory, sample_dir):
    """Copy the sample tables, adding nulls, NaNs, duplicates, ties and malformed keys."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(Path(sample_dir), data_dir)
    return str(data_dir)


@pytest.fixture
def tables(tmp_path):
    """Write input tables from lists of dicts and return their directory. Later calls add files."""
    data_dir = tmp_path / "input"

    def write(**rows_by_table):
        for name, rows in rows_by_table.items():
            write_table(data_dir, name, rows)
        return str(data_dir)

    return write


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    overridden_keys = []

    def set_conf(settings):
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Force large-input query plans on small data: enable salting and disable broadcast joins."""
    configure(
        {
            session.ROWS_PER_TASK: 2,
            session.SKEW_MIN_BYTES: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
