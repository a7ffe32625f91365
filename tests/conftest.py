"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from hazeline.session import build_session
from tests.builders import write_exports

# The suite runs many small jobs, which finish faster without the JVM's optimising JIT compiler.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST and a half-hour UTC offset.

    Results must not depend on the session time zone.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample exports at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def exports(tmp_path_factory):
    """Return a function that writes tables to a new export directory. Omitted tables are empty."""
    return lambda **tables: write_exports(tmp_path_factory.mktemp("exports"), tables)


@pytest.fixture
def store_dir(tmp_path):
    """Return a temporary store path that does not exist yet."""
    return str(tmp_path / "store")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, and restore the config on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
