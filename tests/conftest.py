"""Shared fixtures for the Spark session and input data directories."""

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetsift import folders
from fleetsift.schemas import TABLE_SCHEMAS
from fleetsift.session import session_builder
from tests import odd_rows
from tests.helpers import add_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to expose arithmetic that depends on the session time zone.
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    changed_keys = []

    def set_conf(name, value):
        changed_keys.append(name)
        spark.conf.set(name, str(value))

    yield set_conf
    for name in changed_keys:
        spark.conf.unset(name)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject a single failure just before a job commits to a directory whose path contains the given text."""
    original_publish_text = folders.publish_text

    def inject_failure(text, after=0):
        countdown = count(after, -1)

        def publish_or_fail(spark, folder, *args):
            if text in folder and next(countdown) == 0:
                raise RuntimeError("stopped on purpose")
            original_publish_text(spark, folder, *args)

        monkeypatch.setattr(folders, "publish_text", publish_or_fail)
        return pytest.raises(Exception, match="stopped on purpose")

    return inject_failure


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_data():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, small_data, tmp_path_factory):
    """Return a data directory with the small sample tables plus edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name in TABLE_SCHEMAS:
        add_file(data_dir, name, pq.read_table(f"{small_data}/{name}.parquet"))
    for name, make_rows in odd_rows.TABLES.items():
        add_file(data_dir, name, make_rows())
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(spark, small_data, tmp_path_factory):
    """Return a data directory in which all tables except the saved models are empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        add_file(
            data_dir,
            name,
            (
                pq.read_table(f"{small_data}/{name}.parquet")
                if name.startswith("saved")
                else []
            ),
        )
    return str(data_dir)
