import os
from pathlib import Path

import pytest

from tests import odd_tables
from tidewaiter.operators.skew import HOT_ROWS_SETTING
from tidewaiter.session import build_session
from tidewaiter.sinks.store import Store

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "Asia/Shanghai",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the sample data directory, with about 20,000 manifest lines and related tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, ties and hot keys."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def setting(spark):
    """Yield a function that sets a Spark config value, which is unset on teardown."""
    changed_keys = []

    def set_conf(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["whole", "sliced"])
def either_way(request, setting):
    """Run a test with the default skew threshold, then treating groups over three rows as hot."""
    if request.param == "sliced":
        setting(HOT_ROWS_SETTING, 3)
