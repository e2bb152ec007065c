import os
from functools import partial
from pathlib import Path

import pytest

from hopweave.limits import BROADCAST_BYTES, HOT_KEY_ROWS, PREFETCH_BYTES, TASK_BYTES
from hopweave.session import changed_settings, start_session
from tests import odd_tables

# Low thresholds force small tables onto the large-scale code paths: salted joins, hub splitting and tiling.
CLUSTER_SETTINGS = {
    BROADCAST_BYTES.setting: 0,
    HOT_KEY_ROWS.setting: 100,
    TASK_BYTES.setting: 200_000,
    PREFETCH_BYTES.setting: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Return a context manager factory that temporarily overrides Spark session settings."""
    return partial(changed_settings, spark)


@pytest.fixture
def as_on_a_cluster(configured):
    with configured(CLUSTER_SETTINGS):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request, configured):
    """Run a test twice: with the default limits and with limits that force the large-scale code paths."""
    with configured(CLUSTER_SETTINGS if request.param == "huge" else {}):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)
