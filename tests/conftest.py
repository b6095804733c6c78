import os

import pytest

from larder.session import open_session
from larder.settings import BROADCAST_BYTES, HOT_KEY_ROWS, session_settings
from tests import awkward_tables

# Force the large-data code paths on inputs of only a few hundred rows.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES.key: -1,
    HOT_KEY_ROWS.key: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = open_session(
        "larder-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": 8,
            # Keep the distribution of hot keys independent of the machine's core count.
            "spark.default.parallelism": 8,
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
            "spark.ui.showConsoleProgress": False,
            # Fail on codegen compile errors instead of falling back to slow interpreted execution.
            "spark.sql.codegen.fallback": False,
            # Use a large UTC offset with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the default settings and with the large-data settings."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01/", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
