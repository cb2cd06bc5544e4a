import os

import pytest

from leadledger.operators.skew import SAMPLE_FRACTION_SETTING
from leadledger.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
            # Fail on codegen compile errors instead of falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture
def as_if_large(spark):
    """Force hot key detection on small inputs and disable AQE partition coalescing."""
    overrides = {
        SAMPLE_FRACTION_SETTING: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with default settings and with simulated large-table partitioning."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to get the join plans used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
