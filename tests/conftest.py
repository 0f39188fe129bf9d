import os
from pathlib import Path

import pytest

from hailstone import scratch
from hailstone.operators.lookup import BROADCAST_LIMIT_SETTING
from hailstone.session import build_session
from tests import awkward
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to verify that no result depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", {**settings, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    scratch.remove_scratch_folders(session)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of generated tables with realistic data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory with a few hand-written edge-case rows per table."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def either_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every join uses the code path for large tables."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
