import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tastemesh.runtime import files
from tastemesh.runtime.session import get_session
from tests.helpers import session_with_limits

# Limits low enough for a few rows to trigger every query plan meant for large or skewed tables.
TIGHT_LIMITS = {"broadcast_bytes": 0, "group_rows": 12, "tile_rows": 2, "fan_out": 3}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = get_session("tastemesh tests", os.cpu_count(), conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight(spark):
    """Return a session whose limits prevent broadcasts and treat most groups as skewed."""
    session = session_with_limits(spark, **TIGHT_LIMITS)
    # AQE would coalesce these few rows into one partition and hide partitioning bugs.
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture(params=["spark", "tight"], ids=["small_plans", "large_plans"])
def either(request):
    """Parametrize a test over both sessions. Exact results must not depend on the query plan."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


class PublishRecorder:
    """Records committed output paths and can inject a failure just before a chosen commit."""

    def __init__(self):
        self.paths = []
        self.stop_before = None
        self._move = files.move

    def __call__(self, spark, source, target):
        if self.stop_before and self.stop_before in target:
            self.stop_before = None
            raise SimulatedJobFailure(target)
        self._move(spark, source, target)
        self.paths.append(target)

    def stopping_before(self, path_substring):
        self.stop_before = path_substring
        return pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match=path_substring
        )


@pytest.fixture
def publications(monkeypatch):
    recorder = PublishRecorder()
    monkeypatch.setattr(files, "move", recorder)
    return recorder
