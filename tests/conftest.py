import os

import pytest

from geopadron.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, for which JIT optimisation costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower every size threshold so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr("geopadron.scaling.joins.SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr("geopadron.scaling.joins.MIN_ROWS_PER_SALT", 5)
    monkeypatch.setattr("geopadron.scaling.windows.MIN_CHUNK_ROWS", 5)
    monkeypatch.setattr("geopadron.operators.word_overlap.MAX_TEXTS_PER_TASK", 20)
    monkeypatch.setattr("geopadron.spatial.neighbours.LEAF_SIZE", 4)
    monkeypatch.setattr("geopadron.operators.edit_distance.MAX_TEXTS_PER_KEY", 6)
    monkeypatch.setattr("geopadron.operators.edit_distance.MAX_TEXTS_PER_BLOCK", 6)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test twice: with the default thresholds and with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
