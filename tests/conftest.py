import os
from contextlib import ExitStack

import pytest

from stageflow import build_session
from stageflow.session import ROWS_PER_TASK
from tests.support.compare import Data
from tests.support.dirty_data import generate_dirty_rows, write_tables


def pytest_generate_tests(metafunc):
    """Parametrize ``data`` with the datasets in TEST_TABLES: folders in TEST_DATA_DIR, ``empty`` or ``dirty<seed>``."""
    if "data" in metafunc.fixturenames:
        names = os.environ.get(
            "TEST_TABLES", getattr(metafunc.module, "DEFAULT_TABLES", "dirty1")
        )
        metafunc.parametrize("data", names.split(","), indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so the tests use one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks once, to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""

    def set_conf(key: str, value) -> None:
        previous = spark.conf.get(key, None)
        cleanup.callback(
            lambda: (
                spark.conf.unset(key)
                if previous is None
                else spark.conf.set(key, previous)
            )
        )
        spark.conf.set(key, str(value))

    with ExitStack() as cleanup:
        yield set_conf


@pytest.fixture(scope="session")
def open_data(tmp_path_factory):
    cache = {}

    def load_dataset(name: str) -> Data:
        if name not in cache:
            if name == "empty" or name.startswith("dirty"):
                rows = (
                    {}
                    if name == "empty"
                    else generate_dirty_rows(int(name.removeprefix("dirty")))
                )
                cache[name] = Data(write_tables(tmp_path_factory.mktemp(name), rows))
            else:
                cache[name] = Data(f"{os.environ['TEST_DATA_DIR']}/{name}")
        return cache[name]

    return load_dataset


@pytest.fixture
def data(request, open_data, configure) -> Data:
    """Return the parametrized dataset. Dirty datasets use very few rows per task to force hot key splitting."""
    if request.param.startswith("dirty"):
        configure(ROWS_PER_TASK, 12)
    return open_data(request.param)


@pytest.fixture
def sample(open_data) -> Data:
    """Return a dataset large enough for training models and evaluating random samples."""
    return open_data("sf0.01")


@pytest.fixture
def dirty(open_data) -> Data:
    return open_data("dirty1")


@pytest.fixture
def made(tmp_path_factory):
    """Return a factory that builds a data folder from hand-written rows for each table."""
    return lambda **rows: Data(write_tables(tmp_path_factory.mktemp("made"), rows))
