import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import FORCE_SKEW_HANDLING_CONF, write_tables
from tradebook.session import build_session, settings


def pytest_addoption(parser):
    parser.addoption(
        "--thorough", action="store_true", help="also run the tests marked as thorough"
    )


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "thorough: repeats other tests on more data; run with --thorough"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward") / "tables", **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty") / "tables")


@pytest.fixture
def split(spark) -> Iterator[None]:
    """Simulate very large data by lowering the hot-key threshold to a few dozen rows and disabling broadcasts."""
    with settings(spark, FORCE_SKEW_HANDLING_CONF):
        yield


@pytest.fixture(params=["whole", "split"])
def either_way(request) -> None:
    """Run a test both with and without forced skew handling."""
    if request.param == "split":
        request.getfixturevalue("split")
