import os

import pytest

from tests.odd_rows import write_tables_with_edge_cases
from thumbcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Disable the optimizing JIT compiler: its overhead outweighs the gain for hundreds of short queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data():
    """Return the directory containing the medium test tables."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data():
    """Return the directory containing the smallest test tables."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_data():
    """Return the directory containing the largest test tables."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(data, tmp_path_factory):
    """Return a directory containing the medium test tables plus handwritten edge-case rows."""
    return write_tables_with_edge_cases(data, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def output(tmp_path):
    """Return an output directory path that does not exist yet."""
    return str(tmp_path / "output")
