import os

import pytest

from pressvault.session import get_session
from tests.brute_force.expected import ExpectedResults
from tests.samples import EdgeCaseCrawl, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the `sf0.001`, `sf0.01` and `sf0.1` sample datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), EdgeCaseCrawl().tables())


@pytest.fixture(scope="session", params=["odd", "large"])
def tables(request, odd_dir, data_root):
    """Provide tables and expected results for the edge-case dataset and a sample large enough to measure accuracy."""
    return ExpectedResults(odd_dir if request.param == "odd" else f"{data_root}/sf0.1")
