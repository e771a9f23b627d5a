import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lotledger.session import build_session
from lotledger.sinks.scratch import Scratch

pytest.register_assert_rewrite("tests.expected")

# Tests run thousands of tiny stages, for which the JVM's optimizing JIT compiler costs more than it saves.
_FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -XX:MetaspaceSize=1g -Xms4g"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", help="the subfolder of TEST_DATA_DIR to run on; default: sf0.01"
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(pytestconfig: pytest.Config) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{pytestconfig.getoption('tables', None) or 'sf0.01'}"


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    with Scratch(spark) as scratch_space:
        yield scratch_space
