import os

import pytest
from pyspark.sql import SparkSession

from tests.support import JOIN_STRATEGIES


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def larger_data_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Set Spark session options for the duration of one test."""
    changed_keys = []

    def set_options(options):
        for key, value in options.items():
            spark.conf.set(key, value)
            changed_keys.append(key)

    yield set_options
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def salted(configure):
    configure(JOIN_STRATEGIES["salted"])


@pytest.fixture(params=JOIN_STRATEGIES)
def strategy(request, configure):
    configure(JOIN_STRATEGIES[request.param])
    return request.param
