"""Shared Spark session and warehouse fixtures."""

import os

import pytest
from hypothesis import HealthCheck, settings

from tabtrail.operators.ordering import MIN_ROWS_SETTING
from tabtrail.session import build_session
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.models import RequestRecorder

# Tests are too short to benefit from the JVM's optimizing JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session that splits even small hot keys. Results must not depend on its time zone."""
    session = build_session(
        "local[*]",
        {
            MIN_ROWS_SETTING: "1",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def requests(tmp_path_factory):
    """Provide fake language models that record the requests they receive."""
    return RequestRecorder(tmp_path_factory.mktemp("requests"))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample warehouse of realistic data, or skip if none is configured."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample warehouse sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a small warehouse of edge cases: hot keys, ties, nulls and malformed text."""
    warehouse_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(warehouse_dir)
    return str(warehouse_dir)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case warehouses."""
    return request.getfixturevalue(request.param)
