"""Shared fixtures: a local Spark session and the three datasets that every query is tested against."""

import os
import uuid

import pytest
from hypothesis import HealthCheck, settings

from rollbook.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import DataSet, write_tables

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    # These JVM options make the suite's many short jobs run about a third faster.
    jvm_options = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    os.environ.setdefault("JAVA_TOOL_OPTIONS", jvm_options)
    session = build_session(
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("OFF")
    # Results must not depend on the session time zone, so test with a large UTC offset.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample():
    return DataSet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def mount(spark, tmp_path):
    """Return a ViewFs URI for `tmp_path` that can only be opened through the Hadoop FileSystem API."""
    mount_table = f"t{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./m", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/m"


@pytest.fixture
def configure(spark):
    """Override session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
