import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from docketlens.operators.joins import HOT_KEY_SETTING
from docketlens.operators.sizing import SMALL_TABLE_SETTING
from tests import awkward
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a large UTC offset to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        # Speed up thousands of tiny queries: disable the optimizing JIT compiler and call-site
        # tracing, use small memory pages, and cache and share generated code.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
    )
    # Start outside the repository so that workers cannot import docketlens, as on a cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = builder.getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session that simulates large tables: no broadcasts and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "0")
    session.conf.set(HOT_KEY_SETTING, "150")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_tables():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def larger_tables():
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "saved results")
