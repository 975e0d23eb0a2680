"""Shared pytest fixtures."""

import pytest

from starloom.plans.warehouse import Warehouse
from starloom.session import build_session
from tests import awkward
from tests.support import LARGE_INPUT_SETTINGS, configured, write_data_folder


@pytest.fixture(scope="session")
def spark():
    """Create a shared SparkSession in a time zone with DST, to expose timestamp shifts."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "4g",
        # Use only the C1 JIT compiler and skip checksum files to speed up thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths."""
    with configured(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Parametrize a test over the small-input and large-input code paths."""
    with configured(spark, LARGE_INPUT_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse at a path that contains a space."""
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a small data directory with edge cases and hot keys."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))
