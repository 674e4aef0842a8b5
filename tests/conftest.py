"""Shared Spark session and warehouse fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import get_sample_dir
from tests.warehouses import write_awkward_warehouse, write_empty_warehouse
from tidemark.sources.workspace import create_database


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST, to expose results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def database(spark: SparkSession) -> str:
    """Create an empty database and return its name."""
    return create_database(spark)


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a warehouse path, parametrized over realistic, edge-case and empty datasets."""
    if request.param == "sample":
        return get_sample_dir("sf0.01")
    path = tmp_path_factory.mktemp(request.param)
    {"awkward": write_awkward_warehouse, "empty": write_empty_warehouse}[request.param](
        path
    )
    return str(path)
