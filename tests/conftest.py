"""Fixtures shared by all tests."""

import pytest
from pyspark.sql import SparkSession

from tests.helpers import write_data_dir
from tests.odd_rows import make_edge_case_tables
from tiffinhouse.session import build_session
from tiffinhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A local session with one task retry. It uses a DST time zone because no result may depend on the time zone."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse whose path contains a space, to catch path-handling bugs."""
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))
