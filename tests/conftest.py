"""Shared pytest fixtures for the Spark session and input tables."""

import pytest

from holdfast.product.queries import load_customer_features
from holdfast.session import build_session
from holdfast.sources.scratch import materialize
from holdfast.sources.warehouse import Warehouse
from tests.odd_rows import write_with_edge_case_rows
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Test tasks are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Return a directory containing the smallest sample tables with edge-case rows added."""
    folder = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(get_data_folder("sf0.001"), folder)
    return str(folder)


@pytest.fixture(scope="session")
def features(spark, tables):
    """Return the materialized customer feature table built from ``tables``."""
    return materialize(load_customer_features(spark, tables))
