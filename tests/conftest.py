"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from meterflow.runtime import build_session
from tests import odd_fleet
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    get_sample_dir,
    override_settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST and a half-hour offset, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # These settings only reduce the overhead of running many small queries.
            "spark.buffer.pageSize": "1m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the code paths used for large data."""
    with override_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_fleet.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample tables with default settings and the edge-case tables with large-data settings."""
    if request.param == "sample":
        return get_sample_dir()
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def recorded_plans(spark: SparkSession) -> Callable[[], str]:
    """Provide a function that returns the physical plans of all queries run during the test, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                status_store.executionsList()
            )
        )

    baseline_id = max(
        (execution.executionId() for execution in list_executions()[-1:]), default=-1
    )
    return lambda: "\n".join(
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > baseline_id
    )
