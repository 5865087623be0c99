"""Shared Spark session and raw zone fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future

import pytest
from pyspark.sql import SparkSession

from skyetl.runtime import build_session, local_settings
from skyetl.sinks.stores import Lake
from tests.support.frames import write_zone
from tests.support.odd_zone import build_edge_case_tables
from tests.support.reports import Case, Result, started


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session in a time zone with DST. Results must not depend on the session time zone."""
    settings = local_settings(8) | {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class _LazyZones(dict):
    """Resolves sample data paths only when a test requests them."""

    def __missing__(self, name: str) -> str:
        return os.path.join(
            os.environ["TEST_DATA_DIR"], {"small": "sf0.001", "medium": "sf0.01"}[name]
        )


@pytest.fixture(scope="session")
def zones(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return raw zone directories by name: two sizes of sample data, an edge-case zone and an empty zone."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    return _LazyZones(
        odd=write_zone(build_edge_case_tables(), edge_case_dir),
        empty=write_zone({}, empty_dir),
    )


@pytest.fixture(scope="session", autouse=True)
def running_queries(
    request, spark: SparkSession, zones: dict[str, str]
) -> Iterator[dict[Case, Future]]:
    """Submit the queries for all selected tests that use the ``result`` fixture, before the first test runs."""
    items = [item for item in request.session.items if "result" in item.fixturenames]
    with started(
        spark, zones, [item.callspec.params["result"] for item in items]
    ) as futures:
        yield futures


@pytest.fixture
def result(
    request, running_queries: dict[Case, Future], zones: dict[str, str]
) -> Result:
    """Return the query result for one case of a test decorated with ``parametrize_results``."""
    zone, query = request.param
    return Result(
        query.__name__, zone, zones[zone], running_queries[zone, query].result()
    )


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    """Return an empty data lake in a temporary directory."""
    return Lake(spark, str(tmp_path / "lake"))
