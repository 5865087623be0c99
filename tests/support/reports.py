"""Run report queries in the background alongside other tests, since tiny Spark jobs mostly wait."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]
Case = tuple[str, Query]


@dataclass(frozen=True)
class Result:
    """Output of the query ``name`` on the raw zone ``zone``, located at the path ``raw``."""

    name: str
    zone: str
    raw: str
    table: pa.Table


def parametrize_results(queries: Iterable[Query], *zones: str) -> pytest.MarkDecorator:
    """Parametrize the ``result`` fixture with every combination of query and zone."""
    cases = [
        pytest.param((zone, query), id=f"{zone}-{query.__name__}")
        for query in queries
        for zone in zones
    ]
    return pytest.mark.parametrize("result", cases, indirect=True)


@contextmanager
def started(
    spark: SparkSession, zones: Mapping[str, str], cases: Iterable[Case]
) -> Iterator[dict[Case, Future]]:
    """Yield a future for each distinct case, run in its own session to isolate it from other tests' settings."""

    def run_query(zone: str, query: Query) -> pa.Table:
        return query(spark.newSession(), zones[zone]).toArrow()

    pool = ThreadPoolExecutor(3)
    try:
        yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    finally:
        pool.shutdown(cancel_futures=True)
