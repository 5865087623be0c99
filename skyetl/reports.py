"""Registry of raw zone reports by name, built from the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyetl.learning import queries as learning
from skyetl.plans import queries as plans
from skyetl.quality import queries as quality
from skyetl.streaming import queries as streaming

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: function
    for module in (plans, quality, streaming, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
