"""Helpers for flat table schemas defined as DDL strings."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def parse_column_types(ddl: str) -> dict[str, str]:
    """Parse ``"name type, ..."`` into an ordered mapping of column name to type."""
    return dict(column.split() for column in ddl.split(","))


def empty_frame(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`"
        for name, data_type in parse_column_types(ddl).items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, from Python values without starting Python workers."""
    column_types = parse_column_types(ddl)
    records_json = json.dumps(
        [dict(zip(column_types, row, strict=True)) for row in rows], default=str
    )
    fields = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in column_types.items()
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records_json), f"array<struct<{fields}>>"))
    )
