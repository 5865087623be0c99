"""Synthetic data helpers and shared assertions for the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCS_SCHEMA = "doc_id long, text string"

# Output and intermediate column names used by the operators, plus some names that require quoting.
CONFLICTING_COLUMNS = (
    *[
        "size",
        "Target",
        "copies",
        "rank",
        "key",
        "place",
        "host",
        "path",
        "verdict",
        "shard",
        "slot",
        "row_number",
    ],
    *[
        "fingerprint",
        "n_words",
        "spans",
        "score",
        "_value",
        "_found",
        "_place",
        "_content",
        "_findings",
        "a.b",
        "x y",
    ],
)


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given DDL schema and number of partitions."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of ``num_words`` random synthetic words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add sentinel columns whose names collide with those used by the operators."""
    return df.withColumns(
        {name: lit("theirs") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_preserves_other_columns(result: DataFrame, *output_columns: str) -> None:
    """Assert that the columns from ``with_conflicting_columns`` are preserved, except ``output_columns``."""
    names = [name.lower() for name in result.columns]
    assert len(set(names)) == len(names)
    row = result.first().asDict()
    assert {name for name in row if row[name] == "theirs"} == {
        name for name in CONFLICTING_COLUMNS if name.lower() not in output_columns
    }


def assert_no_python_udfs_or_cross_joins(result: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan), plan
