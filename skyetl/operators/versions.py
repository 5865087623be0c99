"""Top-N selection and deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, row_number, when


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order_by`` descending, ranked from 1.

    Spark plans a filter on the row number as a window group limit on both sides of the shuffle.
    Each input partition therefore shuffles at most ``n`` rows per key, regardless of skew.
    """
    window = Window.partitionBy(*key).orderBy(*[desc(name) for name in order_by])
    return df.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= n
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ("seq_no",)
) -> DataFrame:
    """Return the latest record for each key, preserving its null values."""
    return top_n_per_key(df, key, order_by, 1, "_recency").drop("_recency")


def latest_non_null(name: str, order_by: str = "seq_no") -> Column:
    """Return an aggregate expression for the column's latest non-null value."""
    return max_by(name, when(col(name).isNotNull(), col(order_by)))
