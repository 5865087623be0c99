"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

A row's position depends only on its row number, the row count and the seed, and its shard and
slot are derived from that position. A new epoch therefore needs a new seed, but no additional sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from skyetl.llm.columns import TempColumnScope, all_columns, unique_column_name
from skyetl.llm.ordering import with_row_numbers

_FEISTEL_ROUNDS = 6


def shuffled_position(row_number: Column, row_count: int, seed: int = 0) -> Column:
    """Map ``row_number`` to its position in a pseudo-random permutation of 0 to ``row_count`` - 1.

    The Feistel network's domain size is the smallest perfect square >= ``row_count`` (Black and Rogaway,
    "Ciphers with Arbitrary Finite Domains"). Out-of-range results are re-encrypted (cycle walking).
    A walk never revisits a value, so its length is bounded by the number of out-of-range values.
    """
    domain_sqrt = math.isqrt(max(row_count - 1, 0)) + 1
    radix = lit(domain_sqrt).cast("long")

    def apply_feistel_round(value: Column, round_number: Column) -> Column:
        left = call_function("div", value, radix)
        right = value % radix
        return (
            right * radix
            + (
                left
                + pmod(xxhash64(lit(seed).cast("long"), round_number, right), radix)
            )
            % radix
        )

    def encrypt(value: Column) -> Column:
        return aggregate(
            sequence(lit(1), lit(_FEISTEL_ROUNDS)), value, apply_feistel_round
        )

    def cycle_walk(start: Column) -> Column:
        steps = array_repeat(lit(0), domain_sqrt * domain_sqrt - row_count)
        return aggregate(
            steps,
            start,
            lambda value, _: when(value < row_count, value).otherwise(encrypt(value)),
        )

    # Bind the first result to a lambda variable via a one-element array, so it is evaluated only once.
    first_result = array(encrypt(row_number.cast("long")))
    return transform(
        first_result,
        lambda value: when(value < row_count, value).otherwise(cycle_walk(value)),
    )[0]


def _content_hash(df: DataFrame) -> Column:
    return xxhash64(
        *[
            part
            for column in all_columns(df)
            for part in (column.isNull(), column.cast("string"))
        ]
    )


def number_rows(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Materialize ``df`` with a zero-based ``row_number``, ordered by ``key`` (nulls first) and then content hash."""
    hash_column = unique_column_name(df, "content")
    return with_row_numbers(
        df.withColumn(hash_column, _content_hash(df)), [key, hash_column], "row_number"
    ).drop(hash_column)


def with_shard_and_slot(
    numbered_df: DataFrame, num_shards: int, seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` to the result of ``number_rows`` without repartitioning it."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    scope = TempColumnScope(numbered_df)
    position = scope.keep(
        shuffled_position(col("row_number"), numbered_df.count(), seed)
    )
    return scope.finish(
        shard=(position % num_shards).cast("int"),
        slot=call_function("div", position, lit(num_shards)),
    )


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Shard sizes differ by at most one row; slots are contiguous from 0.

    The result depends on the data and the seed, not on row order or partitioning. Every row gets its
    own slot, including exact duplicates and rows with a null or duplicate key or a null, empty or very
    long text. Empty input gives empty output. With fewer rows than shards, the last shards are empty.
    """
    return with_shard_and_slot(number_rows(df, key), num_shards, seed)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one partition directory per shard to a new ``path``. Reading its files in name order yields slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
