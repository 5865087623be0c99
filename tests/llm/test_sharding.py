"""Test that the Feistel shuffle is a permutation and shards are balanced, contiguous and deterministic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, create_map, when

from skyetl.llm import queries
from skyetl.llm.ordering import (
    range_partition_id,
    range_partition_and_store,
    with_row_numbers,
)
from skyetl.llm.sharding import (
    assign_shards,
    with_shard_and_slot,
    number_rows,
    shuffled_position,
    write_shards,
)
from skyetl.runtime import session_settings
from tests.llm.corpus import (
    assert_preserves_other_columns,
    assert_no_python_udfs_or_cross_joins,
    create_df,
    with_conflicting_columns,
)

MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "6",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def positions(spark, count: int, seed: int = 0) -> list[int]:
    return [
        row[0]
        for row in spark.range(count)
        .select(shuffled_position(col("id"), count, seed))
        .collect()
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 5, 16, 17, 1025])
def test_positions_are_a_permutation(spark, count):
    assert sorted(positions(spark, count)) == list(range(count))


def test_positions_are_uncorrelated(spark):
    default_positions = np.array(positions(spark, 5000))
    reseeded_positions = np.array(positions(spark, 5000, seed=1))
    for other in (np.arange(5000), reseeded_positions, np.roll(default_positions, 1)):
        assert abs(np.corrcoef(default_positions, other)[0, 1]) < 0.05


def test_positions_stay_in_range_for_100_billion_rows(spark):
    count = 10**11 + 7
    tail_df = spark.range(count - 300_000, count).select(
        shuffled_position(col("id"), count).alias("position")
    )
    min_position, max_position, distinct_count = tail_df.agg(
        F.min("position"), F.max("position"), count_distinct("position")
    ).first()
    assert 0 <= min_position and max_position < count and distinct_count == 300_000


def test_row_numbers_are_contiguous_across_partitions_and_hot_key_is_split(spark):
    skewed_df = spark.range(6000, numPartitions=12).select(
        when(col("id") % 2 == 0, col("id")).alias("key")
    )
    with session_settings(spark, MULTI_PARTITION_CONF):
        numbered_rows = (
            with_row_numbers(skewed_df, ["key"], "number").orderBy("number").collect()
        )
        partition_counts = (
            range_partition_and_store(skewed_df, ["key"], "place")
            .groupBy(range_partition_id("place"))
            .count()
            .collect()
        )
    assert [tuple(row) for row in numbered_rows] == list(
        zip([None] * 3000 + [*range(0, 6000, 2)], range(6000), strict=True)
    )
    assert max(row["count"] for row in partition_counts) < 2000


def test_shard_layout_is_balanced_and_contiguous(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").collect()
    layout_df = queries.shard_layout(spark, corpus)
    assert_no_python_udfs_or_cross_joins(layout_df)
    rows = layout_df.collect()
    encoded_docs = [(doc.doc_id, (doc.text or "").encode()) for doc in docs]
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_docs
    )
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(position, 24) for position in range(len(docs))
    ]
    assert all(row.law == "rows" and row.grown_shard is None for row in rows)


def test_shard_assignment_depends_only_on_rows_and_seed(spark):
    rows = [(i % 40 or None, f"text {i % 70}") for i in range(400)]

    def collect_assignments(numbered_df, seed: int) -> list:
        return (
            with_shard_and_slot(numbered_df, 7, seed)
            .orderBy("shard", "slot")
            .select("doc_id", "text", "shard", "slot")
            .collect()
        )

    numbered_df = number_rows(create_df(spark, rows))
    with session_settings(spark, MULTI_PARTITION_CONF):
        assert collect_assignments(numbered_df, 0) == collect_assignments(
            number_rows(create_df(spark, rows[::-1], partitions=5)), 0
        )
    assert collect_assignments(numbered_df, 0) != collect_assignments(numbered_df, 1)


def test_written_shards_contain_complete_rows_in_slot_order(spark, tmp_path):
    docs_df = create_df(
        spark, [(doc_id, "long " * 1000 * doc_id) for doc_id in range(30)]
    )
    sharded_df = assign_shards(
        with_conflicting_columns(docs_df).withColumn(
            "tags", create_map("doc_id", "doc_id")
        ),
        4,
    )
    assert_preserves_other_columns(sharded_df, "shard", "slot", "row_number")
    with session_settings(spark, MULTI_PARTITION_CONF):
        write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, count in enumerate([8, 8, 7, 7]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(count))
        assert all(len(row["text"]) == 5000 * row["doc_id"] for row in rows)
