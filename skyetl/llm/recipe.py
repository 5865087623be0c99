"""Corpus table readers and the parameters used to prepare the corpus in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from skyetl.functions import is_true
from skyetl.llm.mixing import repeating_weights
from skyetl.llm.url_rules import ALLOW, BLOCK

SOURCE_WEIGHTS = repeating_weights([5, 2, 1])
MIX_SHARE = 1.5
MAX_COPIES = 2

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

REVISIT_MIN_BYTES = 100
BENCHMARK_WINDOW = 10
PASSAGE_WORDS = 50
TOXICITY_THRESHOLD = 0.3

NUM_NEIGHBOURS = 10
QUERY_STRIDE = 100

NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set, whose labels must not be used for training."""
    return is_true(crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the ``held_out`` rows."""
    return read_table(spark, folder, "labels").filter(~held_out())
