"""SimHash near-duplicate detection using anchor points (Afrati et al., "Fuzzy Joins Using MapReduce").

The anchors form a Hamming code: the 64-bit words in which the positions of the set bits XOR to
zero. Its covering radius is 1, so every fingerprint has a home anchor at most one bit away. If two
fingerprints are within the threshold, each is within radius plus threshold of the other's home anchor.
Each fingerprint is replicated to the anchors within that distance and compared with their buckets.

An anchor's bucket holds the fingerprints it is the home anchor of, 64 at most. Identical fingerprints
are deduplicated first, so large groups of exact or near duplicates cannot cause task skew.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from skyetl.functions import alias_columns
from skyetl.llm.columns import TempColumnScope, all_columns, utf8_bytes
from skyetl.llm.words import shingles
from skyetl.operators.graph import connected_components
from skyetl.runtime import materialize

BITS = 64
COVERING_RADIUS = 1
# Each fingerprint has about 684 candidate anchors at a distance of 2, and 10,600 at 3.
MAX_SUPPORTED_DISTANCE = 3

_VOTE_BATCH_SIZE = 10_000


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles(text, shingle_words), repeat(seed)), "<u8"
    )
    votes = np.zeros(BITS, np.uint32)
    for offset in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[offset : offset + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )


def fingerprint(
    text_column: str = "text", shingle_words: int = 3, seed: int = 42
) -> Column:
    """Compute a text's SimHash as a long, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text
    shorter than ``shingle_words`` forms a single shingle, and null or blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py(), shingle_words, seed) for value in texts],
            pa.int64(),
        )

    return simhash(utf8_bytes(text_column))


def _syndrome(word: Column) -> Column:
    """Return the XOR of the positions of a 64-bit word's set bits, which is 0 for an anchor."""
    parities = []
    for parity_bit in range(BITS.bit_length() - 1):
        parity_mask = sum(
            1 << position for position in range(BITS) if position >> parity_bit & 1
        )
        parities.append(
            shiftleft(bit_count(word.bitwiseAND(parity_mask - 2**BITS)) % 2, parity_bit)
        )
    return reduce(add, parities)


def _moves(spark: SparkSession, max_flips: int) -> DataFrame:
    """Return every XOR mask (``move``) of up to ``max_flips`` bits, with the ``syndrome`` of the words it maps to an anchor."""
    flips = (
        bits
        for num_flips in range(max_flips + 1)
        for bits in combinations([1 << bit for bit in range(BITS)], num_flips)
    )
    masks = np.fromiter(map(sum, flips), np.uint64).view(np.int64)
    return spark.createDataFrame(pa.table({"move": masks})).withColumn(
        "syndrome", _syndrome(col("move"))
    )


def build_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build (source, target) edges that transitively connect distinct ``fingerprint`` values within ``max_distance`` bits."""
    spark = fingerprints.sparkSession
    fingerprint_column = col("fingerprint")
    syndrome = col("syndrome")
    correction_mask = call_function("shiftleft", (syndrome != 0).cast("long"), syndrome)
    # Set the partition count explicitly because the input is small but expensive to process.
    repartitioned_df = fingerprints.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), fingerprint_column
    )
    anchored_df = repartitioned_df.select(
        fingerprint_column, _syndrome(fingerprint_column).alias("syndrome")
    ).withColumn("home", fingerprint_column.bitwiseXOR(correction_mask))

    buckets = anchored_df.groupBy(col("home").alias("anchor")).agg(
        collect_list(fingerprint_column).alias("residents")
    )
    probes = (
        anchored_df.join(
            broadcast(_moves(spark, COVERING_RADIUS + max_distance)), "syndrome"
        ).withColumn("anchor", fingerprint_column.bitwiseXOR(col("move")))
        # A pair would be compared at both home anchors; only the higher one is needed.
        .filter(col("anchor") >= col("home"))
    )
    matches = F.filter(
        "residents",
        lambda candidate: bit_count(candidate.bitwiseXOR(fingerprint_column))
        <= max_distance,
    )
    if max_distance >= 2 * COVERING_RADIUS:
        # All fingerprints in a bucket match each other at this distance, so one edge connects to them all.
        matches = F.slice(sort_array(matches), 1, 1)
    candidates = probes.join(buckets.hint("shuffle_hash"), "anchor")
    return candidates.select(
        fingerprint_column.alias("source"), explode(matches).alias("target")
    ).filter("source != target")


def _compute_components(doc_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return a materialized table with the ``first`` row (by ``rank``) and ``size`` of each ``fingerprint``'s component."""
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {MAX_SUPPORTED_DISTANCE}."
        )
    first_row = F.min(struct("rank", "fingerprint"))
    distinct_df = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            *alias_columns(first=first_row, size=count("*"))
        )
    )
    scope = TempColumnScope(distinct_df)
    matched_node = scope.look_up(
        connected_components(build_near_duplicate_edges(distinct_df, max_distance)),
        node=col("fingerprint"),
    )
    memberships = materialize(
        scope.finish(root=coalesce(matched_node["component"], "fingerprint"))
    )

    components = materialize(
        memberships.groupBy("root").agg(
            *alias_columns(first=F.min("first"), size=F.sum("size"))
        )
    )
    return materialize(
        memberships.select("fingerprint", "root").join(components, "root").drop("root")
    )


def _row_sort_key() -> Column:
    """Return a sort key that orders rows by id (nulls last) and breaks ties by text hash."""
    return struct(
        *alias_columns(
            unnamed=col("doc_id").isNull(),
            doc_id="doc_id",
            text_hash=xxhash64(utf8_bytes("text")),
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``rank`` and ``fingerprint``, with the ``first`` row and ``size`` of its component."""
    doc_fingerprints = materialize(
        docs.select(
            *alias_columns(
                rank=_row_sort_key(), fingerprint=fingerprint("text", shingle_words)
            )
        )
    )
    return doc_fingerprints.join(
        _compute_components(doc_fingerprints, max_distance), "fingerprint"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row of ``docs`` (doc_id, text).

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Long texts are not truncated. Null and blank texts have
    fingerprint 0 and are matched like any other. Matching uses only the text, so a duplicate row
    appears twice in one group and a duplicate id may appear in two groups. ``component_id`` is null
    only if all ids in the group are null. Empty input gives empty output, and other columns are ignored.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        *alias_columns(
            doc_id="rank.doc_id",
            fingerprint="fingerprint",
            component_id="first.rank.doc_id",
            component_size="size",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group from ``find_near_duplicate_groups``.

    If several rows share that id and text, only one of them is kept.
    """
    group_members = _assign_components(docs, shingle_words, max_distance).filter(
        col("size") > 1
    )
    decisions = group_members.groupBy("rank.doc_id", "rank.text_hash").agg(
        *alias_columns(
            stays=bool_or(col("rank") == col("first.rank")), repeated=count("*") > 1
        )
    )
    decisions = materialize(decisions.filter(~col("stays") | col("repeated")))
    scope = TempColumnScope(docs)
    text_hash = scope.keep(xxhash64(utf8_bytes("text")))
    decision = scope.look_up(decisions, doc_id=col("doc_id"), text_hash=text_hash)

    columns = all_columns(docs)
    unique_docs = scope.rows.filter(decision.isNull()).select(*columns)
    if decisions.filter("stays").isEmpty():
        return unique_docs
    exact_duplicate_groups = scope.rows.filter(decision["stays"]).groupBy(
        "doc_id", text_hash
    )
    return unique_docs.union(
        exact_duplicate_groups.agg(first(struct(*columns)).alias("row")).select("row.*")
    )
