"""Approximate nearest neighbour search by Euclidean distance, using one robust-pruned graph per shard.

Vectors are hash-partitioned into shards of bounded size, so duplicates and dense clusters do not
cause skew. Each shard's graph is built by one task and stored as rows of an index table. Queries
run against every shard in blocks, and the per-shard results are merged into a global top k.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from skyetl.functions import is_true, alias_columns
from skyetl.llm.pruned_graph import NO_NODE, GraphParams, PrunedGraph
from skyetl.llm.words import expand_ranges, lengths_to_offsets
from skyetl.runtime import materialize

_INDEX_SCHEMA = """
    dimension int, shard long, node int, ids array<long>, vector array<double>, edges array<int>, is_entry boolean
"""
_BLOCK_ROWS = 8192
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_COGROUP_KEY = ["dimension", "shard", "block"]

# Returns a shard's candidate nearest nodes for each query vector in a batch.
_SearchFunction = Callable[[PrunedGraph, np.ndarray], np.ndarray]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda component: is_true(F.abs(component) < math.inf))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists(vector, lambda component: component != 0)
    )
    columns = alias_columns(
        id=col("vec_id").cast("long"), vector=vector, dimension=size(vector)
    )
    return embeddings.filter(is_valid).select(*columns)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id", "vector"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1).cast("long")))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values.ravel())


def _index_shard(shard: pa.Table, params: GraphParams) -> pa.Table:
    """Build a shard's graph and return one row per distinct vector, with its ids in ascending order."""
    vectors, node_ids, id_counts = np.unique(
        _to_matrix(shard["vector"]), axis=0, return_inverse=True, return_counts=True
    )
    graph = PrunedGraph.build(vectors, params)
    ids = shard["id"].to_numpy()
    num_nodes = len(vectors)
    return pa.table(
        {
            "dimension": shard["dimension"][:num_nodes],
            "shard": shard["shard"][:num_nodes],
            "node": np.arange(num_nodes, dtype=np.int32),
            "ids": _to_list_array(ids[np.lexsort([ids, node_ids.ravel()])], id_counts),
            "vector": _to_list_array(vectors, [vectors.shape[1]] * num_nodes),
            "edges": _to_list_array(graph.edges, [params.degree] * num_nodes),
            "is_entry": np.isin(np.arange(num_nodes), graph.entries),
        }
    )


def build_index(
    embeddings: DataFrame, params: GraphParams | None = None, shard_rows: int = 8192
) -> DataFrame:
    """Build and materialize an index of ``embeddings`` (vec_id, embedding), with about ``shard_rows`` rows per shard.

    A row is invalid and skipped if its id is null, or if its vector is null, empty, all zeros or has a
    null or non-finite component. Identical rows are deduplicated. Other columns are ignored.
    """
    valid_embeddings = _filter_valid_embeddings(embeddings)
    num_shards = max(math.ceil(valid_embeddings.count() / shard_rows), 1)
    by_shard = (
        valid_embeddings.distinct()
        .withColumn("shard", _hash_partition_id(num_shards))
        .groupBy("dimension", "shard")
    )
    return materialize(
        by_shard.applyInArrow(
            lambda shard: _index_shard(shard, params or GraphParams()), _INDEX_SCHEMA
        )
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, search_fn: _SearchFunction
) -> pa.Table:
    """Return each query's ``k`` nearest ids in one shard with exact distances, excluding the query's own id."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(nodes) and len(queries):
        nodes = nodes.sort_by("node")
        graph = PrunedGraph(
            _to_matrix(nodes["vector"]),
            _to_matrix(nodes["edges"]),
            np.flatnonzero(nodes["is_entry"]),
        )
        ids = nodes["ids"].combine_chunks()
        for start in range(0, len(queries), graph.batch_size):
            results.append(
                _search_batch(
                    graph, ids, queries.slice(start, graph.batch_size), k, search_fn
                )
            )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )


def _search_batch(
    graph: PrunedGraph,
    ids: pa.ListArray,
    queries: pa.Table,
    k: int,
    search_fn: _SearchFunction,
) -> tuple:
    vectors = _to_matrix(queries["vector"])
    query_ids = queries["id"].to_numpy()
    candidates = search_fn(graph, vectors)
    query_idx = np.nonzero(candidates != NO_NODE)[0]
    node_idx = candidates[candidates != NO_NODE]
    score = np.sqrt(
        np.square(graph.vectors[node_idx] - vectors[query_idx]).cumsum(axis=1)[:, -1]
    )

    # Duplicate vectors tie, so only a node's k + 1 smallest ids are needed: one may be the query's own id.
    offsets = ids.offsets.to_numpy()
    positions, candidate_idx = expand_ranges(
        offsets[node_idx], np.minimum(offsets[node_idx + 1], offsets[node_idx] + k + 1)
    )
    query_idx = query_idx[candidate_idx]
    vec_id = ids.values.to_numpy()[positions]
    score = score[candidate_idx]

    order = np.lexsort([vec_id, score, query_idx])
    order = order[vec_id[order] != query_ids[query_idx[order]]]
    order = order[
        np.sort(
            np.unique(
                np.column_stack([query_idx, vec_id])[order], axis=0, return_index=True
            )[1]
        )
    ]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_ids[query_idx[order]], vec_id[order], score[order]


def _search_all_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    search_fn: _SearchFunction,
    block_rows: int,
) -> DataFrame:
    valid_queries = _filter_valid_embeddings(queries)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(math.ceil(valid_queries.count() / block_rows), 1)
    replicated_queries = (
        valid_queries.distinct()
        .withColumn("block", _hash_partition_id(num_blocks))
        .withColumn("shard", _explode_partition_ids(num_shards))
    )
    cogrouped = (
        index.withColumn("block", _explode_partition_ids(num_blocks))
        .groupBy(_COGROUP_KEY)
        .cogroup(replicated_queries.groupBy(_COGROUP_KEY))
    )
    return (
        cogrouped.applyInArrow(
            lambda nodes, query_block: _search_shard(nodes, query_block, k, search_fn),
            _SEARCH_RESULT_SCHEMA,
        )
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("query_id").orderBy("score", "vec_id")
            ),
        )
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 160,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Beam search ``index`` for the ``k`` approximate nearest neighbours of each query (vec_id, embedding).

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the exact distance in double
    precision. Ties go to the smaller id. Candidates are rows with a different id and the same vector
    dimension; if there are fewer than ``k``, all are returned. Invalid queries (see ``build_index``)
    and empty inputs produce no rows. An id with multiple vectors is treated as a single query or
    neighbour, using the minimum distance.
    """

    def beam_search(graph: PrunedGraph, vectors: np.ndarray) -> np.ndarray:
        return graph.search(vectors, max(beam, k + 1))[0]

    return _search_all_shards(index, queries, k, beam_search, block_rows)


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 10, beam: int = 160
) -> float:
    """Return recall@k of beam search against brute-force ground truth, or 1.0 if there are no true neighbours."""

    def brute_force_search(graph: PrunedGraph, vectors: np.ndarray) -> np.ndarray:
        distances = [
            np.square(graph.vectors - vector).sum(axis=1) for vector in vectors
        ]
        return np.argsort(distances, axis=1)[:, : max(beam, k + 1)]

    retrieved = find_nearest_neighbours(index, queries, k, beam).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    ground_truth = _search_all_shards(
        index, queries, k, brute_force_search, _BLOCK_ROWS
    )
    recall = (
        ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        .agg(try_divide(count("hit"), count("*")))
        .first()[0]
    )
    return 1.0 if recall is None else recall
