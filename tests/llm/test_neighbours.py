"""Tests for graph-based approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from skyetl.llm import queries
from skyetl.llm.neighbours import build_index, measure_recall, find_nearest_neighbours
from skyetl.llm.pruned_graph import NO_NODE, GraphParams, PrunedGraph
from tests.llm.corpus import create_df, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def recall_at_10(
    neighbours: list, vectors: dict[int, list[float]], query_ids: list[int]
) -> float:
    """Compute recall@10 against exact search, asserting that every score and rank is correct."""
    hits = 0
    for query_id in query_ids:
        distances = {
            vec_id: math.dist(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        rows = sorted(
            (row.score, row.vec_id, row.rank)
            for row in neighbours
            if row.query_id == query_id
        )
        assert rows == [
            (pytest.approx(distances[row[1]], rel=1e-12), row[1], rank)
            for rank, row in enumerate(rows, 1)
        ]
        assert len(rows) == 10
        hits += len(
            {row[1] for row in rows}
            & set(
                sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:10]
            )
        )
    return hits / 10 / len(query_ids)


def test_strict_pruning_keeps_graph_navigable_and_relaxation_adds_edges():
    collinear_points = np.arange(200.0)[:, None]
    strict, relaxed = (
        PrunedGraph.build(collinear_points, GraphParams(8, 32, factor))
        for factor in (1.0, 2.0)
    )
    assert (strict.edges != NO_NODE).sum() < (relaxed.edges != NO_NODE).sum()
    assert strict.search(collinear_points + 0.25, 8)[0][:, 0].tolist() == list(
        range(200)
    )


def test_search_reaches_all_nodes_when_beam_width_equals_shard_size():
    vectors = np.random.default_rng(1).normal(size=(300, 40))
    graph = PrunedGraph.build(vectors, GraphParams(degree=2, build_beam=4))
    assert sorted(graph.search(vectors[:1], 300)[0][0]) == list(range(300))


def test_recall_across_shards_and_blocks_with_dense_cluster_and_duplicates(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(4500, 48))
    matrix[::3] = matrix[0] + rng.normal(scale=0.01, size=(1500, 48))
    matrix[1::9] = matrix[1]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = with_conflicting_columns(
        create_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    )
    index = build_index(embeddings, shard_rows=2000)
    assert index.selectExpr("sum(size(ids))", "count(DISTINCT shard)").first() == (
        4500,
        3,
    )
    neighbours = find_nearest_neighbours(
        index, embeddings.filter("vec_id % 50 = 0"), block_rows=50
    ).collect()
    assert recall_at_10(neighbours, vectors, list(range(0, 4500, 50))) >= 0.97


def test_measure_recall_matches_reference_for_low_quality_index(spark):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(900, 32)).tolist()))
    embeddings = create_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings, GraphParams(degree=3, build_beam=4))
    query_vectors = embeddings.filter("vec_id < 40")
    expected = recall_at_10(
        find_nearest_neighbours(index, query_vectors, beam=12).collect(),
        vectors,
        list(range(40)),
    )
    assert (
        measure_recall(index, query_vectors, beam=12) == pytest.approx(expected)
        and expected < 0.9
    )


def test_recall_on_sample_corpus(spark, sample_corpus):
    vectors = {
        row.vec_id: row.embedding
        for row in spark.read.parquet(f"{sample_corpus}/embeddings.parquet").collect()
    }
    neighbours = queries.embedding_neighbours(spark, sample_corpus).collect()
    assert (
        recall_at_10(
            neighbours, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.97
    )


def test_ignores_invalid_vectors(spark, odd_corpus, empty_corpus):
    neighbours = sorted(
        map(tuple, queries.embedding_neighbours(spark, odd_corpus).collect())
    )
    distance = math.sqrt(5)
    assert neighbours == [
        (0, 1, 250, 0.0),
        (0, 2, 300, distance),
        (300, 1, 0, distance),
        (300, 2, 250, distance),
    ]
    assert queries.embedding_neighbours(spark, empty_corpus).isEmpty()


def test_deduplicates_vector_ids(spark):
    rows = [
        (1, [1.0]),
        (1, [1.0]),
        (2, [3.0]),
        (2, [3.0]),
        (2, [4.0]),
        (3, [math.inf]),
        (4, [1e30]),
        (5, [1.0, 1.0]),
    ]
    embeddings = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    neighbours = find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id IN (1, 5)")
    ).collect()
    assert sorted(map(tuple, neighbours)) == [(1, 1, 2, 2.0), (1, 2, 4, 1e30)]


@pytest.mark.parametrize("scale", [2.0**-100, 1.0, 2.0**100])
@pytest.mark.parametrize("offset", [0.0, 2.0**28])
def test_recall_is_unaffected_by_float32_range_and_precision(scale, offset):
    base_vectors = (
        np.random.default_rng(4)
        .normal(size=(600, 8))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors = (base_vectors + offset) * scale
    graph = PrunedGraph.build(vectors, GraphParams())
    assert len(graph.entries) < 40
    assert graph.search(vectors, 16)[0][:, 0].tolist() == list(range(600))


def test_graph_stays_connected_when_hub_reverse_edges_exceed_max_degree():
    star_vectors = np.vstack([np.zeros(400), np.eye(400)]) + 1
    graph = PrunedGraph.build(star_vectors, GraphParams(degree=4, build_beam=8))
    for node, edges in enumerate(graph.edges):
        targets = edges[edges != NO_NODE].tolist()
        assert targets and node not in targets and len({*targets}) == len(targets)
    assert sorted(graph.search(star_vectors[:1], 401)[0][0]) == list(range(401))
