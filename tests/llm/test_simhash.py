"""Test SimHash fingerprints against a per-bit majority vote, and clusters against all-pairs comparison."""

import random
import re
from collections import Counter

import pytest
import xxhash

from skyetl.llm import queries
from skyetl.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_near_duplicate_edges,
)
from tests.llm.corpus import (
    assert_preserves_other_columns,
    create_df,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if left not in component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_clusters(nodes: set[int], max_distance: int) -> set[frozenset]:
    return find_connected_components(
        nodes,
        [
            (a, b)
            for a in nodes
            for b in nodes
            if a < b and hamming_distance(a, b) <= max_distance
        ],
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edges_preserve_connected_components(spark, max_distance):
    rng = random.Random(4)
    nodes = set()
    for fingerprint in [
        0,
        2**63,
        2**64 - 1,
        *[rng.getrandbits(64) for _ in range(150)],
    ]:
        for _ in range(5):
            nodes.add(fingerprint - 2**64 * (fingerprint >> 63))
            fingerprint ^= sum(
                1 << bit
                for bit in {
                    *rng.choices([0, 63, *range(0, 64, 3)], k=rng.randint(1, 4))
                }
            )
    edges = build_near_duplicate_edges(
        create_df(spark, [[node] for node in nodes], "fingerprint long"), max_distance
    ).collect()
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert find_connected_components(nodes, edges) == reference_clusters(
        nodes, max_distance
    )


def test_clusters_match_all_pairs_comparison(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").collect()
    doc_fingerprints = [(doc.doc_id, reference_fingerprint(doc.text)) for doc in docs]
    expected = Counter()
    for cluster in reference_clusters(
        {fingerprint for _, fingerprint in doc_fingerprints}, 2
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in cluster
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{fingerprint:016x}", min_doc_id, len(members))
            for doc_id, fingerprint in members
        )
    assert (
        Counter(map(tuple, queries.simhash_groups(spark, corpus).collect())) == expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = random.Random(5)
    common_text = generate_text(rng, 20_000)
    other_text = generate_text(rng, 50)
    null_id_text = generate_text(rng, 50)
    rows = [(doc_id, f"{common_text} {doc_id}") for doc_id in range(10, 20)] + [
        (None, common_text)
    ]
    rows += [
        (3, other_text),
        (3, other_text),
        (4, other_text.upper()),
        (4, "same id"),
        (None, null_id_text),
        (2, None),
        (1, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows))
    )
    expected = [
        (10, f"{common_text} 10"),
        (3, other_text),
        (4, "same id"),
        (None, null_id_text),
        (1, " "),
    ]
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)
    assert_preserves_other_columns(deduplicated_df)


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_groups(create_df(spark, []), max_distance=4)
