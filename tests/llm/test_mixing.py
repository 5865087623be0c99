"""Tests for source mixing: per-source targets against a reference implementation, and sampling properties."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyetl.llm import queries
from skyetl.llm.mixing import fixed_weights, mix_sources, explode_copies
from tests.llm.corpus import (
    assert_preserves_other_columns,
    assert_no_python_udfs_or_cross_joins,
    create_df,
    with_conflicting_columns,
)

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(
    sizes: dict, weights: dict, budget_ratio: float, max_copies: int
) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped_targets
        }
        budget = budget_ratio * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def test_source_mix_matches_reference_targets(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").collect()
    word_counts = [len((doc.text or "").encode().split()) for doc in docs]
    sizes, max_doc_sizes = Counter(), Counter()
    for doc, size in zip(docs, word_counts, strict=True):
        sizes[doc.source] += size
        max_doc_sizes[doc.source] = max(max_doc_sizes[doc.source], size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: [5, 2, 1][rank % 3] for rank, source in enumerate(sorted_sources)},
        1.5,
        2,
    )

    mixed = queries.source_mix(spark, corpus)
    assert_no_python_udfs_or_cross_joins(mixed)
    rows, sampled_sizes = mixed.collect(), Counter()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        zip([d.doc_id for d in docs], word_counts, strict=True)
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.taken == row.copies * row.size
            and abs(row.copies - row.target / row.source_size) < 1
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    rows = [
        (doc_id, "five words of a text", "hot", doc_id % 2) for doc_id in range(8000)
    ]

    def sample_doc_ids(seed: int, partitions: int) -> set[int]:
        docs = create_df(spark, rows, f"{SOURCED_DOCS_SCHEMA}, good int", partitions)
        mixed = mix_sources(
            docs,
            fixed_weights({"hot": 1}),
            1.25,
            prefer=lambda _: col("good"),
            seed=seed,
        )
        return {row.doc_id for row in mixed.filter("copies = 2").collect()}

    first_sample = sample_doc_ids(0, 2)
    second_sample = sample_doc_ids(1, 2)
    assert (
        len(first_sample) == len(second_sample) == 2000
        and first_sample != second_sample
    )
    assert first_sample == sample_doc_ids(0, 5)
    # The inclusion probabilities are 1/4 +/- 1/4 * 3/4 * 1/2.
    assert sum(doc_id % 2 for doc_id in first_sample) / 4000 == pytest.approx(
        0.34375, abs=0.02
    )


def test_handles_edge_case_rows_and_weights(spark):
    rng = random.Random(2)
    rows = [(None, "a " * rng.randrange(1, 40) + str(i), None) for i in range(300)]
    rows += [
        (1, None, "blank"),
        (2, " ", "blank"),
        (3, "one two", "unweighted"),
        (4, "one", "negative"),
    ]
    rows += [(5, "twice over", "small")] * 2
    weight_fn = fixed_weights({None: 1, "blank": 9, "negative": -1, "small": 1})
    mixed = mix_sources(
        with_conflicting_columns(create_df(spark, rows, SOURCED_DOCS_SCHEMA)),
        weight_fn,
        share=0.5,
        max_copies=3,
    )
    assert_preserves_other_columns(mixed, "size", "target", "copies")

    totals = (
        mixed.groupBy("source")
        .agg(F.max("target"), F.sum("taken"), F.sum("copies"))
        .collect()
    )
    totals = {source: tuple(aggregates) for source, *aggregates in totals}
    target, sampled_size, copies = totals.pop(None)
    assert sampled_size == pytest.approx(target, rel=0.03)
    assert totals == {
        "blank": (0, 0, 0),
        "unweighted": (0, 0, 0),
        "negative": (0, 0, 0),
        "small": (12, 12, 6),
    }
    assert Counter(row["copy"] for row in explode_copies(mixed).collect()) == {
        0: copies + 2,
        1: 2,
        2: 2,
    }
