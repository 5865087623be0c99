"""Test the maximal-segment scan against its definition, and toxicity scores against held-out labels."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from skyetl.llm import queries, recipe
from skyetl.llm.segments import find_maximal_segments
from skyetl.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_preserves_other_columns,
    create_df,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up words used as placeholders for insults.
INSULTS = [f"zarglob{suffix}" for suffix in "aeiou"] + ["blurp", "Öxnit"]


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring positive segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (span_start, span_end)
        for span_start in range(start, end)
        for span_end in range(span_start + 1, end + 1)
    ]
    best_start, best_end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if (score := sum(scores[best_start:best_end])) <= 0:
        return []
    return [
        *reference_segments(scores, start, best_start),
        (best_start, best_end, score),
        *reference_segments(scores, best_end, end),
    ]


@given(st.lists(st.integers(-6, 5), max_size=30))
@settings(deadline=None, database=None, max_examples=300)
def test_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    gains = [
        (position, prefix_sums[position], prefix_sums[position + 1])
        for position, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(gains) == reference_segments(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    docs = []
    for doc_id in range(800):
        parts = [
            f"{generate_text(rng, 30)} {rng.choice(INSULTS) * (doc_id % 10 == 0)}"
            for _ in range(rng.randint(2, 6))
        ]
        docs.append((doc_id, " ".join(parts)))
    # Duplicates of a toxic document must not cause its benign words to be learned as toxic.
    docs += [
        (doc_id, "blurp blurp orchard meadow harvest")
        for doc_id in range(1000, 2000, 10)
    ]
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id, _ in docs] + [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    docs, labels = with_conflicting_columns(
        create_df(spark, docs)
    ), with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA))
    return fit_toxicity(docs, labels, max_labels=850)


def test_detects_toxic_passages_anywhere_in_long_text(spark, model):
    rng = random.Random(11)
    clean_texts = [generate_text(rng, 100_000) for _ in range(2)]
    toxic_text = f"{clean_texts[0]} “BLURP” and zargloby, öxnit! {clean_texts[1]} blurp zargloba blurp"
    rows = [
        (0, toxic_text),
        (1, " ".join(clean_texts)),
        (2, "orchard meadow harvest"),
        (3, None),
        (4, ""),
        (4, ""),
    ]
    scored_df = score_toxicity(with_conflicting_columns(create_df(spark, rows)), model)
    actual = scored_df.orderBy("doc_id").collect()
    assert [(passage.start, passage.end) for passage in actual[0].passages] == [
        (100_000, 100_004),
        (200_004, 200_007),
    ]
    assert actual[0].score > 0.9 and max(actual[1].score, actual[2].score) < 0.1
    assert [(row.score, row.passages) for row in actual[3:]] == [(0.0, [])] * 3
    assert_preserves_other_columns(scored_df, "score")


def test_scores_are_zero_without_toxic_labels(spark):
    docs_df = create_df(spark, [(1, "blurp"), (2, "fine")])
    for labels in ([], [(1, 0), (2, 0)]):
        scored_df = score_toxicity(
            docs_df, fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))
        )
        assert [row.score for row in scored_df.collect()] == [0.0, 0.0]


def test_scores_every_row(spark, odd_corpus, empty_corpus):
    rows = queries.toxicity_scores(spark, odd_corpus).collect()
    assert len(rows) == spark.read.parquet(f"{odd_corpus}/documents.parquet").count()
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.3)
        and row.held_out is not None
        for row in rows
    )
    assert queries.toxicity_scores(spark, empty_corpus).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, sample_corpus, tmp_path):
    labels_df = spark.read.parquet(f"{sample_corpus}/labels.parquet")
    scores_df = queries.toxicity_scores(spark, sample_corpus)
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    toxic_predictions, clean_predictions = (
        [row.predicted for row in held_out_rows if row.toxic == label]
        for label in (1, 0)
    )
    assert (
        sum(toxic_predictions) / len(toxic_predictions) >= 0.6
        and sum(clean_predictions) / len(clean_predictions) <= 0.05
    )

    flipped_labels_df = labels_df.withColumn(
        "toxic", when(recipe.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_corpus}/documents.parquet")
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )
