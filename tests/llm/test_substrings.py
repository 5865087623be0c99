"""Test anchor-and-extend substring deduplication against a brute-force sliding-window lookup."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from skyetl.llm import substrings
from skyetl.llm.substrings import DifferenceCover, remove_repeated_passages
from skyetl.runtime import session_settings
from tests.llm.corpus import create_df, generate_text, with_conflicting_columns


def reference_passage_removal(rows: list[tuple], window: int) -> Counter:
    tokenized_docs = [(doc_id, (text or "").split()) for doc_id, text in rows]
    min_id_by_window, results = {}, Counter()
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_id_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        duplicate_starts = [
            start
            for start in starts
            if min_id_by_window[tuple(words[start : start + window])] < doc_id
        ]
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window)
        }
        remaining_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), remaining_text] += 1
    return results


def run_passage_removal(docs_df, *args) -> Counter:
    return Counter(
        map(tuple, remove_repeated_passages(docs_df, *args).drop("spans").collect())
    )


def test_detects_full_windows_at_all_offset_pairs_and_ignores_shorter_passages(spark):
    rng = random.Random(7)
    rows = []
    for first_offset in range(31):
        for second_offset in range(31):
            passage = generate_text(rng, 50)
            rows += [
                (len(rows), "a " * first_offset + passage),
                (
                    len(rows) + 1,
                    "b " * second_offset + passage + " c" * (first_offset % 2),
                ),
            ]
        passage = generate_text(rng, 49)
        rows += [
            (len(rows), f"a {passage} a"),
            (len(rows) + 1, "b " * first_offset + passage + " b b"),
        ]
    actual = run_passage_removal(create_df(spark, rows))
    assert actual == reference_passage_removal(rows, 50)
    assert Counter(removed_count for _, _, removed_count, _ in actual)[50] == 31 * 31


@pytest.mark.parametrize(
    ("window", "cover"),
    [(9, DifferenceCover(7, (0, 1, 3))), (7, DifferenceCover(7, (1, 2, 4)))],
)
def test_overlapping_matches_with_null_negative_and_duplicate_ids(spark, window, cover):
    rng = random.Random(8)
    rows = [
        (
            rng.choice([None, *range(-20, 20)]),
            generate_text(rng, rng.randrange(150), vocabulary=3),
        )
        for _ in range(90)
    ]
    rows += [
        *rows[:10],
        (1, None),
        (2, ""),
        (30, "w0 " * 20_000),
        *[(doc_id, rows[0][1]) for doc_id in range(40, 90)],
    ]
    assert run_passage_removal(
        with_conflicting_columns(create_df(spark, rows)), window, cover
    ) == reference_passage_removal(rows, window)


def test_finds_first_occurrence_when_another_doc_shares_its_id_and_anchors(
    spark, tmp_path
):
    passage = generate_text(random.Random(9), 50)
    first_file_rows = [(5, f"{passage} more")]
    second_file_rows = [(5, passage.rpartition(" ")[0] + " differs"), (9, passage)]
    for rows in (first_file_rows, second_file_rows):
        create_df(spark, rows, partitions=1).write.mode("append").parquet(str(tmp_path))
    assert run_passage_removal(
        spark.read.parquet(str(tmp_path))
    ) == reference_passage_removal(first_file_rows + second_file_rows, 50)


@pytest.mark.parametrize("remembered", [1, 7, 1 << 12])
def test_result_is_independent_of_cross_batch_cache_size(
    spark, monkeypatch, remembered
):
    monkeypatch.setattr(substrings, "_PORTION_BYTES", 900)
    monkeypatch.setattr(substrings, "_REMEMBERED_RUNS", remembered)
    rng = random.Random(10)
    passages = [generate_text(rng, 12) for _ in range(9)]
    texts = [
        f"{generate_text(rng, rng.randrange(20))} {rng.choice(passages)} {generate_text(rng, 20, 2)}"
        for _ in range(300)
    ]
    rows = [(rng.randrange(-100, 100), text) for text in texts]
    assert run_passage_removal(
        create_df(spark, rows), 9, DifferenceCover(7, (0, 1, 3))
    ) == reference_passage_removal(rows, 9)


def test_common_passage_is_sent_to_its_group_once_per_task(monkeypatch):
    monkeypatch.setattr(substrings, "_PORTION_BYTES", 2000)
    passage = generate_text(random.Random(11), 50).encode()
    rows = [
        {"doc_id": doc_id, "version": 0, "text": passage, "is_copy": False}
        for doc_id in range(500)
    ]
    batches = list(
        substrings._RepeatedPassageSearch(50, DifferenceCover()).anchors(
            iter([pa.RecordBatch.from_pylist(rows)])
        )
    )
    assert len(batches) > 50
    assert {
        row["doc_id"]
        for batch in batches
        for row in batch.to_pylist()
        if not row["repeats"]
    } == {0}


def test_plan_reuses_text_shuffle(spark, sample_corpus):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = remove_repeated_passages(
            spark.read.parquet(f"{sample_corpus}/documents.parquet")
        )
        deduplicated_df.collect()
    assert (
        "ReusedExchange"
        in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rejects_invalid_difference_covers(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(create_df(spark, []), window=30)
