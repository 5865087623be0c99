"""Tests for the FM-index against brute-force references, and for the removal of contaminated spans."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skyetl.llm.decontamination import find_contamination
from skyetl.llm.fm_index import ABSENT, FMIndex, suffix_array
from tests.llm.corpus import (
    assert_preserves_other_columns,
    create_df,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
symbol_lists = st.lists(st.sampled_from([1, 1, 1, 2, 3, 70_000]), max_size=200)


@given(symbol_lists)
@settings(deadline=None, database=None)
def test_suffix_array_matches_naive_sort(text):
    text = [*text, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(
    symbol_lists,
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
    st.integers(1, 20),
)
@settings(deadline=None, database=None)
def test_fm_index_locates_all_occurrences(text, pattern, sample_interval):
    index = FMIndex(np.array(text), sample_interval)
    padded = [symbol if symbol in text else ABSENT for symbol in pattern] + [ABSENT]
    low, high = index.search(np.array([padded]), np.array([len(pattern)]))
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low[0], high[0]))) == expected


def test_matches_brute_force_with_small_shards_and_blocks(spark):
    rng = random.Random(6)
    docs = [
        (i, generate_text(rng, rng.randrange(120), vocabulary=6)) for i in range(80)
    ]
    items = [
        (i, generate_text(rng, rng.randrange(3, 9), vocabulary=7)) for i in range(12)
    ]
    result = find_contamination(
        create_df(spark, docs),
        create_df(spark, items, ITEMS_SCHEMA),
        4,
        shard_bytes=900,
        block_bytes=80,
    )
    for row in result.collect():
        words, matched_positions, item_ids = row.text.split(), set(), set()
        for item_id, text in items:
            item_words = text.split()
            for ngram in [
                item_words[start : start + 4]
                for start in range(max(len(item_words) - 3, 1))
            ]:
                for start in range(len(words)):
                    if words[start : start + len(ngram)] == ngram:
                        matched_positions.update(range(start, start + len(ngram)))
                        item_ids.add(str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(matched_positions),
            sorted(item_ids),
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            matched_positions
        )
        assert row.clean_text.split() == [
            word
            for position, word in enumerate(words)
            if position not in matched_positions
        ]


def test_removes_contaminated_spans_without_matching_across_documents(spark):
    filler = "filler " * 300_000
    expected = {
        "Ünder: ONE, two—three; four!\nfive": "Ünder: !\nfive",
        "ends with one": "ends with one",
        "two—three four": "two—three four",
        f"{filler}one two—three four": filler,
        None: None,
        "": "",
    }
    docs = with_conflicting_columns(
        create_df(spark, [(None, text) for text in expected], partitions=1)
    )
    result = find_contamination(
        docs,
        with_conflicting_columns(
            create_df(spark, [(1, "one two—three four")], ITEMS_SCHEMA)
        ),
    )
    rows = result.collect()
    assert {row.text: row.clean_text for row in rows} == expected
    assert all(row.contaminated == (row.text != row.clean_text) for row in rows)
    assert_preserves_other_columns(result, "n_words", "spans")


def test_empty_benchmark_has_no_matches(spark):
    result = find_contamination(
        create_df(spark, [(1, "two words")]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert result.select("n_words", "n_hit", "item_ids", "contaminated").collect() == [
        (2, 0, [], False)
    ]
