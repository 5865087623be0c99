"""Benchmark decontamination using one FM-index per shard of the training corpus.

Each task splits its documents into shards of a few megabytes, indexes all words in a shard, runs a
backward search for the benchmark n-grams, locates the matches and merges them into spans to remove.
The documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from skyetl.functions import alias_columns
from skyetl.llm.columns import unique_column_name, utf8_bytes
from skyetl.llm.fm_index import ABSENT, FMIndex
from skyetl.llm.words import (
    TokenizedTexts,
    expand_ranges,
    iter_text_chunks,
    merge_spans,
    lengths_to_offsets,
    split_words,
)
from skyetl.runtime import materialize

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN),
        "item_ids": pa.list_(pa.string()),
        "rest": pa.binary(),
    }
)
# Symbol that separates documents in a shard's index. Higher symbols represent words.
_DOCUMENT_SEPARATOR = 1


class _BenchmarkNgrams(NamedTuple):
    """The distinct n-grams in a benchmark block, with their token IDs, lengths and source item IDs."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray
    item_ids: pa.Array


def _extract_ngrams(items: pa.Table, ngram_size: int) -> _BenchmarkNgrams:
    tokens = split_words(items["text"].to_pylist())
    item_starts = tokens.bounds[:-1]
    word_counts = np.diff(tokens.bounds)
    starts, item_indices = expand_ranges(
        item_starts,
        item_starts + np.maximum(word_counts - ngram_size + 1, word_counts > 0),
    )
    codes = np.lib.stride_tricks.sliding_window_view(
        np.pad(tokens.codes, (0, ngram_size)), ngram_size
    )[starts]
    codes[np.arange(ngram_size) >= word_counts[item_indices, None]] = ABSENT

    codes, ngram_ids, ngram_counts = np.unique(
        codes, axis=0, return_inverse=True, return_counts=True
    )
    flat_item_ids = (
        items["item_id"]
        .combine_chunks()
        .take(item_indices[np.argsort(ngram_ids.ravel())])
    )
    item_ids = pa.LargeListArray.from_arrays(
        lengths_to_offsets(ngram_counts), flat_item_ids
    )
    return _BenchmarkNgrams(
        tokens.vocabulary, codes, (codes != ABSENT).sum(axis=1), item_ids
    )


def _broadcast_ngram_blocks(
    benchmark: DataFrame, ngram_size: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Yield the broadcast n-grams of each benchmark block of about ``block_bytes``. Always yields at least one block."""
    items = benchmark.select(
        *alias_columns(item_id=col("item_id").cast("string"), text=utf8_bytes("text"))
    ).distinct()
    total_bytes = items.agg(
        F.sum(length("text") + length(utf8_bytes("item_id")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_idx in range(num_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            tuple(_extract_ngrams(block_items.toArrow(), ngram_size))
        )


def _find_occurrences(
    tokens: TokenizedTexts, ngrams: _BenchmarkNgrams
) -> dict[int, list[tuple[int, int]]]:
    """Return the (n-gram index, start word offset) of every match in a shard, grouped by document."""
    index = FMIndex(
        np.insert(
            tokens.codes + _DOCUMENT_SEPARATOR + 1,
            tokens.bounds[1:],
            _DOCUMENT_SEPARATOR,
        )
    )
    shard_codes = pc.add(
        pc.index_in(ngrams.vocabulary, value_set=tokens.vocabulary),
        _DOCUMENT_SEPARATOR + 1,
    )
    symbols = shard_codes.fill_null(ABSENT).to_numpy().astype(np.int32)
    suffix_ranks, ngram_ids = expand_ranges(
        *index.search(symbols[ngrams.codes], ngrams.lengths)
    )

    positions = index.locate(suffix_ranks)
    doc_starts = tokens.bounds + np.arange(len(tokens.bounds))
    doc_indices = np.searchsorted(doc_starts, positions, side="right") - 1
    occurrences_by_doc = defaultdict(list)
    for doc_idx, *occurrence in np.column_stack(
        [doc_indices, ngram_ids, positions - doc_starts[doc_indices]]
    ).tolist():
        occurrences_by_doc[doc_idx].append(occurrence)
    return occurrences_by_doc


def _search_shard(
    texts: list[bytes], prev_results: list[dict | None], ngrams: _BenchmarkNgrams
) -> Iterator[dict]:
    """Yield each text's match result, merged with its result from previous benchmark blocks."""
    tokens = split_words(texts)
    occurrences = _find_occurrences(tokens, ngrams)
    for doc_idx, (text, n_words, prev_result) in enumerate(
        zip(texts, np.diff(tokens.bounds).tolist(), prev_results, strict=True)
    ):
        result = prev_result or {"n_words": n_words, "spans": [], "item_ids": []}
        if doc_idx in occurrences:
            ngram_ids, starts = np.array(occurrences[doc_idx]).T
            prev_spans = np.array(
                [[span["start"], span["end"]] for span in result["spans"]], np.int64
            ).reshape(-1, 2)
            spans = merge_spans(
                np.append(starts, prev_spans[:, 0]),
                np.append(starts + ngrams.lengths[ngram_ids], prev_spans[:, 1]),
            )
            item_ids = (
                ngrams.item_ids.take(np.unique(ngram_ids))
                .flatten()
                .drop_null()
                .unique()
                .to_pylist()
            )
            offsets = [
                0,
                *(
                    offset
                    for span in spans
                    for offset in tokens.byte_range(doc_idx, *span)
                ),
                len(text),
            ]
            result |= {
                "spans": [{"start": start, "end": end} for start, end in spans],
                "item_ids": sorted({*item_ids, *result["item_ids"]}),
                "rest": b"".join(
                    text[start:end]
                    for start, end in zip(offsets[::2], offsets[1::2], strict=True)
                ),
            }
        yield result


def _findings(block: Broadcast, prev_result: Column, shard_bytes: int) -> Column:
    @arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def search_shards(texts: pa.Array, prev_results: pa.Array) -> pa.Array:
        ngrams = _BenchmarkNgrams(*block.value)
        results = []
        for row_slice, shard in iter_text_chunks(texts, shard_bytes):
            results += _search_shard(shard, prev_results[row_slice].to_pylist(), ngrams)
        return pa.array(results, _MATCH_RESULT_TYPE)

    return search_shards(utf8_bytes("text"), prev_result)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the words in each ``text`` that are covered by an n-gram from ``benchmark`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``ngram_size`` consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``,
    ``spans`` (half-open word ranges), ``n_hit`` (number of words in the spans), ``item_ids`` (sorted as
    strings), ``contaminated`` and ``clean_text`` (the text with the spans removed).

    The benchmark is broadcast in blocks of about ``block_bytes``. Each additional block requires
    another materialized pass over the documents, but does not change the result.

    Null and empty texts have no words and are returned unchanged. A text longer than ``shard_bytes`` is
    indexed without splitting. Duplicate documents are searched independently. Items without words match
    nothing, duplicate item IDs are listed once, and an item with a null ID flags words but is omitted
    from ``item_ids``. Either input may be empty.
    """
    if ngram_size < 1:
        raise ValueError("A window must have at least one word.")
    result_col = unique_column_name(docs, "findings")
    annotated = docs.withColumn(
        result_col, lit(None).cast(from_arrow_type(_MATCH_RESULT_TYPE))
    )
    result = col(result_col)
    for block_idx, block in enumerate(
        _broadcast_ngram_blocks(benchmark, ngram_size, block_bytes)
    ):
        annotated = materialize(annotated) if block_idx else annotated
        annotated = annotated.withColumn(
            result_col, _findings(block, result, shard_bytes)
        )
    n_hit = aggregate(
        result["spans"],
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    output_cols = {
        "n_words": result["n_words"],
        "spans": result["spans"],
        "n_hit": n_hit,
        "item_ids": result["item_ids"],
        "contaminated": size(result["spans"]) > 0,
        "clean_text": coalesce(result["rest"].cast("string"), "text"),
    }
    return annotated.withColumns(output_cols).drop(result_col)
