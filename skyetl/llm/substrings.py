"""Remove long passages that also occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues whose differences give every residue modulo a period. Wherever
a passage starts in two documents, some shift smaller than the period therefore puts both starts on cover
positions. Anchors are n-grams of window - period + 1 words, hashed only at those positions (about
every fifth word). Any two occurrences of a window are still guaranteed to share an anchor.

Shared anchors are then extended in both directions to the windows that contain them, and a window is
removed if it occurs in an earlier document. Windows are grouped by 128-bit hash, not compared pairwise,
so a passage in a million documents produces a million rows, of which each task shuffles only a few to the
passage's group. Among identical texts only the earliest is searched; the others have all windows removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    col,
    collect_list,
    lit,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyetl.functions import alias_columns
from skyetl.llm.columns import utf8_bytes
from skyetl.llm.words import iter_text_chunks, merge_spans, lengths_to_offsets
from skyetl.runtime import materialize

# Odd multipliers of the rolling hash, one for each half of a word's 128-bit hash.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)
_HASH_COLUMNS = ("high", "low")
_PORTION_BYTES = 2 << 20
_REMEMBERED_RUNS = 1 << 19
# Documents are keyed by id, plus a hash of the text when ids are not unique.
_ROW_KEY = ["doc_id", "version"]
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_text": pa.binary(),
    }
)


@dataclass(frozen=True)
class DifferenceCover:
    """Residues whose differences give every residue modulo ``period``."""

    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        differences = {
            (left - right) % self.period
            for left in self.residues
            for right in self.residues
        }
        if len(differences) < self.period or not all(
            0 <= residue < self.period for residue in self.residues
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}."
            )


class _SortedNgrams(NamedTuple):
    """Word n-grams, sorted by hash and then by start offset."""

    starts: np.ndarray
    hashes: np.ndarray
    new_words: np.ndarray
    """Whether this is the n-gram's first occurrence in the batch."""
    new_in_document: np.ndarray
    """Whether this is the n-gram's first occurrence in its document."""


class _RepeatedNgramCache:
    """Per-task cache of n-grams already emitted as repeated, each with the id of the emitted document.

    The hash table has a fixed size. Eviction is safe: the n-gram is simply emitted again.
    """

    def __init__(self, halves: int) -> None:
        self._hashes = np.zeros((halves, _REMEMBERED_RUNS), np.int64)
        self._ids = np.full(_REMEMBERED_RUNS, np.iinfo(np.int64).max)

    def remember(self, hashes: np.ndarray, ids: np.ndarray) -> None:
        """Cache the n-gram hashes with their document ids."""
        slots, first_indices = np.unique(
            hashes[0] % _REMEMBERED_RUNS, return_index=True
        )
        self._hashes[:, slots], self._ids[slots] = (
            hashes[:, first_indices],
            ids[first_indices],
        )

    def has_earlier(self, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return whether each n-gram is cached with a smaller document id."""
        slots = hashes[0] % _REMEMBERED_RUNS
        return (self._ids[slots] < ids) & (self._hashes[:, slots] == hashes).all(axis=0)


class _TokenizedBatch:
    """The concatenated words of a batch of documents. Start offsets index into the whole batch."""

    def __init__(self, rows: pa.RecordBatch, texts: list[bytes]) -> None:
        digests = [
            b"".join(map(xxhash.xxh3_128_digest, text.split())) for text in texts
        ]
        self._rows = rows
        self._words = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        self.bounds = lengths_to_offsets([len(digest) // 16 for digest in digests])
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.position = np.arange(len(self._words)) - self.bounds[self.row]
        self.words_left = np.diff(self.bounds)[self.row] - self.position

    def _hash(self, starts: np.ndarray, length: int, half: int) -> np.ndarray:
        """Compute a polynomial hash of the ``length`` words at each start offset, using one half of each word hash."""
        multiplier = _HASH_MULTIPLIERS[half]
        num_words = len(self._words)
        powers = np.cumprod(np.full(num_words, multiplier, np.uint64))
        inverse_powers = np.cumprod(
            np.full(num_words, pow(multiplier, -1, 2**64), np.uint64)
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(self._words[:, half] * powers))
        return (
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        ).view(np.int64)

    def runs(self, is_start: np.ndarray, length: int, halves: int) -> _SortedNgrams:
        """Return the n-grams of ``length`` words that begin where ``is_start`` is true and fit within their document."""
        starts = np.flatnonzero(is_start & (self.words_left >= length))
        hashes = np.array([self._hash(starts, length, half) for half in range(halves)])
        order = np.lexsort(hashes)
        starts, hashes = starts[order], hashes[:, order]
        is_new_ngram = np.ones(len(starts), bool)
        is_new_ngram[1:] = (hashes[:, 1:] != hashes[:, :-1]).any(axis=0)
        return _SortedNgrams(
            starts,
            hashes,
            is_new_ngram,
            is_new_ngram | (np.diff(self.row[starts], prepend=-1) != 0),
        )

    def sightings(
        self, ngrams: _SortedNgrams, cache: _RepeatedNgramCache
    ) -> pa.RecordBatch:
        """Return each document's distinct n-grams, flagging those this task has also seen with a lower or higher id."""
        starts, hashes, is_new_ngram = (
            values[..., ngrams.new_in_document] for values in ngrams[:3]
        )
        group_starts = np.flatnonzero(is_new_ngram)
        group_ids = np.cumsum(is_new_ngram) - 1
        rows = self._rows.select(_ROW_KEY).take(self.row[starts])
        ids = rows["doc_id"].to_numpy()
        has_earlier = (
            ids > np.minimum.reduceat(ids, group_starts)[group_ids]
        ) | cache.has_earlier(hashes, ids)
        has_later = ids < np.maximum.reduceat(ids, group_starts)[group_ids]
        cache.remember(
            hashes[:, has_later & ~has_earlier], ids[has_later & ~has_earlier]
        )
        columns = {
            **{name: rows[name] for name in _ROW_KEY},
            "repeats": has_earlier,
            "is_repeated": has_later,
            "position": self.position[starts],
            **dict(zip(_HASH_COLUMNS, np.where(has_earlier, 0, hashes), strict=False)),
        }
        # Restore text order so the rows compress better in the shuffle.
        return pa.record_batch(columns).take(np.argsort(starts))

    def marked(self, ngrams: _SortedNgrams) -> np.ndarray:
        """Return a mask of the words that start any occurrence of an n-gram flagged in their document's ``marks``."""
        bitmaps = self._rows["marks"]
        is_marked = np.zeros(len(self.row), bool)
        blocks, bits = (field.to_numpy() for field in bitmaps.flatten().flatten())
        block_starts = (
            np.repeat(self.bounds[:-1], bitmaps.value_lengths().fill_null(0))
            + 64 * blocks
        )
        block_indices, bit_offsets = np.nonzero(
            np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
        )
        is_marked[block_starts[block_indices] + bit_offsets] = True
        is_marked[ngrams.starts] = is_marked[ngrams.starts[ngrams.new_in_document]][
            np.cumsum(ngrams.new_in_document) - 1
        ]
        return is_marked


def _flag_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Add ``is_copy``, which is true if a document with a smaller id has the same text."""
    digests = materialize(
        texts.select(*_ROW_KEY, unhex(sha2("text", 256)).alias("digest"))
    )
    id_ranges = digests.groupBy("digest").agg(
        *alias_columns(earliest=F.min("doc_id"), latest=F.max("doc_id"))
    )
    duplicates = digests.join(
        materialize(id_ranges.where("earliest < latest")), "digest"
    ).where("earliest < doc_id")
    duplicates = materialize(
        duplicates.select(*_ROW_KEY, lit(True).alias("is_copy")).distinct()
    )
    return texts.join(duplicates, _ROW_KEY, "left").fillna({"is_copy": False})


def _iter_searchable_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_TokenizedBatch]:
    """Yield tokenized batches, skipping ``is_copy`` rows and rows with a null id or, if joined, null ``marks``.

    Rows with the same key share their marks, so each batch is deduplicated by key.
    """
    for batch in batches:
        batch = batch.filter(pc.invert(batch["is_copy"])).drop_null()
        _, unique_indices = np.unique(
            [batch[name].to_numpy() for name in _ROW_KEY], axis=1, return_index=True
        )
        batch = (
            batch if len(unique_indices) == len(batch) else batch.take(unique_indices)
        )
        for row_slice, texts in iter_text_chunks(batch["text"], _PORTION_BYTES):
            yield _TokenizedBatch(batch[row_slice], texts)


@dataclass(frozen=True)
class _RepeatedPassageSearch:
    """The three passes over the texts, each implemented as a ``mapInArrow`` function."""

    window: int
    cover: DifferenceCover

    def _anchors_of(self, tokens: _TokenizedBatch) -> _SortedNgrams:
        in_cover = np.isin(np.arange(self.cover.period), self.cover.residues)[
            tokens.position % self.cover.period
        ]
        has_windows = tokens.position + tokens.words_left >= self.window
        return tokens.runs(
            in_cover & has_windows, self.window - self.cover.period + 1, halves=1
        )

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the anchor occurrences at all cover positions."""
        cache = _RepeatedNgramCache(halves=1)
        for tokens in _iter_searchable_batches(batches):
            yield tokens.sightings(self._anchors_of(tokens), cache)

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the occurrences of windows that contain a marked anchor."""
        period = self.cover.period
        cache = _RepeatedNgramCache(halves=2)
        for tokens in _iter_searchable_batches(batches):
            mark_prefix_sums = lengths_to_offsets(
                np.pad(tokens.marked(self._anchors_of(tokens)), (0, period - 1))
            )
            contains_anchor = mark_prefix_sums[period:] > mark_prefix_sums[:-period]
            yield tokens.sightings(
                tokens.runs(contains_anchor, self.window, halves=2), cache
            )

    def removals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document with its marked windows removed, or all windows if it is an exact duplicate."""
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"], _PORTION_BYTES):
                rows = batch[row_slice]
                tokens = _TokenizedBatch(
                    rows,
                    pc.if_else(rows["marks"].is_valid(), rows["text"], b"").to_pylist(),
                )
                repeats = tokens.marked(
                    tokens.runs(tokens.position >= 0, self.window, halves=2)
                )
                metadata_rows = rows.select(["doc_id", "is_copy"]).to_pylist()
                documents = zip(
                    texts,
                    np.split(repeats, tokens.bounds[1:-1]),
                    metadata_rows,
                    strict=True,
                )
                results = [
                    self._without(text, start_mask, **metadata)
                    for text, start_mask, metadata in documents
                ]
                yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)

    def _without(
        self, text: bytes, repeats: np.ndarray, doc_id: int | None, is_copy: bool
    ) -> dict:
        words = text.split()
        starts = (
            np.arange(len(words) - self.window + 1)
            if is_copy
            else np.flatnonzero(repeats)
        )
        spans = merge_spans(starts, starts + self.window)
        num_words = len(words)
        for start, end in reversed(spans):
            del words[start:end]
        return dict(
            zip(
                _RESULT_SCHEMA.names,
                (doc_id, num_words, num_words - len(words), spans, b" ".join(words)),
                strict=True,
            )
        )


def _build_position_bitmaps(
    texts: DataFrame,
    find_occurrences: Callable,
    hash_columns: Sequence[str],
    condition: str,
) -> DataFrame:
    """Collect each document's positions of n-gram occurrences that satisfy ``condition`` into 64-bit bitmaps.

    Occurrences that a task has already identified as duplicates need no comparison across tasks.
    They are shuffled without their hash, which limits skew from common passages. An occurrence's
    partition therefore depends on the row order of ``texts``, which must be the same on task retries.
    """
    schema = (
        "doc_id long, version int, repeats boolean, is_repeated boolean, position long"
    )
    occurrences = texts.mapInArrow(
        find_occurrences,
        ", ".join([schema, *[f"{name} long" for name in hash_columns]]),
    )
    window_spec = Window.partitionBy(
        *hash_columns, when(col("repeats"), col("doc_id").bitwiseXOR(col("version")))
    )
    min_doc_id = F.min("doc_id").over(window_spec)
    max_doc_id = F.max("doc_id").over(window_spec)
    flagged_occurrences = occurrences.withColumns(
        {
            "has_earlier": col("repeats") | (min_doc_id < col("doc_id")),
            "is_shared": col("repeats")
            | (min_doc_id < max_doc_id)
            | bool_or("is_repeated").over(window_spec),
        }
    )
    position_bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("position") % 64).cast("int")
    )
    return (
        flagged_occurrences.where(condition)
        .groupBy(*_ROW_KEY, shiftright("position", 6).alias("block"))
        .agg(bit_or(position_bit).alias("bits"))
        .groupBy(*_ROW_KEY)
        .agg(collect_list(struct("block", "bits")).alias("marks"))
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, cover: DifferenceCover | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Text is split on ASCII whitespace and compared without normalisation. All windows are matched against
    the original input. Each output row has only ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    (half-open word ranges) and ``kept_text``, the remaining words joined by single spaces. The period of
    ``cover`` must not exceed ``window``.

    Null and blank texts have no words, and long texts are not truncated. Passages repeated only within a
    document or across rows with the same id are kept. Rows with a null id keep all their words and cause
    no removals from other rows. Empty input gives empty output, and other columns are ignored.
    """
    search = _RepeatedPassageSearch(window, cover or DifferenceCover())
    if search.cover.period > window:
        raise ValueError(
            f"A window of {window} words needs a cover with a period of at most {window}."
        )
    version = (
        lit(0)
        if docs.groupBy("doc_id").count().where("count > 1").isEmpty()
        else F.hash(utf8_bytes("text"))
    )
    texts = docs.select(
        *alias_columns(
            doc_id=col("doc_id").cast("long"), version=version, text=utf8_bytes("text")
        )
    )
    texts = _flag_exact_duplicates(texts)

    # Both joins are left joins so that they reuse the same shuffle of the texts.
    anchor_bitmaps = _build_position_bitmaps(
        texts, search.anchors, _HASH_COLUMNS[:1], "is_shared"
    )
    # A sort-merge join keeps the row order deterministic, regardless of the order shuffle blocks arrive in.
    duplicate_bitmaps = _build_position_bitmaps(
        texts.join(anchor_bitmaps.hint("merge"), _ROW_KEY, "left"),
        search.extensions,
        _HASH_COLUMNS,
        "has_earlier",
    )
    results = texts.join(duplicate_bitmaps, _ROW_KEY, "left").mapInArrow(
        search.removals, from_arrow_schema(_RESULT_SCHEMA)
    )
    return results.withColumn("kept_text", col("kept_text").cast("string"))
