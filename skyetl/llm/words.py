"""Vectorized tokenization of text batches into arrays that tasks can process without a per-word loop."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts, concatenated in input order."""

    vocabulary: pa.Array
    """The distinct words, as bytes."""
    codes: np.ndarray
    """Each word's index in the vocabulary."""
    bounds: np.ndarray
    """Word offsets: text ``i`` spans the words ``bounds[i]:bounds[i + 1]``."""
    starts: np.ndarray
    """Each word's byte offset within its text."""
    lengths: np.ndarray
    """Each word's length in bytes."""

    def byte_range(
        self, text_index: int, first_word: int, end_word: int
    ) -> tuple[int, int]:
        """Convert the half-open word range ``[first_word, end_word)`` of a text to byte offsets."""
        first_word = self.bounds[text_index] + first_word
        last_word = self.bounds[text_index] + end_word - 1
        return int(self.starts[first_word]), int(
            self.starts[last_word] + self.lengths[last_word]
        )


def split_words(texts: Sequence[bytes]) -> TokenizedTexts:
    """Split UTF-8 texts into runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    normalised = b" ".join([b"", *texts, b""]).translate(_NORMALISATION_TABLE)
    in_word = np.frombuffer(normalised, np.uint8) != _SPACE
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_boundaries[::2]
    lengths = word_boundaries[1::2] - word_boundaries[::2]

    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(normalised.translate(None, b" ")),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_starts)
    starts = starts - np.repeat(text_starts[:-1], np.diff(bounds))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, starts, lengths
    )


def shingles(text: bytes, width: int) -> Iterator[bytes]:
    """Return n-grams of ``width`` words, split on ASCII whitespace with A-Z lower-cased.

    A text with fewer words produces a single shingle, or none if it has no words.
    """
    words = text.lower().split()
    return map(
        b" ".join,
        zip(
            *[words[offset:] for offset in range(min(width, len(words)))], strict=False
        ),
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each item's start offset, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all integers in the half-open ranges and the index of the range each one belongs to."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
        range_ids,
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return []
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            ends[np.append(gaps, -1)].tolist(),
            strict=True,
        )
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) for consecutive chunks of about ``chunk_bytes``, without splitting any text."""
    start, chunk, size = 0, [], 0
    for end, value in enumerate(texts, start=1):
        chunk.append(value.as_py())
        size += len(chunk[-1])
        if size >= chunk_bytes or end == len(texts):
            yield slice(start, end), chunk
            start, chunk, size = end, [], 0
