"""Score how strongly each token predicts a label, using log-odds with Dirichlet priors.

Each word is represented by a chain of features: stems of increasing length, then the full word. A feature
is counted once for each distinct word in a text that has it. Its label distribution is smoothed with a
prior centred on the previous feature's distribution, or on the overall distribution for the first feature.
A rare inflection therefore backs off to the odds of its stem, while a frequent word relies on its own
counts. Feature hashing keeps the count table at a fixed size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from skyetl.llm.segments import Segment, find_maximal_segments
from skyetl.llm.words import split_words

FEATURE_BITS = 21
FEATURES = 1 << FEATURE_BITS

_STEM_LENGTHS = (4, 5, 6, 7)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Latin-1 symbols, general punctuation and CJK punctuation, encoded as UTF-8.
_WIDE_PUNCTUATION = re.compile(
    rb"\xc2[\xa0-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\xbf]"
)


class Tokens:
    """The concatenated tokens of a batch of texts, with hashed features for each distinct word."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        words = split_words([_WIDE_PUNCTUATION.sub(b" ", text) for text in texts])
        lowercased = (
            b" ".join(words.vocabulary.to_numpy(zero_copy_only=False))
            .decode(errors="replace")
            .lower()
        )
        vocabulary = lowercased.split(" ") if lowercased else []
        self.codes = words.codes
        self.bounds = words.bounds
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

        max_stem_length = _STEM_LENGTHS[-1]
        code_points = (
            np.array(vocabulary, f"U{max_stem_length}")
            .view(np.uint32)
            .reshape(-1, max_stem_length)
        )
        stem_hash = np.zeros(len(vocabulary), np.uint64)
        hashes = []
        for length, code_point in enumerate(code_points.T, start=1):
            stem_hash = (
                (stem_hash ^ stem_hash >> np.uint64(32)) + code_point + np.uint64(1)
            ) * _MULTIPLIER
            if length in _STEM_LENGTHS:
                hashes.append(stem_hash)
        hashes.append(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, map(str.encode, vocabulary)), np.uint64
            )
        )
        self.features = (np.array(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(
            np.int32
        )

    def uses(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and features of each distinct (text, word) pair, and each token's pair index."""
        pairs, pair_indices = np.unique(
            self.text_of << 32 | self.codes, return_inverse=True
        )
        return pairs >> 32, self.features[:, pairs % 2**32], pair_indices

    def count_into(self, counts: np.ndarray, labels: np.ndarray) -> None:
        """Increment ``counts[label, feature]`` in place for the features of each distinct (text, word) pair."""
        text_indices, features, _ = self.uses()
        np.add.at(
            counts.reshape(-1),
            (labels[text_indices] * FEATURES + features).ravel(),
            counts.dtype.type(1),
        )


@dataclass(frozen=True)
class ScoringParams:
    """Parameters for converting feature counts to token scores.

    ``prior_count`` is the weight of each Dirichlet prior. Tokens with log-odds below ``min_log_odds``
    are treated as noise and incur the ``gap_cost`` penalty, which eventually ends a passage.
    """

    prior_count: float = 10.0
    min_log_odds: float = 2.0
    gap_cost: float = 0.02

    def log_odds(
        self,
        tokens: Tokens,
        counts: np.ndarray,
        training_labels: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each token's contribution to the log-odds of label 1.

        For texts included in ``counts``, pass ``training_labels`` to exclude each text's own counts (leave-one-out).
        """
        text_indices, features, word_indices = (
            (None, tokens.features, tokens.codes)
            if training_labels is None
            else tokens.uses()
        )
        label_totals = counts.sum(axis=1, keepdims=True) + 1
        label_probs = label_totals / label_totals.sum()
        for feature in features:
            feature_counts = counts[:, feature]
            if training_labels is not None:
                _, group_ids, per_text_counts = np.unique(
                    text_indices * FEATURES + feature,
                    return_inverse=True,
                    return_counts=True,
                )
                feature_counts[
                    training_labels[text_indices], np.arange(len(text_indices))
                ] -= per_text_counts[group_ids]
            label_probs = (feature_counts + self.prior_count * label_probs) / (
                feature_counts.sum(axis=0) + self.prior_count
            )
        return np.log(
            label_probs[1] / label_probs[0] * label_totals[0] / label_totals[1]
        )[word_indices]

    def segments(self, tokens: Tokens, log_odds: np.ndarray) -> Iterator[list[Segment]]:
        """Yield the maximal scoring segments of each text."""
        informative_indices = np.flatnonzero(log_odds >= self.min_log_odds)
        offsets = np.searchsorted(informative_indices, tokens.bounds).tolist()
        positions = (
            informative_indices - tokens.bounds[tokens.text_of[informative_indices]]
        ).tolist()
        scores = log_odds[informative_indices].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False):
            yield find_maximal_segments(
                self._gains(positions[start:end], scores[start:end])
            )

    def _gains(
        self, positions: list[int], scores: list[float]
    ) -> Iterator[tuple[int, float, float]]:
        score_sum = 0.0
        for index, (position, score) in enumerate(zip(positions, scores, strict=True)):
            total_before = score_sum - (position - index) * self.gap_cost
            yield position, total_before, total_before + score
            score_sum += score
