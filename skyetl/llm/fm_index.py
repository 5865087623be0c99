"""FM-index (Ferragina and Manzini), built within a task over the words of one shard.

All operations are vectorized: they take arrays and process a batch of queries per call.
"""

from __future__ import annotations

import numpy as np

from skyetl.llm.words import lengths_to_offsets

# Sentinel for a pattern symbol that does not occur in the indexed text.
ABSENT = -1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique 0 terminator.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_indices = np.argsort(keys)
        suffixes = order[tied[sort_indices]]
        keys = keys[sort_indices]
        order[tied] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = rank[order[tied]] * size + rank[order[tied] + prefix_len]
        prefix_len *= 2
    return order


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._ones = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree for symbol rank queries. Each level's nodes share one bit vector, left children first."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_right = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        # Partitioning by the least significant bit first sorts the symbols, so each leaf is a contiguous range.
        self.smaller = np.searchsorted(
            symbols, np.arange(alphabet_size + 1, dtype=symbols.dtype)
        )

    @staticmethod
    def _descend(
        level: RankBitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ones = level.ones_before(positions)
        return np.where(is_right, level.zeros + ones, positions - ones)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, positions, symbols & (1 << bit) != 0)
        return positions - self.smaller[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros_like(positions)
        for bit, level in enumerate(self._levels):
            is_right = level.at(positions)
            symbols += is_right * (1 << bit)
            positions = self._descend(level, positions, is_right)
        return symbols, positions - self.smaller[symbols]


class FMIndex:
    """A full-text index over positive integer symbols, based on the Burrows-Wheeler transform.

    Stores a sampled suffix array with only the text positions that are multiples of ``sample_interval``.
    """

    def __init__(self, text: np.ndarray, sample_interval: int = 16) -> None:
        text = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1], int(text.max()) + 1)
        is_sampled = suffixes % sample_interval == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search and return the half-open suffix array range that matches each pattern.

        Pattern ``i`` is the first ``lengths[i]`` symbols of ``patterns[i]``.
        """
        ranges = np.tile([[0], [self._size]], len(patterns))
        in_pattern = np.arange(patterns.shape[1]) < lengths[:, None]
        ranges[1, ((patterns == ABSENT) & in_pattern).any(axis=1)] = 0
        for column in reversed(range(patterns.shape[1])):
            active = np.flatnonzero((ranges[0] < ranges[1]) & in_pattern[:, column])
            symbols = patterns[active, column]
            ranges[:, active] = self._transform.smaller[symbols] + self._transform.rank(
                symbols, ranges[:, active]
            )
        return ranges[0], ranges[1]

    def locate(self, suffix_ranks: np.ndarray) -> np.ndarray:
        """Convert suffix array indices to text positions by applying LF-mapping until a sampled position is reached."""
        positions = np.zeros_like(suffix_ranks)
        pending = np.arange(len(suffix_ranks))
        while len(pending):
            is_sampled = self._sampled.at(suffix_ranks)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.ones_before(suffix_ranks[is_sampled])
            ]
            pending = pending[~is_sampled]
            positions[pending] += 1
            symbols, symbol_ranks = self._transform.symbol_and_rank(
                suffix_ranks[~is_sampled]
            )
            suffix_ranks = self._transform.smaller[symbols] + symbol_ranks
        return positions
