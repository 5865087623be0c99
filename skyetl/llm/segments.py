"""Find the maximal scoring segments in a sequence of token scores."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """A half-open token range ``[start, end)`` and the sum of its scores."""

    start: int
    end: int
    score: float


def find_maximal_segments(
    positive_tokens: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    A segment starts and ends with a positive score, so the input lists only those tokens, in
    order, as (position, cumulative score before, cumulative score after). The sums cover all tokens.
    """
    # Per candidate segment: start, end, cumulative scores at both, and the index of the nearest earlier one that starts lower.
    stack: list[tuple[int, int, float, float, int]] = []
    for position, start_total, end_total in positive_tokens:
        start, prev_index = position, len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= start_total:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= end_total:
                break
            merge_index = prev_index
            start, _, start_total, _, prev_index = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, position + 1, start_total, end_total, prev_index))
    return [
        Segment(start, end, end_total - start_total)
        for start, end, start_total, end_total, _ in stack
    ]
