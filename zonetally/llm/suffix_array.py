"""Suffix array over the words of one shard, with vectorized binary search for many patterns.

Texts are arrays of word ids. Id 0 is a sentinel: it matches nothing, not even itself, so no match
can span it. Both texts and patterns must end with a sentinel.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from zonetally.llm.texts import mark_run_starts

SENTINEL = 0


class Matches(NamedTuple):
    """Suffix rank ranges that share a prefix of exactly ``length`` words with ``patterns[i]``."""

    length: int
    patterns: np.ndarray
    first_ranks: np.ndarray
    counts: np.ndarray


class SuffixArray:
    """``suffixes`` holds all word positions, sorted by the text up to the next sentinel."""

    def __init__(self, text: np.ndarray):
        """Build the array by prefix doubling, re-sorting only the tied suffixes in each pass."""
        self.text = text
        self.suffixes = suffixes = np.flatnonzero(text != SENTINEL)
        # Sentinels get the lowest ranks, all distinct, which breaks any tie that reaches one.
        ranks = np.cumsum(text == SENTINEL) - 1
        n_sentinels = len(text) - len(suffixes)
        tied = np.arange(len(suffixes))
        keys = text[suffixes]
        prefix_length = 1
        while len(tied):
            order = np.argsort(keys)
            suffixes[tied] = suffixes[tied][order]
            is_start = mark_run_starts(keys[order])
            ranks[suffixes[tied]] = n_sentinels + np.maximum.accumulate(
                np.where(is_start, tied, 0)
            )
            tied = tied[~(is_start & np.append(is_start[1:], True))]
            keys = ranks[suffixes[tied]] << 32 | ranks[suffixes[tied] + prefix_length]
            prefix_length *= 2

    def search(self, patterns: np.ndarray) -> Iterator[Matches]:
        """Yield the prefix matches of every suffix of ``patterns``, identified by its position.

        Each pattern's range of matching ranks is narrowed one word at a time. Ranks are yielded
        when they stop matching, so lengths ascend and a pattern's last matches are its longest.
        """
        active = np.flatnonzero(patterns != SENTINEL)
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.suffixes))
        length = 0
        while len(active):
            words = patterns[active + length]
            start = self._first_at_least(words, length, low, high)
            end = self._first_at_least(words + (words != SENTINEL), length, start, high)
            for left, right in ((low, start), (end, high)):
                if length and (nonempty := left < right).any():
                    yield Matches(
                        length,
                        active[nonempty],
                        left[nonempty],
                        (right - left)[nonempty],
                    )
            matched = start < end
            active = active[matched]
            low = start[matched]
            high = end[matched]
            length = length + 1

    def _first_at_least(
        self, words: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the first rank in each range whose word at ``depth`` is >= the given word."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_less = self.text[self.suffixes[mid] + depth] < words[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low
