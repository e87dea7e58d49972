"""A suffix array over a shard's word ids, with vectorised multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from modelyard.llm.shards import run_start_mask, singleton_mask

NO_MATCH = -1


class MatchRanges(NamedTuple):
    """Matches of one length: `pattern[starts[i]:starts[i] + length]` prefixes the suffixes `order[low[i]:high[i]]`."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray(NamedTuple):
    symbols: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> SuffixArray:
        """Build the array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
        num_symbols = len(symbols)
        symbol_bits = max(int(symbols.max()).bit_length(), 1)
        prefix_length = min(63 // symbol_bits, num_symbols)
        keys = np.zeros(num_symbols, np.int64)
        for offset in range(prefix_length):
            keys <<= symbol_bits
            keys[: num_symbols - offset] |= symbols[offset:]
        order = np.arange(num_symbols)
        positions = np.arange(num_symbols)
        ranks = np.zeros(num_symbols, np.int64)
        while len(positions):
            sort_idx = np.argsort(keys)
            keys = keys[sort_idx]
            suffixes = order[positions][sort_idx]
            order[positions] = suffixes
            ranks[suffixes] = np.maximum.accumulate(positions * run_start_mask(keys))
            is_tied = ~singleton_mask(keys)
            positions = positions[is_tied]
            suffixes = suffixes[is_tied]
            keys = ranks[suffixes] * num_symbols + ranks[suffixes + prefix_length]
            prefix_length *= 2
        return cls(symbols, order)

    def search(self, pattern: np.ndarray) -> Iterator[MatchRanges]:
        """Yield match ranges of increasing length for every suffix of `pattern`, which must end in `NO_MATCH`."""
        starts = np.flatnonzero(pattern != NO_MATCH)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while True:
            targets = pattern[starts + length]
            low = self._first_reaching(targets, length, low, high)
            high = self._first_reaching(targets + 1, length, low, high)
            has_match = low < high
            if not has_match.any():
                return
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            length = length + 1
            yield MatchRanges(length, starts, low, high)

    def _first_reaching(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for its lower bound: the first suffix whose symbol at `depth` is >= the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[low[active] < high[active]]
        return low
