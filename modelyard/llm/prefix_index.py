"""Candidate filtering and verification for a Jaccard join (Xiao et al., 2008), on one block of sets within a task.

Each set is represented by its `size` and its `shared` shingles, sorted rarest first. Shingles unique to a set would
sort before these and can never match, so they are omitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from modelyard.llm.shards import offsets, concat_ranges

Size = TypeVar("Size")

_SUFFIX_PARTS = 8


class JaccardThreshold(NamedTuple):
    """A minimum Jaccard similarity of `part / whole`. The predicates accept integers, arrays or Spark columns."""

    part: int
    whole: int

    def allows(self, overlap: Size, size: Size, other_size: Size) -> Size:
        """Return whether two sets with this overlap meet the threshold."""
        return (self.part + self.whole) * overlap >= self.part * (size + other_size)

    def allows_any(self, overlap: Size, size: Size) -> Size:
        """Return whether a set with this overlap could meet the threshold when the other set's size is unknown."""
        return self.whole * overlap >= self.part * size


class RankedSet(NamedTuple):
    """A shingle set, with the `hub` it was first compared to and whether the two matched (`joined`)."""

    node: int
    size: int
    hub: int
    joined: bool
    shared: np.ndarray


def ranked_sets(batch: pa.RecordBatch) -> Iterator[RankedSet]:
    scalars = (batch[name].to_pylist() for name in RankedSet._fields[:-1])
    return map(
        RankedSet, *scalars, (shared.values.to_numpy() for shared in batch["shared"])
    )


class PrefixIndex:
    """An inverted index over the prefixes of a block's sets, probed by sets of equal or greater size."""

    def __init__(self, sets: list[RankedSet], threshold: JaccardThreshold) -> None:
        self.threshold = threshold
        *scalars, shared = zip(*sets)
        self.nodes, self.sizes, self.hubs, self.joined = map(np.array, scalars)
        self.bounds = offsets(list(map(len, shared)))
        self.shingles, self.ranks = np.unique(
            np.concatenate(shared), return_inverse=True
        )
        set_idx = np.repeat(np.arange(len(sets)), np.diff(self.bounds))
        self.places = set_idx << 32 | self.ranks
        suffix_lengths = self.bounds[set_idx + 1] - np.arange(len(set_idx))
        prefix = np.flatnonzero(
            threshold.allows(suffix_lengths, self.sizes[set_idx], self.sizes[set_idx])
        )
        prefix = prefix[np.argsort(self.ranks[prefix], kind="stable")]
        self.keys = self.shingles[self.ranks[prefix]]
        self.owners = set_idx[prefix]
        self.rests = suffix_lengths[prefix]

    def candidates(self, probe: RankedSet) -> np.ndarray:
        """Return indices of smaller, not yet compared sets passing the prefix, length, positional and suffix filters."""
        suffix_lengths = np.arange(len(probe.shared), 0, -1)
        prefix = probe.shared[self.threshold.allows_any(suffix_lengths, probe.size)]
        starts = np.searchsorted(self.keys, prefix)
        counts = np.searchsorted(self.keys, prefix, "right") - starts
        postings = concat_ranges(starts, counts)
        # Deduplicate candidates, keeping the first matching shingle. Earlier shingles add nothing to the overlap.
        candidate_idx, first_match = np.unique(self.owners[postings], return_index=True)
        probe_remaining = suffix_lengths[: len(prefix)].repeat(counts)[first_match]
        candidate_remaining = self.rests[postings[first_match]]

        nodes = self.nodes[candidate_idx]
        sizes = self.sizes[candidate_idx]
        hubs = self.hubs[candidate_idx]
        mask = (sizes < probe.size) | ((sizes == probe.size) & (nodes < probe.node))
        mask &= (nodes != probe.hub) & (hubs != probe.node)
        mask &= self.threshold.allows_any(sizes, probe.size)
        mask &= self.threshold.allows(
            np.minimum(probe_remaining, candidate_remaining), probe.size, sizes
        )
        candidate_idx = candidate_idx[mask]
        max_overlap = self._suffix_bound(probe, candidate_idx, probe_remaining[mask])
        return candidate_idx[
            self.threshold.allows(max_overlap, probe.size, self.sizes[candidate_idx])
        ]

    def _suffix_bound(
        self, probe: RankedSet, candidate_idx: np.ndarray, suffix_lengths: np.ndarray
    ) -> np.ndarray:
        """Upper-bound the overlap: split both suffixes at the same pivots and sum the shorter length of each pair."""
        probe_splits = (
            len(probe.shared)
            - suffix_lengths[:, None]
            * np.arange(_SUFFIX_PARTS, -1, -1)
            // _SUFFIX_PARTS
        )
        pivots = np.append(probe.shared, np.iinfo(np.int64).max)[probe_splits]
        candidate_splits = np.searchsorted(
            self.places,
            candidate_idx[:, None] << 32 | np.searchsorted(self.shingles, pivots),
        )
        return np.minimum(np.diff(probe_splits), np.diff(candidate_splits)).sum(axis=1)

    def verify(self, probe: RankedSet, candidate_idx: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to the probe meets the threshold."""
        if not len(candidate_idx):
            return candidate_idx
        ranks = np.minimum(
            np.searchsorted(self.shingles, probe.shared), len(self.shingles) - 1
        )
        in_probe = np.zeros(len(self.shingles), bool)
        in_probe[ranks[self.shingles[ranks] == probe.shared]] = True
        lengths = self.bounds[candidate_idx + 1] - self.bounds[candidate_idx]
        is_match = in_probe[
            self.ranks[concat_ranges(self.bounds[candidate_idx], lengths)]
        ]
        overlaps = np.add.reduceat(is_match, offsets(lengths)[:-1], dtype=np.int64)
        return candidate_idx[
            self.threshold.allows(overlaps, probe.size, self.sizes[candidate_idx])
        ]
