"""Vectorised logistic context mixing.

Each byte is coded as two 4-bit nibbles. An event is a predictor's context (a 56-bit hash) plus the byte that followed
it, and counts are kept per event. For prediction, an event has a cell of five int8 values per nibble: the log odds of
each of the nibble's bits given the preceding bits, and a confidence bucket based on how often its context occurred.
A situation is a byte plus its longest context, which together determine its events for all predictors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from modelyard.llm.shards import (
    WHITESPACE_TABLE,
    as_bytes,
    offsets,
    concat_ranges,
    run_start_mask,
)

# The contexts are the previous two bytes, the previous five bytes, and the current word prefix.
ORDERS = (2, 5)
NUM_PREDICTORS = len(ORDERS) + 1
CELL_BYTES = 10

# A gate selects a weight set by nibble (high or low), offset in the word, and the word prefix's confidence bucket.
_PLACES, _GRADES = 4, 10
_NUM_GATES = 2 * _PLACES * _GRADES
_NUM_KNOTS = 16

_ODDS_STEP = 0.1
_HISTORY_BYTES = 8
_END_MARKER = b"\n"
# Odd 64-bit multipliers for multiplicative hashing.
_SCATTER = np.uint64(0x9E3779B97F4A7C15)
_RESCATTER = np.uint64(0xD6E8FEB86659FD93)
_SALTS = np.arange(1, NUM_PREDICTORS + 1, dtype=np.uint64)[:, None] * _RESCATTER
_SITUATION_BITS, _IN_USE = 21, 1 << 16
_RATE, _DAMPING = 0.1, 200
_FIRST_BLOCK, _LONGEST_BLOCK = 64, 4096
_TUNING_BLOCK = 1024
# Positions per batch: enough to amortise call overhead while the arrays still fit in the CPU cache.
# Mixing needs several times more memory per position than a lookup.
_BATCH, _LOOKUP_BATCH = 1 << 14, 1 << 16
# An evidence row consists of byte pairs (one byte per nibble): the log odds by predictor and bit, then the gate, then
# padding up to a size that NumPy copies quickly.
_ODDS_PAIRS = 4 * NUM_PREDICTORS
_EVIDENCE_PAIRS = 16
# Integers with this as their highest set bit keep their order when viewed as doubles, which sort faster.
_AS_DOUBLE = 1 << 61


class EncodedTexts:
    """Texts normalised for the model: ASCII letters lowercased, whitespace collapsed, and an end marker appended."""

    def __init__(self, strings: pa.Array) -> None:
        padded, self.sizes = _encode_texts(strings)
        self.data = padded[_HISTORY_BYTES:]
        self._windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        self.starts = offsets(self.sizes + _HISTORY_BYTES)[:-1]
        is_word_byte = (padded != ord(" ")) & (padded != ord(_END_MARKER))
        in_same_word = np.ones(len(self.data), bool)
        self.places = np.zeros_like(self.data)
        for lag in range(1, _HISTORY_BYTES + 1):
            in_same_word &= is_word_byte[_HISTORY_BYTES - lag : -lag]
            self.places += in_same_word.view(np.uint8)

    @cached_property
    def situations(self) -> np.ndarray:
        """A 64-bit hash of the byte and its longest context at each position."""
        hashes = np.empty(len(self.data), np.uint64)
        windows = self._windows[:-1]
        for start in range(0, len(hashes), _LOOKUP_BATCH):
            span = slice(start, start + _LOOKUP_BATCH)
            batch, places = hashes[span], self.places[span]
            batch[:] = windows[span]
            batch >>= 64 - 8 * places.clip(
                np.uint8(max(ORDERS)), np.uint8(_HISTORY_BYTES)
            )
            batch *= _SCATTER
            batch += places * np.uint16(256) + self.data[span]
            batch *= _RESCATTER
        return hashes

    def chunks(self, size: int) -> Iterator[np.ndarray]:
        """Iterate over all text positions in order, in chunks of up to `size`."""
        positions = concat_ranges(self.starts, self.sizes)
        return (
            positions[start : start + size] for start in range(0, len(positions), size)
        )

    def events(self, positions: np.ndarray) -> np.ndarray:
        """Return the events at `positions`, one row per predictor."""
        return _compute_events(
            self._windows[positions],
            self.places.take(positions),
            self.data.take(positions),
        )

    def counts(self) -> EventCounts:
        return self.tally().counts()

    def union(self, events: np.ndarray) -> np.ndarray:
        """Return the sorted, deduplicated union of `events` and the events in these texts."""
        keys, long_words = self._sorted_keys()
        expanded = (
            batch for _, batch in _expand_keys_to_events(_deduplicate_sorted(keys))
        )
        combined = np.concatenate(
            [
                events,
                _deduplicate_sorted(long_words),
                *map(_deduplicate_sorted, expanded),
            ]
        )
        combined[len(events) :].sort()
        combined.sort(kind="stable")
        return _deduplicate_sorted(combined)

    def tally(self) -> KeyCounts:
        return KeyCounts(*map(_count_by_key, self._sorted_keys()))

    def _sorted_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one key per byte and the word events whose prefix is too long for a key, both sorted.

        A key determines all other events of its byte.
        """
        long_word_marker = max(ORDERS) + 1
        padding_marker = max(ORDERS) + 2
        places = self.places.clip(np.uint8(0), np.uint8(long_word_marker))
        places[(self.starts[1:, None] - np.arange(1, _HISTORY_BYTES + 1)).ravel()] = (
            padding_marker
        )
        keys = np.empty(len(places), np.uint64)
        long_words = []
        for start in range(0, len(keys), _LOOKUP_BATCH):
            span = slice(start, start + _LOOKUP_BATCH)
            windows = self._windows[start : span.stop + 1].copy()
            long_idx = np.flatnonzero(places[span] == long_word_marker)
            # Key layout: offset in the word, then the byte, then its context with the most recent byte first.
            np.right_shift(windows[1:], 16, out=keys[span])
            keys[span].view("<u2")[3::4] = places[span] | np.uint16(_AS_DOUBLE >> 48)
            contexts = windows.take(long_idx) >> 64 - 8 * self.places[span].take(
                long_idx
            )
            long_words.append(
                _hash_contexts_in_place(
                    contexts, _SALTS[-1], self.data[span].take(long_idx)
                )
            )
        long_words = np.concatenate([keys[:0], *long_words])
        long_words.sort()
        keys.view(float).sort()
        return keys[: self.sizes.sum()], long_words


class KeyCounts(NamedTuple):
    """Occurrence counts by key. Cheaper to merge than `EventCounts`, as there are fewer keys than events."""

    fixed: EventCounts
    long_words: EventCounts

    @classmethod
    def total(cls, partials: Sequence[KeyCounts]) -> KeyCounts:
        return cls(*map(EventCounts.total, zip(*partials)))

    @property
    def entries(self) -> int:
        return len(self.fixed.events) + len(self.long_words.events)

    def counts(self) -> EventCounts:
        partials = (
            _sum_by_key(events, self.fixed.uses[span])
            for span, events in _expand_keys_to_events(self.fixed.events)
        )
        events, uses = map(
            np.concatenate,
            zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *partials),
        )
        order = _fast_argsort(events)
        events, uses = _sum_by_key(events.take(order), uses.take(order))
        return EventCounts.total([EventCounts(events, uses), self.long_words])


def _expand_keys_to_events(keys: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a slice into the sorted `keys` and the corresponding events, for each batch and predictor."""
    for start in range(0, len(keys), _LOOKUP_BATCH):
        batch = keys[start : start + _LOOKUP_BATCH]
        places = (batch >> 48).astype(np.uint8)
        *fixed_order_events, word_events = _compute_events(
            batch << 24, places, batch >> 40 & 255
        )
        for events in (
            *fixed_order_events,
            word_events[: np.count_nonzero(places <= max(ORDERS))],
        ):
            yield slice(start, start + len(events)), events


def _compute_events(
    history: np.ndarray, places: np.ndarray, values: np.ndarray
) -> np.ndarray:
    contexts = np.empty((NUM_PREDICTORS, len(history)), np.uint64)
    for row, length in zip(contexts, (*ORDERS, places)):
        np.right_shift(history, 64 - 8 * length, out=row)
    return _hash_contexts_in_place(contexts, _SALTS, values)


def _hash_contexts_in_place(
    contexts: np.ndarray, salts: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Convert `contexts` to events in place by hashing them and storing `values` in the low byte."""
    contexts += salts
    contexts *= _SCATTER
    contexts &= ~np.uint64(255)
    contexts |= values.astype(np.uint64, copy=False)
    return contexts


def _fast_argsort(events: np.ndarray) -> np.ndarray:
    """Compute `argsort` with the much faster `sort`, by replacing each event's low context bits with its index.

    This leaves only a few events out of order, which a stable sort fixes in about one pass.
    """
    index_bits = len(events).bit_length()
    keys = (events >> index_bits + 11 << 8 | events & 255) << index_bits
    keys |= np.arange(len(events), dtype=np.uint64)
    keys |= _AS_DOUBLE
    keys.view(float).sort()
    order = keys.view(np.int64) & (1 << index_bits) - 1
    return order.take(events.take(order).argsort(kind="stable"))


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    """Remove duplicates from the sorted `keys`."""
    return keys.compress(run_start_mask(keys))


def _count_by_key(keys: np.ndarray) -> EventCounts:
    """Count the occurrences of each distinct key. `keys` must be sorted."""
    bounds = _run_bounds(keys)
    return EventCounts(keys.take(bounds[:-1]), np.diff(bounds))


def _sum_by_key(keys: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and the sum of `uses` for each run of equal keys."""
    bounds = _run_bounds(keys)
    return keys.take(bounds[:-1]), np.diff(offsets(uses).take(bounds))


def _run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    return np.flatnonzero(np.append(run_start_mask(keys), True))


def _encode_texts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised texts in one buffer, each left-padded with end markers, and their unpadded sizes."""
    contents = [
        text.translate(WHITESPACE_TABLE).strip() + _END_MARKER
        for text in as_bytes(strings)
    ]
    padded = np.frombuffer(
        (_END_MARKER * _HISTORY_BYTES).join([b"", *contents]), np.uint8
    )
    sizes = np.fromiter(map(len, contents), np.int64)
    is_space = padded == ord(" ")
    extra_spaces = np.flatnonzero(is_space[:-1] & is_space[1:])
    return np.delete(padded, extra_spaces), sizes - np.diff(
        extra_spaces.searchsorted(offsets(sizes + _HISTORY_BYTES))
    )


@dataclass(frozen=True)
class EventCounts:
    """Distinct events and their counts (`uses`), sorted so events sharing a context and bit prefix are contiguous."""

    events: np.ndarray
    uses: np.ndarray

    @classmethod
    def total(cls, partials: Sequence[EventCounts]) -> EventCounts:
        if len(partials) == 1:
            return partials[0]
        events = np.concatenate(
            [np.zeros(0, np.uint64), *(partial.events for partial in partials)]
        )
        order = events.argsort(kind="stable")
        events = events.take(order)
        uses = np.concatenate(
            [np.zeros(0, np.int64), *(partial.uses for partial in partials)]
        ).take(order)
        return cls(*_sum_by_key(events, uses))

    @cached_property
    def _running(self) -> np.ndarray:
        return offsets(self.uses)

    def cells(self, wanted: np.ndarray) -> np.ndarray:
        """Compute the cell of each `wanted` event, including unseen ones, by traversing its context's binary tree."""

        def count_by_prefix(suffix_bits: int) -> np.ndarray:
            if wanted is self.events:
                bounds = _run_bounds(wanted >> suffix_bits)
                return np.repeat(np.diff(self._running.take(bounds)), np.diff(bounds))
            mask = np.uint64((1 << suffix_bits) - 1)
            start = self.events.searchsorted(wanted & ~mask)
            end = self.events.searchsorted(wanted | mask, "right")
            return self._running[end] - self._running[start]

        cells = np.empty((len(wanted), 2, 5), np.int8)
        parent_count = count_by_prefix(8)
        for nibble in range(2):
            cells[:, nibble, 4] = np.minimum(
                np.ceil(np.log2(1 + parent_count) / 3), _GRADES - 1
            )
            for bit in range(4):
                count = count_by_prefix(7 - 4 * nibble - bit)
                cells[:, nibble, bit] = np.rint(
                    np.log((count + 0.3) / (parent_count - count + 0.3)) / _ODDS_STEP
                ).clip(-127, 127)
                parent_count = count
        return cells.reshape(-1, CELL_BYTES)


@dataclass(frozen=True)
class EventTable:
    """A lookup table from distinct `events` to their `cells`. `counts` is only required to look up missing events."""

    events: np.ndarray
    cells: np.ndarray
    counts: EventCounts | None = None

    @classmethod
    def of(cls, counts: EventCounts) -> EventTable:
        return cls(counts.events, counts.cells(counts.events), counts)

    @classmethod
    def joined(cls, tables: Sequence[EventTable]) -> EventTable:
        events = np.concatenate(
            [np.zeros(0, np.uint64), *(table.events for table in tables)]
        )
        cells = np.concatenate(
            [np.zeros((0, CELL_BYTES), np.int8), *(table.cells for table in tables)]
        )
        return cls(events, cells)

    @cached_property
    def _layers(self) -> list[np.ndarray]:
        """Layered hash tables mapping events to row indices. Collisions overflow into the next layer."""
        rows = np.arange(len(self.events), dtype=np.int32)
        events = self.events
        layers = []
        while len(rows):
            layer = np.zeros(2 << len(rows).bit_length(), np.int32)
            slots = _hash_to_slots(events, len(layers), len(layer))
            layer[slots] = rows
            collisions = np.flatnonzero(layer.take(slots, mode="wrap") != rows)
            rows = rows.take(collisions)
            events = events.take(collisions)
            layers.append(layer)
        return layers

    @cached_property
    def _padded_cells(self) -> np.ndarray:
        """The cells padded to 16-byte rows, which NumPy gathers twice as fast as 10-byte rows."""
        return (
            np.ascontiguousarray(self.cells)
            .view(f"V{CELL_BYTES}")
            .astype("V16")
            .view(np.int8)
        )

    def look_up(self, wanted: np.ndarray) -> np.ndarray:
        if not len(self.events):
            return self.counts.cells(wanted)
        rows, misses = self._probe(0, wanted)
        for depth in range(1, len(self._layers)):
            if len(misses):
                rows[misses], layer_misses = self._probe(depth, wanted.take(misses))
                misses = misses.take(layer_misses)
        cells = self._padded_cells.take(rows, axis=0, mode="wrap")[:, :CELL_BYTES]
        if len(misses):
            cells[misses] = self.counts.cells(wanted[misses])
        return cells

    def _probe(self, depth: int, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probe one layer and return each event's candidate row, plus the indices of the events that did not match."""
        layer = self._layers[depth]
        rows = layer.take(
            _hash_to_slots(events, depth, len(layer)), mode="wrap"
        ).astype(np.intp)
        return rows, np.flatnonzero(self.events.take(rows, mode="wrap") != events)


def _hash_to_slots(events: np.ndarray, depth: int, slots: int) -> np.ndarray:
    """Hash each event to a slot, using a different multiplier for each layer."""
    hashes = events * np.uint64(pow(int(_RESCATTER), depth + 1, 1 << 64))
    hashes >>= 65 - slots.bit_length()
    return hashes.view(np.int64)


class EvidenceCache:
    """Caches evidence for recent situations, as most recur. All tables used with it must come from the same counts."""

    @cached_property
    def _known(self) -> np.ndarray:
        return np.zeros(1 << _SITUATION_BITS, f"V{2 * _EVIDENCE_PAIRS}")

    def at(
        self, texts: EncodedTexts, table: EventTable, positions: np.ndarray
    ) -> np.ndarray:
        """Return one evidence row per position, querying `table` only on cache misses."""
        # A hash's high bits select the slot. The remaining bits and a valid flag form a tag in the row's padding.
        tags = texts.situations.take(positions, mode="wrap")
        slots = (tags >> 64 - _SITUATION_BITS).view(np.int64)
        tags <<= _SITUATION_BITS
        tags |= _IN_USE
        rows = self._known.take(slots, mode="wrap")
        misses = np.flatnonzero(rows[:, None].view("<u8")[:, -1] ^ tags >= _IN_USE)
        if len(misses):
            evidence = _compute_evidence(texts, table, positions.take(misses))
            evidence.view("<u8")[:, -1] |= tags.take(misses)
            rows.put(misses, evidence.view(rows.dtype))
            self._known.put(slots.take(misses), evidence.view(rows.dtype))
        return rows[:, None].view(np.uint16)


class Prediction(NamedTuple):
    """The inverse probability, mixed log odds and refinement knot index for each bit of each nibble."""

    surprise: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray


class Mixer(NamedTuple):
    """Gated mixing `weights`, and `refinement` factors that scale the mixed log odds by gate and magnitude."""

    weights: np.ndarray
    refinement: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        return cls(
            np.full((NUM_PREDICTORS, _NUM_GATES), 1 / NUM_PREDICTORS, np.float32),
            np.ones(_NUM_GATES * _NUM_KNOTS, np.float32),
        )

    def learn(
        self, texts: EncodedTexts, table: EventTable, cache: EvidenceCache | None = None
    ) -> None:
        """Train on the texts in order, updating the weights and refinement after each kilobyte of a text."""
        cache = cache or EvidenceCache()
        blocks = (
            np.arange(block_start, min(block_start + _TUNING_BLOCK, end))
            for start, end in zip(texts.starts, texts.starts + texts.sizes)
            for block_start in range(start, end, _TUNING_BLOCK)
        )
        for group in batched(blocks, _LOOKUP_BATCH // _TUNING_BLOCK):
            evidence = cache.at(texts, table, np.concatenate(group))
            for start, end in pairwise(offsets(list(map(len, group)))):
                inverse_probs, logits, knots = self._mix(
                    evidence[start:end], np.intp(0), self.weights, learns=True
                )
                _descend(
                    self.refinement[None],
                    knots.ravel(),
                    (logits - logits / inverse_probs).reshape(1, -1),
                    _RATE,
                )

    def code_lengths(
        self, texts: EncodedTexts, table: EventTable, cache: EvidenceCache | None = None
    ) -> np.ndarray:
        """Return the code length of each text in bits. Sharing a `cache` speeds up repeated calls.

        Each text has its own copy of the weights, which is updated from a block only after that block is coded. The
        lengths therefore correspond to a decodable code, and texts are scored independently.
        """
        order = np.argsort(-texts.sizes)
        cache = cache or EvidenceCache()
        starts = texts.starts[order]
        bits = np.zeros(len(order))
        weights = np.tile(self.weights, len(order))
        for group in batched(
            _iter_block_batches(texts.sizes[order]), _LOOKUP_BATCH // _BATCH
        ):
            spans = [
                (starts[first : first + len(sizes)] + offset, sizes)
                for first, offset, sizes, _ in group
            ]
            evidence = cache.at(
                texts, table, concat_ranges(*map(np.concatenate, zip(*spans)))
            )
            for first, _, sizes, has_more in group:
                end = first + len(sizes)
                block_ends = sizes.cumsum()
                columns = np.arange(0, len(sizes) * _NUM_GATES, _NUM_GATES).repeat(
                    2 * sizes
                )
                batch_weights = weights[:, first * _NUM_GATES : end * _NUM_GATES]
                nibble_bits = np.log2(
                    self._mix(
                        evidence[: block_ends[-1]], columns, batch_weights, has_more
                    ).surprise.prod(0)
                )
                bits[order[first:end]] += np.add.reduceat(
                    (nibble_bits[::2] + nibble_bits[1::2]).astype(float),
                    block_ends - sizes,
                )
                evidence = evidence[block_ends[-1] :]
        return bits

    def predict(
        self,
        texts: EncodedTexts,
        table: EventTable,
        positions: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        learns: bool = True,
    ) -> Prediction:
        """Predict the bits at `positions` with the weights of their `rows`, then update those weights if `learns`."""
        return self._mix(
            _compute_evidence(texts, table, positions),
            np.repeat(rows * _NUM_GATES, 2),
            weights,
            learns,
        )

    def _mix(
        self,
        evidence: np.ndarray,
        columns: np.ndarray | np.intp,
        weights: np.ndarray,
        learns: bool,
    ) -> Prediction:
        """Mix `evidence` into a prediction. For each nibble, `columns` holds its text's column offset in `weights`."""
        planes = evidence[:, : _ODDS_PAIRS + 1].T.copy().view(np.int8)
        inputs = planes[:-1].astype(np.float32).reshape(NUM_PREDICTORS, 4, -1)
        gates = planes[-1]
        weight_indices = gates.astype(np.intp)
        weight_indices += columns
        logits = np.einsum(
            "kbn,kn->bn",
            inputs,
            (weights * _ODDS_STEP).take(weight_indices, axis=1, mode="wrap"),
        )
        logits.clip(1 - _NUM_KNOTS, _NUM_KNOTS - 1, out=logits)
        knots = np.abs(logits.astype(np.int16))
        knots += gates * np.int16(_NUM_KNOTS)
        knots = knots.astype(np.intp)
        inverse_probs = (-self.refinement).take(knots, mode="wrap")
        inverse_probs *= logits
        if np.exp(inverse_probs, out=inverse_probs).max() > 2.0**30:
            inverse_probs.clip(max=2.0**30, out=inverse_probs)
        inverse_probs += 1
        if learns:
            errors = 1 / inverse_probs
            np.subtract(1, errors, out=errors)
            _descend(
                weights,
                weight_indices,
                np.einsum("kbn,bn->kn", inputs, errors),
                _RATE * _ODDS_STEP,
            )
        return Prediction(inverse_probs, logits, knots)


def _compute_evidence(
    texts: EncodedTexts, table: EventTable, positions: np.ndarray
) -> np.ndarray:
    """Build one evidence row (log odds and gates) per position."""
    cells = table.look_up(texts.events(positions).ravel()).reshape(
        NUM_PREDICTORS, -1, 2, 5
    )
    places = np.minimum(texts.places.take(positions), _PLACES - 1).view(np.int8)
    pairs = np.zeros((len(positions), _EVIDENCE_PAIRS, 2), np.int8)
    for nibble in range(2):
        for pair in range(_ODDS_PAIRS):
            pairs[:, pair, nibble] = cells[pair // 4, :, nibble, pair % 4]
        pairs[:, _ODDS_PAIRS, nibble] = (places + nibble * _PLACES) * _GRADES + cells[
            -1, :, nibble, 4
        ]
    return pairs.view(np.uint16)[..., 0]


def _iter_block_batches(
    lengths: np.ndarray,
) -> Iterator[tuple[int, int, np.ndarray, bool]]:
    """Yield batches of consecutive texts, with one block per text. `lengths` must be in descending order.

    Each batch is (index of the first text, byte offset in each text, block sizes, whether more blocks follow).
    """
    offset, num_active = 0, len(lengths)
    while num_active:
        block_size = min(max(offset, _FIRST_BLOCK), _LONGEST_BLOCK)
        remaining = lengths[:num_active] - offset
        sizes = np.minimum(remaining, block_size)
        has_more = remaining > block_size
        batch_starts = np.flatnonzero(
            run_start_mask(offsets(sizes)[:-1] // _BATCH) | run_start_mask(has_more)
        )
        for first, end in pairwise([*batch_starts, num_active]):
            yield first, offset, sizes[first:end], has_more[first]
        offset = offset + block_size
        num_active = np.count_nonzero(has_more)


def _descend(
    values: np.ndarray, slots: np.ndarray, gradients: np.ndarray, rate: float
) -> None:
    """Update each column of `values` in place along its mean gradient, damping the step for rarely used columns."""
    step = rate / (np.bincount(slots, minlength=values.shape[1]) + _DAMPING)
    for row, gradient in zip(values, gradients):
        row += step * np.bincount(slots, gradient, len(row))
