"""A bidirectional FM-index over word ids, with vectorized phrase extension.

A phrase is represented by two intervals of equal size: one in the text's rotations sorted by right context, and
one in the rotations sorted by left context. One step through either Burrows-Wheeler transform (BWT) extends the
phrase by a word on that side and keeps both intervals synchronized (Lam et al., "High Throughput Short Read
Alignment via Bi-directional BWT", 2009). The original text is not stored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

# Terminates each segment of the text. Never part of a phrase.
SEPARATOR_SYMBOL = 0


class Intervals(NamedTuple):
    """The start rows of each phrase's `forward` and `backward` intervals, and their `size` (the occurrence count)."""

    forward: np.ndarray
    backward: np.ndarray
    size: np.ndarray


class Index(NamedTuple):
    """The forward and reverse BWTs: the word `before` each forward row and the word `after` each backward row."""

    before: np.ndarray
    after: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray, depth: int) -> Index:
        """Build an index for phrases of up to `depth` words. The text must end in `SEPARATOR_SYMBOL`."""
        return cls(
            _burrows_wheeler_transform(text, depth),
            _burrows_wheeler_transform(text[::-1], depth),
        )

    def words(self) -> Intervals:
        """Return the intervals of all unigrams, ordered by word id starting from 1."""
        counts = np.bincount(self.before)
        starts = np.cumsum(counts)[:-1]
        return Intervals(starts, starts, counts[1:])

    def spell(self, forward: np.ndarray, length: int) -> np.ndarray:
        """Decode the first `length` word ids of each forward row's rotation by repeatedly applying the inverse LF mapping."""
        first_to_last = _stable_argsort(self.before.astype(np.int64))
        word_ids = []
        for _ in range(length):
            forward = first_to_last[forward]
            word_ids.append(self.before[forward])
        return np.column_stack(word_ids)

    def extend_left(self, phrases: Intervals) -> tuple[np.ndarray, Intervals]:
        """Return the parent phrase index and the intervals of every one-word left extension of `phrases`."""
        parents, forward, backward, size = _extend_intervals(
            self.before, phrases.forward, phrases.backward, phrases.size
        )
        return parents, Intervals(forward, backward, size)

    def extend_right(self, phrases: Intervals) -> tuple[np.ndarray, Intervals]:
        """Like `extend_left`, but append the word instead of prepending it."""
        parents, backward, forward, size = _extend_intervals(
            self.after, phrases.backward, phrases.forward, phrases.size
        )
        return parents, Intervals(forward, backward, size)

    def extend_both(
        self, phrases: Intervals
    ) -> tuple[np.ndarray, np.ndarray, Intervals]:
        """Given n-word `phrases`, find the (n+1)-word phrases whose prefix and suffix are both among them.

        Returns:
            The index in `phrases` of each result's prefix, the index of its suffix, and its intervals.
        """
        prefix_by_row = np.full(len(self.before), -1, np.int32)
        prefixes, extended = self.extend_right(phrases)
        prefix_by_row[extended.forward] = prefixes
        suffixes, extended = self.extend_left(phrases)
        prefixes = prefix_by_row[extended.forward]
        has_prefix = prefixes >= 0
        return (
            prefixes[has_prefix],
            suffixes[has_prefix],
            Intervals(*(values[has_prefix] for values in extended)),
        )


def _burrows_wheeler_transform(text: np.ndarray, depth: int) -> np.ndarray:
    """Compute the BWT, sorting rotations by only their first `depth` symbols, which suffices for phrases up to that length."""
    symbol_bits = max(1, int(text.max()).bit_length())
    symbols_per_pass = max(1, (63 - len(text).bit_length()) // symbol_bits)
    order = np.arange(len(text), dtype=np.int32)
    for end in range(depth, 0, -symbols_per_pass):
        keys = np.zeros(len(text), np.int64)
        for offset in range(max(0, end - symbols_per_pass), end):
            keys <<= symbol_bits
            keys |= np.roll(text, -offset)
        keys = keys[order]
        order = order[_stable_argsort(keys)]
    return text[order - 1]


def _extend_intervals(
    bwt: np.ndarray, starts: np.ndarray, opposite_starts: np.ndarray, sizes: np.ndarray
) -> list[np.ndarray]:
    """Extend intervals by one symbol. The LF mapping sends an interval's rows that share a symbol to one new interval.

    In the opposite direction, the new intervals partition the parent interval in symbol order.
    """
    order = _stable_argsort(bwt.astype(np.int64))
    first_column = bwt[order]
    last_to_first = np.empty_like(order)
    last_to_first[order] = np.arange(len(order), dtype=np.int32)

    offsets = np.cumsum(sizes, dtype=np.int32) - sizes
    parents = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    rows = (starts - offsets)[parents] + np.arange(len(parents), dtype=np.int32)
    mapped_rows = _sort_by_key_and_value(
        parents.astype(np.int64), last_to_first[rows], 32
    )
    symbols = first_column[mapped_rows]
    is_run_start = symbols != np.roll(symbols, 1)
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    is_word = symbols[run_starts] != SEPARATOR_SYMBOL
    counts = np.diff(run_starts, append=len(mapped_rows))[is_word]
    run_starts = run_starts[is_word]
    parents = parents[run_starts]
    extensions = (
        parents,
        mapped_rows[run_starts],
        (opposite_starts - offsets)[parents] + run_starts,
        counts,
    )
    return [values.astype(np.int32, copy=False) for values in extensions]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    return _sort_by_key_and_value(
        keys, np.arange(len(keys), dtype=np.int32), len(keys).bit_length()
    )


def _sort_by_key_and_value(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> np.ndarray:
    """Return `values`, each at most `value_bits` wide, sorted by (key, value). Overwrites the 64-bit `keys`.

    Packing each pair into one integer and sorting in place beats an argsort several times over in speed and memory.
    """
    keys <<= value_bits
    keys |= values
    keys.sort()
    keys &= (1 << value_bits) - 1
    return keys.astype(np.int32)
