"""Recompression (Jeż 2015): a symbol hierarchy that is identical within equal passages.

Run compression steps alternate with pair compression steps. A new symbol's name is a hash of the
symbols it replaces, and that hash determines whether it is the left or right element of a pair.
All tasks therefore derive the same names without sharing a dictionary.

Each symbol also tracks its *context*: the range of words that were inspected to create it. Wherever
those words recur, they produce the same symbol, regardless of the surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from inkmill.llm.arrays import run_start_mask, mix64

_UNBOUNDED_CONTEXT = 1 << 29
_POSITION_BITS = np.uint64(32)


class Symbols(NamedTuple):
    """Parallel arrays of symbol ``names``, ``lengths`` in words, and contexts ``[low, high)``."""

    names: np.ndarray
    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at the given indices."""
        return Symbols(*(column.take(indices) for column in self))


def iter_levels(word_hashes: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield the word symbols, then each step's new symbols whose context fits ``max_context``."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    yield symbols
    for step in count():
        symbols, new_indices = (_replace_pairs if step % 2 else _replace_runs)(
            symbols, np.uint64(step)
        )
        within_limit = symbols.high - symbols.low <= max_context
        if not within_limit.any():
            return
        yield symbols.take(new_indices[within_limit[new_indices]])


def select_anchors(word_hashes: np.ndarray, window: int) -> tuple[Symbols, np.ndarray]:
    """Return the symbols and the index of the anchor for each sliding window of ``window`` words.

    The anchor is the longest symbol whose context lies inside the window and covers at most half
    of it. It depends only on the window's words, so equal windows have equal anchors. About
    ``window / 3`` consecutive windows share the same anchor.
    """
    half_window = (window + 1) // 2
    symbols = Symbols(*map(np.concatenate, zip(*iter_levels(word_hashes, half_window))))
    priority = symbols.lengths.clip(max=255).astype(np.uint64) << np.uint64(24)
    priority |= symbols.names >> np.uint64(40)
    priority = priority << _POSITION_BITS | np.arange(len(priority), dtype=np.uint64)

    # The window starts that a symbol can anchor form two overlapping ranges of length
    # ``half_window``, so a sliding maximum finds the best symbol. Positions are shifted by
    # ``window`` to keep them positive.
    max_priority = np.zeros(len(word_hashes) + window, np.uint64)
    np.maximum.at(max_priority, symbols.high, priority)
    np.maximum.at(max_priority, symbols.low + (window - half_window + 1), priority)
    width = 1
    while width < half_window:
        step = min(width, half_window - width)
        max_priority[step:] = np.maximum(max_priority[step:], max_priority[:-step])
        width += step
    return symbols, max_priority[window:].astype(np.uint32).astype(np.int64)


def _replace_runs(symbols: Symbols, step: np.uint64) -> tuple[Symbols, np.ndarray]:
    """Compress runs of equal symbols. Return the next level and the indices of its new symbols.

    A run's context includes both neighbours, which are needed to detect its boundaries.
    """
    run_starts = np.flatnonzero(run_start_mask(symbols.names))
    run_lengths = np.diff(run_starts, append=len(symbols.names))
    new_indices = np.flatnonzero(run_lengths > 1)
    names = symbols.names.take(run_starts)
    lengths = symbols.lengths.take(run_starts)
    names[new_indices] = mix64(
        mix64(names[new_indices] + step) + run_lengths[new_indices].view(np.uint64)
    )
    lengths[new_indices] *= run_lengths[new_indices]
    left_bounds, right_bounds = _neighbour_context_bounds(symbols)
    return (
        Symbols(
            names,
            lengths,
            left_bounds.take(run_starts),
            right_bounds.take(run_starts + run_lengths),
        ),
        new_indices,
    )


def _replace_pairs(symbols: Symbols, step: np.uint64) -> tuple[Symbols, np.ndarray]:
    """Compress adjacent pairs. Return the next level and the indices of its new symbols.

    An unpaired symbol's context includes the one neighbour it was checked against.
    """
    is_right = (symbols.names >> step % np.uint64(64) & np.uint64(1)).astype(bool)
    merges_left = np.zeros(len(is_right) + 1, bool)
    merges_left[1:-1] = is_right[1:] & ~is_right[:-1]
    starts = np.flatnonzero(~merges_left[:-1])
    is_paired = merges_left.take(starts + 1)
    new_indices = np.flatnonzero(is_paired)
    names = symbols.names.take(starts)
    lengths = symbols.lengths.take(starts)
    right_indices = starts[new_indices] + 1
    names[new_indices] = mix64(
        mix64(names[new_indices] + step) + symbols.names.take(right_indices)
    )
    lengths[new_indices] += symbols.lengths.take(right_indices)
    left_bounds, right_bounds = _neighbour_context_bounds(symbols)
    checked_gaps = starts + ~is_right.take(starts)
    return (
        Symbols(
            names,
            lengths,
            left_bounds.take(checked_gaps),
            right_bounds.take(checked_gaps),
        ),
        new_indices,
    )


def _neighbour_context_bounds(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return the left symbol's context start and the right symbol's context end for each gap."""
    return np.insert(symbols.low, 0, -_UNBOUNDED_CONTEXT), np.insert(
        symbols.high, len(symbols.high), _UNBOUNDED_CONTEXT
    )
