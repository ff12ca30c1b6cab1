"""Vectorized minimum-cost segmentation of a batch of texts into vocabulary words.

Texts of similar length are packed into the columns of a padded grid, so trie matching and the
Viterbi recursion process them together, one row at a time. The module is pickled by value for the
executors, so its only dependencies must be NumPy, pandas and Arrow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

_CODE_BITS = 21

# Pads each column around its text. It is not a valid code point, so no word can match across it.
_SEPARATOR = (1 << _CODE_BITS) - 1

# A single-character piece uses its code point as its ID. IDs of longer words start at this offset.
FIRST_WORD = 1 << _CODE_BITS

# Approximate number of characters per grid. A longer text gets a grid of its own.
_GRID_CHARACTERS = 1 << 16

# A trie level uses a dense lookup table up to this many entries, and a hash table above that.
_TABLE_ENTRIES = 1 << 20


class Trie:
    """A trie of distinct words with integer costs. Unknown characters cost ``unknown_cost``."""

    def __init__(self, words: Sequence[str], costs: np.ndarray, unknown_cost: int):
        codes = _to_code_points(words)
        lengths = _text_lengths(words)
        starts = np.cumsum(lengths) - lengths
        alphabet = np.flatnonzero(np.bincount(codes))
        # Index 0 is reserved for characters that don't occur in any word.
        self._letters = np.zeros(alphabet.max(initial=0) + 2, np.int64)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._words = pa.array(words, pa.string())
        self._costs = costs
        self._unknown = unknown_cost
        self._dearest = int(costs.max(initial=unknown_cost))
        self._width, self._levels = len(alphabet) + 1, []
        active = np.flatnonzero(lengths)
        node = 0
        num_nodes = 1
        while len(active):
            depth = len(self._levels)
            keys = node * self._width + self._letters[codes[starts[active] + depth]]
            keys, node = np.unique(keys, return_inverse=True)
            is_terminal = lengths[active] == depth + 1
            word_ids = np.full(len(keys), -1, np.int32)
            word_ids[node[is_terminal]] = active[is_terminal]
            self._levels.append((_EdgeIndex(keys, num_nodes * self._width), word_ids))
            active = active[~is_terminal]
            node = node[~is_terminal]
            num_nodes = len(keys)

    def split(self, texts: Sequence[str], in_parts: bool = False) -> list[list[str]]:
        """Return the minimum-cost segmentation of each text.

        With ``in_parts``, a text of two or more characters is split into at least two pieces. Ties
        go to the shortest last piece, so a text's result doesn't depend on the rest of the batch.
        """
        return self.pieces(texts, in_parts).to_pylist()

    def pieces(self, texts: Sequence[str], in_parts: bool = False) -> pa.Array:
        """Return the result of ``split`` as an Arrow array."""
        indices = [np.zeros(0, np.int64)]
        chunks = [pa.array([], pa.list_(pa.string()))]
        for text_indices, ids, counts in self.numbered(texts, in_parts):
            indices.append(text_indices)
            chunks.append(
                pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)], self.spell(ids))
            )
        return pa.concat_arrays(chunks).take(np.argsort(np.concatenate(indices)))

    def numbered(
        self, texts: Sequence[str], in_parts: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, flattened piece IDs and per-text piece counts of each grid."""
        lengths = _text_lengths(texts)
        order = np.argsort(lengths, kind="stable")
        grid_ids = (
            np.cumsum(lengths[order]) // _GRID_CHARACTERS
            + np.frexp(lengths[order])[1] // 2
        )
        for start, end in pairwise(
            [*np.unique(grid_ids, return_index=True)[1], len(texts)]
        ):
            text_indices = order[start:end]
            grid_lengths = lengths[text_indices]
            steps = np.arange(lengths[text_indices[-1]] + 2)
            grid = np.full((len(steps), len(grid_lengths)), _SEPARATOR, np.int64)
            text_mask = (steps > 0) & (steps <= grid_lengths[:, None])
            grid.T[text_mask] = _to_code_points(
                [texts[index] for index in text_indices.tolist()]
            )
            last_lengths, last_ids = self._last_pieces(grid, grid_lengths, in_parts)
            boundaries = _backtrack_boundaries(last_lengths, grid_lengths).T
            yield text_indices, last_ids.T[boundaries], boundaries.sum(axis=1)

    def spell(self, piece_ids: np.ndarray) -> pa.Array:
        """Decode piece IDs to strings."""
        inverse, unique_ids = pd.factorize(piece_ids)
        is_word = unique_ids >= FIRST_WORD
        characters = pa.array(map(chr, unique_ids[~is_word].tolist()), pa.string())
        decoded = pa.concat_arrays(
            [characters, self._words.take(unique_ids[is_word] - FIRST_WORD)]
        )
        return decoded.take(np.argsort(np.argsort(is_word, kind="stable"))[inverse])

    def _matches(self, grid: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flat end positions and IDs of matching words, for each length from 1 up."""
        letters = self._letters.take(grid.ravel(), mode="clip")
        ends, node = np.flatnonzero(letters > 0), 0
        for edges, node_word_ids in self._levels:
            node = edges.follow(node * self._width + letters.take(ends))
            active = np.flatnonzero(node >= 0)
            if not len(active):
                return
            ends = ends.take(active)
            node = node.take(active).astype(np.int64, copy=False)
            word_ids = node_word_ids.take(node)
            matched = np.flatnonzero(word_ids >= 0)
            yield ends.take(matched), word_ids.take(matched)
            ends += grid.shape[1]

    def _last_pieces(
        self, grid: np.ndarray, lengths: np.ndarray, in_parts: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and ID of the last piece on the Viterbi path to each position."""
        matches, (num_steps, num_texts) = list(self._matches(grid)), grid.shape
        max_length = max(1, len(matches))
        # Pack each piece's length into the low bits of its cost, so a single minimum finds both.
        bits = max_length.bit_length()
        no_match_cost = (self._dearest * num_steps + 1) << bits
        dtype = np.int32 if no_match_cost < 1 << 30 else np.int64
        costs = np.full((max_length, grid.size), no_match_cost, dtype)
        costs[0] = self._unknown << bits | 1
        for length, (ends, word_ids) in enumerate(matches, start=1):
            costs[length - 1][ends] = self._costs.take(word_ids) << bits | length
        costs = costs.reshape(max_length, num_steps, num_texts)
        if in_parts:
            must_split = np.flatnonzero((lengths > 1) & (lengths <= max_length))
            costs[lengths[must_split] - 1, lengths[must_split], must_split] = (
                no_match_cost
            )
        best, packed = np.zeros((2, num_steps, num_texts), dtype)
        for step in range(1, num_steps - 1):
            totals = best[step - 1 :: -1][:max_length] + costs[:step, step]
            np.bitwise_and(
                np.minimum.reduce(totals, out=packed[step]), -1 << bits, out=best[step]
            )
        packed, piece_ids = (
            packed - best,
            grid.flatten(),
        )  # Subtracting the cost leaves the length.
        for length, (ends, word_ids) in enumerate(matches[1:], start=2):
            selected = np.flatnonzero(packed.take(ends) == length)
            piece_ids[ends.take(selected)] = word_ids.take(selected) + FIRST_WORD
        return packed, piece_ids.reshape(grid.shape)


class _EdgeIndex:
    """Maps distinct ``keys`` below ``size`` to their indices, and any other key to -1."""

    def __init__(self, keys: np.ndarray, size: int):
        self._index = pd.Index(keys) if size > _TABLE_ENTRIES else None
        if self._index is None:
            self._table = np.full(size, -1, np.int32)
            self._table[keys] = np.arange(len(keys))

    def follow(self, keys: np.ndarray) -> np.ndarray:
        return (
            self._table.take(keys)
            if self._index is None
            else self._index.get_indexer(keys)
        )


def _backtrack_boundaries(last_lengths: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the grid positions where pieces end."""
    num_texts = len(lengths)
    boundaries = np.zeros(last_lengths.size, bool)
    ends = lengths * num_texts + np.arange(num_texts)
    strides = last_lengths.ravel() * num_texts
    while len(ends := ends[ends >= num_texts]):
        boundaries[ends] = True
        ends -= strides[ends]
    return boundaries.reshape(last_lengths.shape)


def _to_code_points(texts: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def _text_lengths(texts: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))
