"""Vectorized word splitting for batches of texts, with hashing of words and word sequences."""

from __future__ import annotations

import secrets

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkmill.llm.arrays import mix64, concat_ranges, get_offsets_and_bytes

# Word delimiters: ASCII whitespace.
WHITE_SPACE = " \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def new_secret() -> int:
    """Generate a random key for ``Words.hashes`` that an attacker cannot predict."""
    return secrets.randbits(64)


class Words:
    """A batch of texts split on ``WHITE_SPACE``, stored as flat arrays. Null texts have no words.

    ``data`` holds the texts, each followed by a space, and ``text_starts`` their byte offsets.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` indexes each text's first word.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.binary()).fill_null(b"")
        self.text_starts, self.data = get_offsets_and_bytes(
            pc.binary_join_element_wise(texts, b"", b" ")
        )
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, secret: int) -> np.ndarray:
        """Compute a keyed 64-bit hash of each whole word, reading it in 8-byte chunks.

        Anyone who knows ``secret`` can craft collisions, so each run generates a new one.
        """
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            salt = mix64(remaining.view(np.uint64) + np.uint64(secret))
            return mix64(
                mix64(
                    (uint64_view[starts] & _LOW_BYTE_MASKS[remaining.clip(max=8)])
                    ^ salt
                )
                + salt
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, extra_chunks)
        offset = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offset, lengths[word_idx] - offset),
        )
        return mix64(hashes)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` consecutive words within one text."""
        return concat_ranges(self.offsets[:-1], (self.counts - size + 1).clip(min=0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.repeat(np.arange(len(self.counts)), self.counts)[word_indices]


class SpanHasher:
    """Computes the polynomial hash of any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray, seed: int = 0):
        base = _GOLDEN_RATIO + 8 * seed
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), base, np.uint64)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(
            np.full(len(values), pow(base, -1, 1 << 64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])
