"""Per-task steps of the Jaccard join: build shingle sets and link similar sets within a tile."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkmill.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    get_offsets_and_bytes,
)
from inkmill.llm.words import SpanHasher, Words, new_secret

_SIGNATURE_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilaritySettings:
    """Sets of ``words``-word shingles match if their Jaccard similarity is at least ``percent``."""

    words: int = 5
    percent: int = 75
    secret: int = field(default_factory=new_secret, repr=False, compare=False)

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def holds(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether two sets match, given their overlap and the sum of their sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return -(-sizes * self.percent // 100)

    def least_overlap_with_larger(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap needed to match a set of equal or larger size."""
        return -(-sizes * 2 * self.percent // (100 + self.percent))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and each text's distinct shingles as sorted 64-bit hashes."""
        words = Words(pc.ascii_lower(texts))
        width = words.counts.clip(1, self.words)
        counts = words.counts - width + 1
        starts = concat_ranges(words.offsets[:-1], counts)
        hash_span = SpanHasher(words.hashes(self.secret))
        shingles = hash_span(starts, starts + np.repeat(width, counts))
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return lengths_to_offsets(distinct_mask)[offsets], shingles[distinct_mask]


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return one bitmap per set, in which each shingle flips the bit that it hashes to.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference (Sandes, Teodoro and Melo 2020).
    """
    sizes = [len(shingles) for shingles in sets]
    width = -(-max(sizes) * _SIGNATURE_BITS_PER_SHINGLE // 64)
    bits = np.concatenate(sets) % np.uint64(64 * width)
    indices = np.repeat(np.arange(len(sets)) * width, sizes) + (
        bits >> np.uint64(6)
    ).view(np.int64)
    bitmaps = np.zeros(len(sets) * width, np.uint64)
    np.bitwise_xor.at(bitmaps, indices, np.uint64(1) << (bits & np.uint64(63)))
    return bitmaps.reshape(len(sets), width)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the exact size of the intersection of two sorted sets."""
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def link_tile(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Return edges between ``label``s that connect all similar ``shingles`` sets in a tile.

    Pairs on the same nonzero ``side`` are skipped, as are pairs already in the same component, so a
    tile of near-duplicates needs one intersection per set and returns as many edges.
    """
    offsets, data = get_offsets_and_bytes(tile["shingles"].combine_chunks())
    order = np.argsort(np.diff(offsets))
    sets = [data[offsets[row] : offsets[row + 1]].view(np.uint64) for row in order]
    sizes = np.diff(offsets)[order] // 8
    sides = tile["side"].to_numpy()[order]
    initial_labels = tile["label"].to_numpy()[order]
    labels = initial_labels.copy()
    bitmaps = compute_signatures(sets)
    for row, start in enumerate(
        np.searchsorted(sizes, similarity.least_overlap(sizes))
    ):
        size_range = slice(start, row)
        is_eligible = (labels[size_range] != labels[row]) & (
            sides[size_range] * sides[row] <= 0
        )
        candidates = start + np.flatnonzero(is_eligible)
        if not len(candidates):
            continue
        total_sizes = sizes[candidates] + sizes[row]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        may_match = similarity.holds(
            (total_sizes - hamming_distances) // 2, total_sizes
        )
        candidates = candidates[may_match][np.argsort(hamming_distances[may_match])]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if similarity.holds(
                intersection_size(sets[candidate], sets[row]),
                sizes[candidate] + sizes[row],
            ):
                min_label, max_label = sorted((labels[candidate], labels[row]))
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]
    nodes, rows = np.unique(initial_labels, return_index=True)
    is_relabelled = nodes != labels[rows]
    return pa.table(
        {"node": nodes[is_relabelled], "component": labels[rows][is_relabelled]}
    )
