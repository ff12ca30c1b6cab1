"""Codebook training and cell traversal for an inverted multi-index (Babenko and Lempitsky 2012)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Centroids for the first and second halves of a vector. A cell pairs one centroid from each.
Codebooks = tuple[np.ndarray, np.ndarray]

_KMEANS_ITERATIONS = 10
_ROWS_PER_BATCH = 2048


def matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, scaling each by a power of two to avoid overflow losslessly."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), dim)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(min=1e-300)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of two matrices."""
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


def quantize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize unit vectors to int8, returning the codes and a bound on each angular error."""
    codes = np.rint(127 * vectors / np.abs(vectors).max(axis=1, keepdims=True))
    angular_errors = 2 * np.arcsin(
        np.linalg.norm(vectors - normalize_rows(codes), axis=1) / 2
    )
    return codes.astype(np.int8), (angular_errors + 1e-6).astype(np.float32)


def fit_codebooks(
    sample: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> Codebooks:
    """Run k-means independently on the first and second halves of the sampled unit vectors."""
    codebooks = []
    for subvectors in np.array_split(sample, 2, axis=1):
        centroids = subvectors[
            rng.choice(len(subvectors), num_centroids, replace=False)
        ]
        for _ in range(_KMEANS_ITERATIONS):
            batches = np.array_split(subvectors, len(subvectors) // _ROWS_PER_BATCH + 1)
            assignments = np.concatenate(
                [
                    _centroid_distances(batch, centroids).argmin(axis=1)
                    for batch in batches
                ]
            )
            sums = np.zeros_like(centroids)
            counts = np.bincount(assignments, minlength=num_centroids)[:, None]
            np.add.at(sums, assignments, subvectors)
            centroids = np.where(counts > 0, sums / counts.clip(min=1), centroids)
        codebooks.append(centroids)
    return tuple(codebooks)


def iter_nearest_cells(
    codebooks: Codebooks, vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each unit vector's cells from nearest to farthest, using the multi-sequence algorithm.

    With both codebooks sorted by distance, the visited cells form a prefix of each grid row, and
    the next cell is the nearest one on the frontier. ``next_column`` holds each row's first
    unvisited column, and ``frontier`` the distance to that cell.
    """
    num_centroids = len(codebooks[0])
    vector_idx = np.arange(len(vectors))
    distances = list(
        map(_centroid_distances, np.array_split(vectors, 2, axis=1), codebooks)
    )
    row_codes, column_codes = (
        np.argsort(dists, axis=1, kind="stable") for dists in distances
    )
    row_dists = np.take_along_axis(distances[0], row_codes, axis=1)
    column_dists = np.take_along_axis(distances[1], column_codes, axis=1)
    column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
    next_column = np.zeros(row_dists.shape, np.int64)
    frontier = row_dists + column_dists[:, :1]
    for num_visited in range(num_centroids * num_centroids):
        row = frontier[:, : num_visited + 1].argmin(axis=1)
        column = next_column[vector_idx, row]
        yield row_codes[vector_idx, row] * num_centroids + column_codes[
            vector_idx, column
        ]
        next_column[vector_idx, row] += 1
        frontier[vector_idx, row] = (
            row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
        )


def sample_neighbours_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return normalize_rows(cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal)


def _centroid_distances(halves: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each row's constant squared norm."""
    return (book**2).sum(axis=1) - 2 * halves @ book.T
