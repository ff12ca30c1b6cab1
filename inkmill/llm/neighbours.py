"""Exact top-k inner product search, using branch and bound over columnar vectors.

Each task stores its vectors with one row per dimension and accumulates scores one block of
dimensions at a time (de Vries et al. 2002). The contribution of the remaining dimensions is bounded
by the product of the two vectors' residual norms, their L2 norms over those dimensions. After each
block, pairs that can no longer enter their query's heap are pruned and the rest are compacted.

Components are quantized to integers, so scores and ties don't depend on summation order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, size

from inkmill.llm.arrays import list_lengths
from inkmill.llm.search import (
    TopKHeaps,
    TilingSettings,
    search_top_k,
    split_passes_by_hash,
)
from inkmill.llm.workspace import workspace

_MAX_SCORE = np.iinfo(np.int64).max

# Query and candidate batch sizes, chosen so that the score matrix fits in the CPU cache.
_QUERY_RUN, _CANDIDATE_RUN = 128, 2048

# Target number of blocks per vector, and the minimum block width in dimensions.
_BLOCKS, _NARROWEST_BLOCK = 8, 16

# Switch from dense to sparse scoring once at most this fraction of the pairs remains.
_SPARSE_THRESHOLD = 1 / 32


class ColumnarVectors(NamedTuple):
    """Equal-length vectors, stored as ``values`` with one row per dimension, and their ``keys``."""

    keys: np.ndarray
    values: np.ndarray


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    scale: int = 256,
    tiling: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id, embedding``; other columns are ignored. Each component ``x`` is
    quantized to ``floor(scale * x)``. Ties are broken by the smaller id, and a query never matches a
    vector with its own id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The shorter
    of two vectors is zero-padded. Components and scores are clamped to the 64-bit range. Duplicate
    vectors are matched separately, but queries are deduplicated by id, keeping the maximum
    embedding. If either input is empty, so is the result.
    """
    row_bytes = (16 + 8 * size("embedding").cast("bigint")).alias("bytes")
    with workspace(vectors.sparkSession) as materialize:
        unique_queries = _filter_valid_vectors(queries).groupBy(
            col("vec_id").alias("query_id")
        )
        unique_queries = materialize(
            unique_queries.agg(F.max("embedding").alias("embedding")).select(
                "*", row_bytes
            )
        )
        passes = [
            _filter_valid_vectors(vectors.filter(pass_filter)).select("*", row_bytes)
            for pass_filter in split_passes_by_hash("vec_id")
        ]
        hits = search_top_k(
            unique_queries, passes, partial(_search_shard, scale=scale), k, tiling
        )
    return hits.withColumnRenamed("hit_id", "vec_id")


def find_pairs_above_threshold(
    queries: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield indices and scores of all pairs that reach their query's threshold, in bounded batches.

    Both matrices hold integer values, with one row per dimension and one column per vector.
    """
    shared_dims = min(len(queries), len(candidates))
    weights = np.square(queries[:shared_dims]).sum(axis=1) * np.square(
        candidates[:shared_dims]
    ).sum(axis=1)
    # Process the highest-weight dimensions first so the residual norms shrink fastest.
    dim_order = np.argsort(-weights)
    width = max(_NARROWEST_BLOCK, -(-shared_dims // _BLOCKS))
    query_matrix = _BlockedMatrix(queries[dim_order], width)
    candidate_matrix = _BlockedMatrix(candidates[dim_order], width)
    dtype = _select_exact_dtype(
        query_matrix.masses[0].max() * candidate_matrix.masses[0].max()
    )
    query_matrix.convert(dtype)
    candidate_matrix.convert(dtype)
    min_scores = np.where(thresholds > -_MAX_SCORE, thresholds.astype(dtype), -np.inf)
    for start in range(0, len(min_scores), _QUERY_RUN):
        query_batch = np.arange(start, min(start + _QUERY_RUN, len(min_scores)))
        query_idx, candidate_idx, scores = _branch_and_bound(
            query_matrix, candidate_matrix, query_batch, min_scores
        )
        if dtype is object:
            scores = scores.clip(-_MAX_SCORE, _MAX_SCORE)
        yield query_idx, candidate_idx, scores.astype(np.int64)


class _BlockedMatrix:
    """A matrix split into ``blocks`` of dimensions; ``masses[b]`` bounds norms from block b on."""

    def __init__(self, values: np.ndarray, width: int):
        self.blocks = [
            values[start : start + width] for start in range(0, len(values) or 1, width)
        ]
        squared_norms = np.array(
            [np.square(block).sum(axis=0) for block in self.blocks]
        )
        residual_norms = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
        # Round up by more than any floating-point summation error so the upper bounds stay valid.
        self.masses = [*np.ceil(residual_norms * (1 + 1e-9)), np.zeros(values.shape[1])]

    def convert(self, dtype: type) -> None:
        """Cast the blocks and norms in place to the dtype used to accumulate scores."""
        cast = (
            np.frompyfunc(int, 1, 1)
            if dtype is object
            else partial(np.asarray, dtype=dtype)
        )
        self.blocks, self.masses = list(map(cast, self.blocks)), list(
            map(cast, self.masses)
        )


def _branch_and_bound(
    query_matrix: _BlockedMatrix,
    candidate_matrix: _BlockedMatrix,
    query_idx: np.ndarray,
    min_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score and prune pairs, using a dense matrix while many remain and a sparse list afterwards."""
    candidate_idx = np.arange(len(candidate_matrix.masses[0]))
    scores = 0
    block_iter = zip(
        query_matrix.blocks,
        candidate_matrix.blocks,
        query_matrix.masses[1:],
        candidate_matrix.masses[1:],
    )
    for query_block, candidate_block, query_residual, candidate_residual in block_iter:
        scores = scores + query_block.take(query_idx, axis=1).T @ candidate_block.take(
            candidate_idx, axis=1
        )
        is_viable = (
            scores
            + np.outer(query_residual[query_idx], candidate_residual[candidate_idx])
            >= min_scores[query_idx, None]
        )
        if np.count_nonzero(is_viable) <= _SPARSE_THRESHOLD * is_viable.size:
            break
        candidate_mask = is_viable.any(axis=0)
        if not candidate_mask.all():
            candidate_idx = candidate_idx[candidate_mask]
            scores = scores[:, candidate_mask]
            is_viable = is_viable[:, candidate_mask]
    rows, columns = np.divmod(np.flatnonzero(is_viable), is_viable.shape[1])
    query_idx = query_idx[rows]
    candidate_idx = candidate_idx[columns]
    scores = scores[rows, columns]
    for query_block, candidate_block, query_residual, candidate_residual in block_iter:
        scores = scores + (
            query_block.take(query_idx, axis=1)
            * candidate_block.take(candidate_idx, axis=1)
        ).sum(axis=0)
        is_viable = (
            scores + query_residual[query_idx] * candidate_residual[candidate_idx]
            >= min_scores[query_idx]
        )
        query_idx = query_idx[is_viable]
        candidate_idx = candidate_idx[is_viable]
        scores = scores[is_viable]
    return query_idx, candidate_idx, scores


def _select_exact_dtype(bound: float) -> type:
    """Return the fastest dtype that exactly represents any partial score plus its bound."""
    if bound < 2**23:
        return np.float32
    return np.float64 if bound < 2**52 else object


def _search_shard(
    queries: pa.Table, batches: Iterable[pa.RecordBatch], heaps: TopKHeaps, scale: int
) -> None:
    query_ids = queries["query_id"].to_numpy()
    query_groups = list(
        _to_columnar_vectors(
            np.arange(len(queries)), queries["embedding"].combine_chunks(), scale
        )
    )
    for candidates in _iter_growing_batches(batches, 4 * heaps.k, scale):
        thresholds = heaps.thresholds_from(candidates.keys.min())
        for query_group in query_groups:
            matches = find_pairs_above_threshold(
                query_group.values, candidates.values, thresholds[query_group.keys]
            )
            for query_idx, candidate_idx, scores in matches:
                query_idx = query_group.keys[query_idx]
                candidate_ids = candidates.keys[candidate_idx]
                not_self = query_ids[query_idx] != candidate_ids
                heaps.offer(
                    query_idx[not_self], candidate_ids[not_self], scores[not_self]
                )


def _iter_growing_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int, scale: int
) -> Iterator[ColumnarVectors]:
    """Yield candidates in batches that start small, so the heaps set useful thresholds early."""
    for batch in batches:
        for ids, values in _to_columnar_vectors(
            batch["vec_id"].to_numpy(), batch["embedding"], scale
        ):
            start = 0
            while start < len(ids):
                yield ColumnarVectors(
                    ids[start : start + batch_size],
                    values[:, start : start + batch_size],
                )
                start = start + batch_size
                batch_size = min(4 * batch_size, _CANDIDATE_RUN)


def _to_columnar_vectors(
    keys: np.ndarray, vectors: pa.ListArray, scale: int
) -> Iterator[ColumnarVectors]:
    lengths = list_lengths(vectors)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        values = vectors.take(rows).flatten().to_numpy().astype(np.float64)
        quantized = np.floor(scale * values.clip(-(2.0**63) / scale, 2.0**63 / scale))
        yield ColumnarVectors(
            keys[rows], np.ascontiguousarray(quantized.reshape(len(rows), length).T)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so this check also rejects NaN.
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(col("vec_id").cast("bigint"), "embedding")
