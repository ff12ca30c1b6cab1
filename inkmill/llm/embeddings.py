"""Near-duplicate detection for embeddings using an inverted multi-index.

Each vector is assigned to its nearest cell in a product grid (its home cell) and probes as many of
its nearest cells as the target recall requires. A pair only needs to be compared once, so a vector
skips cells numbered below its home cell and relies on their vectors to probe it instead.
Consecutive cells are grouped into tiles, and skewed tiles are split on both the indexed side
(``resident``) and the probe side (``visitor``). Candidates are generated from quantized codes of
one byte per dimension. Full vectors are joined in only for those candidates, and each tile then
verifies their exact cosine similarity. Tiles emit link counts and a spanning forest, never pairs.

Each vector dimension has its own index. An uncommon dimension whose vectors fit in a tile is not
indexed: its vectors share a single cell, where all pairs are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from inkmill.llm.arrays import (
    to_binary_array,
    list_lengths,
    lists,
    lengths_to_offsets,
    get_offsets_and_bytes,
    union_components,
)
from inkmill.llm.codebooks import (
    Codebooks,
    cosine_similarities,
    fit_codebooks,
    matrix,
    sample_neighbours_at_cosine,
    quantize_vectors,
    iter_nearest_cells,
    normalize_rows,
)
from inkmill.llm.components import connected_components
from inkmill.llm.key_filter import broadcast_or_bloom_join
from inkmill.llm.search import compare_all_pairs
from inkmill.llm.workspace import Store, keep, workspace
from inkmill.operators.joins import null_safe_join
from inkmill.operators.sizing import broadcast_if_small, repartition_if_few_splits

_ROWS_PER_BATCH = 512
_SAMPLE_PER_CENTROID = 16
_TILE_KEYS = ["tile", "length", "part"]
_KEY_SCHEMA = "key struct<high: bigint, low: bigint>"
_MATCHES_SCHEMA = f"{_KEY_SCHEMA}, links bigint, node bigint, component bigint"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and evaluating the multi-index.

    ``recall`` is the target fraction of links to find, including links exactly at ``threshold``.

    Codebooks are trained on at most ``max_sample`` vectors and sized for ``cell_size`` vectors per
    cell. Up to ``test_queries`` sampled vectors are compared with all rows to tune the number of
    cells to probe. A tile holds about ``tile_values`` values per side. Dimensions other than the
    most common one are not indexed if their vectors fit in ``exact_tiles`` tiles.

    Recall is then measured independently on the ids divisible by ``audit_every``. This compares the
    same fraction of all pairs, so increase it for billions of vectors, or set it to None.
    """

    threshold: float = 0.95
    recall: float = 0.99
    cell_size: int = 32
    max_sample: int = 1 << 16
    test_queries: int = 2048
    tile_values: int = 1 << 18
    exact_tiles: int = 1
    audit_every: int | None = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError(
                "the threshold and the recall must be above 0 and at most 1"
            )


@dataclass(frozen=True)
class MultiIndex:
    """Trained codebooks and the number of cells to probe per vector."""

    books: Codebooks
    visits: int


def find_embedding_duplicates(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Cluster near-duplicate vectors in a DataFrame of ``vec_id, embedding``.

    Returns ``vec_id, n_links, component_id, kept, measured_recall`` for each input row.

    Vectors are linked only if their double-precision cosine similarity is at least the threshold.
    ``component_id`` is the smallest id in the connected component, and that vector is kept.
    Identical vectors, including duplicate rows, are indexed once and always linked.

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite value, or
    has a null id. Vectors of different dimensions are never linked. Rows with the same id belong to
    the same component. Other columns are ignored, and empty input produces empty output.
    ``measured_recall`` is the fraction of the audited vectors' true links that were found, computed
    per dimension. It is null if the audited vectors of that dimension have no true links.
    """
    embedding = col("embedding")
    # Keep float32 input as is: it halves the shuffle size and is upcast losslessly when used.
    is_float32 = ("embedding", "array<float>") in vectors.dtypes
    typed_embedding = embedding if is_float32 else embedding.cast("array<double>")
    rows = vectors.select(col("vec_id").cast("bigint"), typed_embedding)
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        is_finite
        & exists(embedding, lambda value: value != 0)
        & col("vec_id").isNotNull()
    )
    key = struct(
        xxhash64(embedding).alias("high"), xxhash64(lit(1), embedding).alias("low")
    )
    rows = rows.withColumn("key", when(is_valid, key))
    with workspace(vectors.sparkSession) as store:
        unique_vectors = store(
            rows.dropna(subset="key")
            .groupBy("key", "embedding")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        indexes = _fit_indexes(unique_vectors, settings)
        matches = vectors.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
        matches = (
            store(_find_similar_vectors(unique_vectors, indexes, settings, store))
            if indexes
            else matches
        )
        exact_matches = unique_vectors.select(
            "key", (col("copies") - 1).alias("links"), "node"
        )
        degrees = exact_matches.union(matches.drop("component")).groupBy("key")
        degrees = degrees.agg(
            F.sum("links").alias("links"), F.min("node").alias("first")
        )
        rows = rows.select(
            "vec_id", "key", when(is_valid, size(embedding)).alias("length")
        )
        link_counts = store(null_safe_join(rows, degrees, ["key"], "left"))
        recalls = broadcast_if_small(
            store(_measure_recall(link_counts, unique_vectors, settings, store))
        )
        edges = matches.select("node", "component").union(
            link_counts.select("vec_id", "first")
        )
        components = broadcast_if_small(connected_components(edges, store))
        component_id = coalesce("component", "vec_id")
        return keep(
            link_counts.join(components, col("vec_id") == col("node"), "left")
            .join(recalls, "length", "left")
            .select(
                "vec_id",
                zeroifnull("links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
                "measured_recall",
            )
        )


def fit_index(
    unique_vectors: DataFrame, num_vectors: int, dim: int, settings: IndexSettings
) -> MultiIndex:
    """Fit an index on ``num_vectors`` distinct, valid ``key, embedding`` rows of dimension ``dim``.

    The probe count is increased until the target recall is reached on both the test queries' true
    neighbours and synthetic neighbours exactly at the threshold. The synthetic neighbours cover
    borderline links that the test queries may not have.
    """
    num_centroids = math.isqrt(num_vectors // settings.cell_size) + 1
    sample_size = min(
        settings.max_sample,
        max(settings.test_queries, 4 * num_centroids * _SAMPLE_PER_CENTROID),
    )
    sample_batch = (
        unique_vectors.orderBy("key")
        .limit(sample_size)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    sample = normalize_rows(matrix(sample_batch["embedding"], dim))
    rng = np.random.default_rng(settings.seed)
    codebooks = fit_codebooks(
        sample, min(num_centroids, -(-len(sample) // _SAMPLE_PER_CENTROID)), rng
    )

    queries = sample[: settings.test_queries]
    synthetic_cells = next(
        iter_nearest_cells(
            codebooks, sample_neighbours_at_cosine(queries, settings.threshold, rng)
        )
    )
    query_keys = sample_batch["key"].field("high").to_numpy()[: len(queries)]
    ground_truth = _count_true_neighbours(
        unique_vectors, queries, query_keys, codebooks, settings.threshold
    )
    query_idx, neighbour_cells, weights = (
        ground_truth[name].to_numpy() for name in ("query", "cell", "count")
    )
    # Cross-cell links are only probed from the lower-numbered cell, so that direction counts twice.
    weights = weights * (
        1
        + np.sign(
            neighbour_cells - next(iter_nearest_cells(codebooks, queries))[query_idx]
        )
    )
    true_hits, synthetic_hits = 0, 0
    for num_probes, cells in enumerate(iter_nearest_cells(codebooks, queries), start=1):
        true_hits += weights[cells[query_idx] == neighbour_cells].sum()
        synthetic_hits += np.count_nonzero(cells == synthetic_cells)
        recall = true_hits / weights.sum() if weights.any() else 1.0
        if min(recall, synthetic_hits / len(queries)) >= settings.recall:
            return MultiIndex(codebooks, num_probes)
    raise AssertionError("a full traversal meets every neighbour")


def _fit_indexes(
    unique_vectors: DataFrame, settings: IndexSettings
) -> dict[int, MultiIndex]:
    """Fit indexes for the most common dimension and any with too many vectors for brute force."""
    dim_col = size("embedding")
    counts = dict(unique_vectors.groupBy(dim_col).count().collect())
    most_common_dim = max(sorted(counts), key=counts.get, default=None)
    return {
        dim: fit_index(unique_vectors.filter(dim_col == dim), count, dim, settings)
        for dim, count in counts.items()
        if dim == most_common_dim
        or count * dim > settings.exact_tiles * settings.tile_values
    }


def _measure_recall(
    link_counts: DataFrame,
    unique_vectors: DataFrame,
    settings: IndexSettings,
    store: Store,
) -> DataFrame:
    """Compute ``measured_recall`` per ``length`` as found links divided by true links."""
    threshold = settings.threshold

    def count_links(
        query_table: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> pa.Table:
        query_groups = list(_batch_by_length(query_table.to_batches()))
        pairs_by_dim = {dim: 0 for dim, _, _ in query_groups}
        for dim, vectors, copies in _batch_by_length(batches):
            for _, queries, query_copies in (
                group for group in query_groups if group[0] == dim
            ):
                query_idx, vector_idx = np.nonzero(
                    cosine_similarities(queries, vectors) >= threshold
                )
                pairs_by_dim[dim] += int(query_copies[query_idx] @ copies[vector_idx])
        return pa.table(
            {"length": list(pairs_by_dim), "pairs": list(pairs_by_dim.values())}
        )

    audit_rows = link_counts.filter(
        col("vec_id") % lit(settings.audit_every) == 0
    ).dropna(subset="key")
    columns = [
        "key",
        "embedding",
        "copies",
        (32 + 8 * size("embedding")).alias("bytes"),
    ]
    audit_queries = audit_rows.groupBy("key").agg(F.count("*").alias("copies"))
    audit_queries = store(
        unique_vectors.drop("copies")
        .join(broadcast_if_small(audit_queries), "key")
        .select(*columns)
    )
    pair_counts = compare_all_pairs(
        audit_queries,
        unique_vectors.select(*columns),
        count_links,
        "length long, pairs long",
    )
    # Subtract self-matches: the pair counts include one for each audited row.
    recall = try_divide(F.sum("links"), F.sum("pairs") - F.count("links"))
    combined = audit_rows.select("length", "links").unionByName(
        pair_counts, allowMissingColumns=True
    )
    return combined.groupBy("length").agg(recall.alias("measured_recall"))


def _batch_by_length(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(dimension, matrix, copy counts)`` for bounded batches of same-dimension vectors."""
    for batch in _steps(batches):
        dims = list_lengths(batch["embedding"])
        for dim in np.unique(dims).tolist():
            rows = batch.filter(dims == dim)
            yield dim, matrix(rows["embedding"], dim), rows["copies"].to_numpy()


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _ROWS_PER_BATCH)
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )


def _count_true_neighbours(
    unique_vectors: DataFrame,
    queries: np.ndarray,
    query_keys: np.ndarray,
    codebooks: Codebooks,
    threshold: float,
) -> pa.Table:
    """Count true neighbours by brute force and return ``query, cell, count``."""
    broadcast_state = unique_vectors.sparkSession.sparkContext.broadcast(
        (queries, query_keys, codebooks)
    )

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, query_keys, codebooks = broadcast_state.value
        for batch in _steps(batches):
            vectors = normalize_rows(matrix(batch["embedding"], queries.shape[1]))
            not_self = query_keys[:, None] != batch["key"].field("high").to_numpy()
            query_idx, vector_idx = np.nonzero(
                (queries @ vectors.T >= threshold) & not_self
            )
            hits = pa.table(
                {
                    "query": query_idx,
                    "cell": next(iter_nearest_cells(codebooks, vectors))[vector_idx],
                }
            )
            grouped = hits.group_by(["query", "cell"], use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    counts = unique_vectors.mapInArrow(
        count_neighbours, "query bigint, cell bigint, count_all bigint"
    )
    return (
        counts.groupBy("query", "cell").agg(F.sum("count_all").alias("count")).toArrow()
    )


def _find_similar_vectors(
    unique_vectors: DataFrame,
    indexes: dict[int, MultiIndex],
    settings: IndexSettings,
    store: Store,
) -> DataFrame:
    """Return each matched vector's ``links`` count and an edge to its ``component``, per tile."""
    grids = {dim: (index.books, index.visits) for dim, index in indexes.items()}
    broadcast_grids = unique_vectors.sparkSession.sparkContext.broadcast(grids)
    threshold = settings.threshold

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            dims = list_lengths(batch["embedding"])
            for dim in np.unique(dims).tolist():
                yield _assign_cells(
                    batch.filter(dims == dim), dim, broadcast_grids.value.get(dim)
                )

    def prefilter(tile: pa.Table) -> pa.Table:
        return _prefilter_tile(tile.combine_chunks().to_batches()[0], threshold)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile.combine_chunks().to_batches()[0], threshold)

    schema = f"{_KEY_SCHEMA}, code binary, error float, cells array<int>"
    encoded = store(
        repartition_if_few_splits(unique_vectors, "key").mapInArrow(
            encode_batches, schema
        )
    )
    values_per_cell = length("code").cast("bigint") * settings.cell_size
    cells_per_tile = greatest(
        lit(1), floor(settings.tile_values / (2 * values_per_cell))
    )
    tile_ids = transform("cells", lambda cell: floor(cell / cells_per_tile))
    tile_rows = encoded.withColumn(
        "tile", explode(array_distinct(tile_ids))
    ).withColumns(
        {
            "length": length("code"),
            "home": col("cells")[0],
            "resident": floor(col("cells")[0] / cells_per_tile) == col("tile"),
            "cells": F.filter(
                "cells", lambda cell: floor(cell / cells_per_tile) == col("tile")
            ),
        }
    )
    split_tiles = _split_skewed_tiles(tile_rows, settings.tile_values, store)
    candidates = store(
        split_tiles.groupBy(*_TILE_KEYS).applyInArrow(
            prefilter, split_tiles.drop("code", "error").schema
        )
    )
    return (
        broadcast_or_bloom_join(unique_vectors, candidates, ["key"])
        .groupBy(*_TILE_KEYS)
        .applyInArrow(verify, _MATCHES_SCHEMA)
    )


def _assign_cells(
    batch: pa.RecordBatch, dim: int, grid: tuple[Codebooks, int] | None
) -> pa.RecordBatch:
    """Quantize each vector and list the ``cells`` it probes, starting with its home cell.

    Without a grid, all vectors are assigned to a single cell.
    """
    cells = np.zeros((len(batch), 1), np.int32)
    vectors = normalize_rows(matrix(batch["embedding"], dim))
    if grid:
        codebooks, num_probes = grid
        cells = np.stack(
            list(islice(iter_nearest_cells(codebooks, vectors), num_probes)), axis=1
        ).astype(np.int32)
    probe_mask, (codes, errors) = cells >= cells[:, :1], quantize_vectors(vectors)
    return pa.record_batch(
        {
            "key": batch["key"],
            "code": to_binary_array(np.arange(len(batch) + 1) * dim, codes.ravel()),
            "error": errors,
            "cells": lists(
                lengths_to_offsets(probe_mask.sum(axis=1)), cells[probe_mask]
            ),
        }
    )


def _split_skewed_tiles(
    tile_rows: DataFrame, tile_values: int, store: Store
) -> DataFrame:
    """Split each tile's indexed and probe sides into blocks, with one ``part`` per block pair."""
    block_counts = tile_rows.groupBy("tile", "length").agg(
        ceil(count_if("resident") * col("length") / tile_values).alias("homes"),
        ceil(F.count("*") * col("length") / tile_values).alias("parties"),
    )
    tile_rows = tile_rows.join(
        broadcast_if_small(store(block_counts.filter("homes > 0"))), ["tile", "length"]
    )
    num_index_blocks = col("homes")
    num_probe_blocks = col("parties")
    index_block = pmod("key.high", num_index_blocks)
    probe_block = pmod("key.low", num_probe_blocks)
    probe_parts = sequence(
        probe_block * num_index_blocks, (probe_block + 1) * num_index_blocks - 1
    )
    index_parts = sequence(
        index_block, num_index_blocks * num_probe_blocks - 1, num_index_blocks
    )
    parts = when(col("resident"), array_union(probe_parts, index_parts)).otherwise(
        probe_parts
    )
    part = col("part")
    return (
        tile_rows.withColumn("part", explode(parts))
        .withColumn(
            "resident", col("resident") & (part % num_index_blocks == index_block)
        )
        .withColumn("visitor", floor(part / num_index_blocks) == probe_block)
        .drop("homes", "parties")
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, vectors: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of similar pairs among each cell's probing and indexed vectors.

    Vectors with the same home cell are compared in both directions, but the pair is emitted once.
    """
    keys = tile["key"].field("high").to_numpy()
    home_cells = tile["home"].to_numpy()
    cells = tile["cells"].flatten().to_numpy()
    cell_counts = list_lengths(tile["cells"])
    row_indices = np.repeat(np.arange(len(tile)), cell_counts)
    is_probe = tile["visitor"].to_numpy(zero_copy_only=False)[row_indices]
    indexed_rows = np.flatnonzero(tile["resident"].to_numpy(zero_copy_only=False))
    for cell in np.unique(home_cells[indexed_rows]):
        cell_rows = indexed_rows[home_cells[indexed_rows] == cell]
        probe_rows = row_indices[is_probe & (cells == cell)]
        for chunk in np.array_split(probe_rows, len(probe_rows) // _ROWS_PER_BATCH + 1):
            is_similar = (
                cosine_similarities(vectors[chunk], vectors[cell_rows]) >= threshold
            )
            dedup_mask = (home_cells[chunk, None] != cell) | (
                keys[chunk, None] < keys[cell_rows]
            )
            left_idx, right_idx = np.nonzero(is_similar & dedup_mask)
            yield chunk[left_idx], cell_rows[right_idx]


def _prefilter_tile(tile: pa.RecordBatch, threshold: float) -> pa.Table:
    """Return the rows that may have a match in this tile, allowing for quantization error."""
    codes = get_offsets_and_bytes(tile["code"])[1].view(np.int8).reshape(len(tile), -1)
    max_angle = min(
        math.acos(threshold) + 2 * float(tile["error"].to_numpy().max()), math.pi
    )
    is_candidate = np.zeros(len(tile), bool)
    for left_rows, right_rows in _find_similar_pairs(
        tile, codes.astype(np.float64), math.cos(max_angle)
    ):
        is_candidate[left_rows] = is_candidate[right_rows] = True
    return pa.table(tile.filter(is_candidate)).drop_columns(["code", "error"])


def _verify_tile(tile: pa.RecordBatch, threshold: float) -> pa.Table:
    vectors = matrix(tile["embedding"], tile["length"][0].as_py())
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left_rows, right_rows in _find_similar_pairs(tile, vectors, threshold):
        np.add.at(link_counts, left_rows, copies[right_rows])
        np.add.at(link_counts, right_rows, copies[left_rows])
        roots = union_components(roots, left_rows, right_rows)
    linked_rows = np.flatnonzero(link_counts)
    return pa.table(
        {
            "key": tile["key"].take(linked_rows),
            "links": link_counts[linked_rows],
            "node": tile["node"].take(linked_rows),
            "component": tile["node"].take(roots[linked_rows]),
        }
    )
