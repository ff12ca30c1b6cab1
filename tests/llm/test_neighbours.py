"""Compare exact top-k vector search with a brute-force Python reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from inkmill.llm import neighbours, queries
from inkmill.llm.neighbours import find_pairs_above_threshold, top_inner_products
from inkmill.llm.search import NO_SCORE, TopKHeaps, TilingSettings
from tests.helpers import rows, sample_library_path
from tests.llm.helpers import assert_equals_sql, write_tables

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_TILES = TilingSettings(query_bytes=4000, shard_bytes=60_000, merged_hits=8)

EDGE_CASE_VECTORS = [
    (0, [0.5, -0.25]),
    (50, None),
    (100, [1.0, None]),
    (150, [math.nan, 1.0]),
    (1, [-math.inf, 1.0]),
    (200, []),
    (-50, [0.0, 0.0]),
    (250, [-0.001, 0.001, 9.0]),
    (2, [0.5, -0.25]),
    (3, [0.5, -0.25]),
    (300, [4e6, 1 / 256]),
    (4, [4e6, 3 / 256]),
    (5, [4e6, 2 / 256]),
    (350, [-1e300, 1e300]),
    (6, [1.0]),
]


def brute_force_knn(
    query_rows: list[tuple], corpus: list[tuple], k: int = 5
) -> list[tuple]:
    def quantize_valid_vectors(vector_rows):
        return [
            (vec_id, [math.floor(max(-(2**63), min(256 * x, 2**63))) for x in vector])
            for vec_id, vector in vector_rows
            if None not in (vec_id, vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    def score(left, right):
        return max(1 - 2**63, min(sum(x * y for x, y in zip(left, right)), 2**63 - 1))

    results = []
    candidates = quantize_valid_vectors(corpus)
    for query_id, query in dict(sorted(quantize_valid_vectors(query_rows))).items():
        hits = sorted(
            (-score(query, v), vec_id) for vec_id, v in candidates if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(hits[:k], start=1)
        ]
    return sorted(results)


def test_heaps_keep_top_k_and_break_ties_by_lowest_id():
    rng, heaps, all_hits = np.random.default_rng(0), TopKHeaps(4, 3), []
    for size in (0, 2, 50, 50):
        hits = [
            rng.integers(low, high, size) for low, high in ((0, 3), (-99, 99), (-3, 3))
        ]
        heaps.offer(*hits)
        all_hits += zip(*hits)
    for query in range(3):
        expected = sorted(
            (-score, hit_id)
            for hit_query, hit_id, score in all_hits
            if hit_query == query
        )[:3]
        assert list(zip(-heaps.scores[query], heaps.ids[query])) == expected
    assert heaps.thresholds[3] == NO_SCORE


@pytest.mark.parametrize("size", [1, 100, 10**5, 10**8])
@pytest.mark.parametrize("dimensions", [0, 1, 17, 200])
def test_pruning_keeps_all_pairs_at_or_above_threshold(dimensions, size):
    rng = np.random.default_rng(dimensions)
    decay = 0.97 ** rng.permutation(dimensions)[:, None]
    query_vectors, corpus = (
        np.rint(size * decay * rng.normal(size=(dimensions, n))) for n in (150, 90)
    )
    corpus[:, :5] = query_vectors[:, :5]
    scores = query_vectors.T.astype(np.int64) @ corpus.astype(np.int64)
    for thresholds in (
        scores.max(axis=1),
        np.sort(scores)[:, 45],
        np.full(150, NO_SCORE),
    ):
        actual = [
            pair
            for batch in find_pairs_above_threshold(query_vectors, corpus, thresholds)
            for pair in zip(*batch)
        ]
        expected_pairs = np.argwhere(scores >= thresholds[:, None])
        assert sorted(actual) == [
            (query, candidate, scores[query, candidate])
            for query, candidate in expected_pairs
        ]


def test_skips_low_magnitude_dimensions_of_pruned_candidates(monkeypatch):
    read_counts = []

    class ReadTrackingArray(np.ndarray):
        def take(self, indices, axis):
            read_counts.append(len(indices) if self.shape[1] == 2000 else 0)
            return np.asarray(self).take(indices, axis)

    def track_reads(matrix, dtype):
        matrix.blocks = [block.view(ReadTrackingArray) for block in matrix.blocks]

    monkeypatch.setattr(neighbours._BlockedMatrix, "convert", track_reads)
    rng = np.random.default_rng(1)
    corpus = np.rint(
        200 * 0.9 ** rng.permutation(128)[:, None] * rng.normal(size=(128, 2000))
    )
    thresholds = np.sort(corpus[:, :10].T @ corpus)[:, -5].astype(np.int64)
    assert (
        sum(
            len(hits)
            for hits, _, _ in find_pairs_above_threshold(
                corpus[:, :10], corpus, thresholds
            )
        )
        == 50
    )
    assert 2000 < sum(read_counts) < 2 * 2000


def test_search_matches_brute_force(spark, at_both_sizes):
    rng = np.random.default_rng(2)
    shared_vector = rng.normal(size=40).tolist()
    corpus = [
        (n, shared_vector if n % 3 == 0 else rng.normal(size=40).tolist())
        for n in range(400, 999)
    ]
    corpus += [
        *EDGE_CASE_VECTORS,
        (None, shared_vector),
        corpus[1],
        corpus[1],
        (410, [9.0]),
    ]
    query_rows = [row for row in corpus if row[0] is None or row[0] % 10 == 0]
    conflicting_columns = dict.fromkeys(
        ["query_id", "score", "rank", "bytes", "block", "shard"], lit("x")
    )
    input_dfs = [
        spark.createDataFrame(t[::-1], VECTORS_SCHEMA).withColumns(conflicting_columns)
        for t in (query_rows, corpus)
    ]
    assert rows(top_inner_products(*input_dfs, tiling=SMALL_TILES)) == brute_force_knn(
        query_rows, corpus
    )


@pytest.mark.parametrize("count", [0, 1, 9, len(EDGE_CASE_VECTORS)])
def test_query_handles_edge_case_rows_and_small_inputs(
    spark, tmp_path, count, at_both_sizes
):
    corpus = EDGE_CASE_VECTORS[:count]
    data_dir = write_tables(spark, tmp_path, embeddings=(corpus, VECTORS_SCHEMA))
    query_rows = [row for row in corpus if row[0] % 50 == 0]
    assert rows(queries.nearest_vectors(spark, data_dir)) == brute_force_knn(
        query_rows, corpus
    )


def test_query_matches_reference_sql(spark):
    data_dir = sample_library_path("sf0.1")
    result_df = queries.nearest_vectors(spark, data_dir)
    assert_equals_sql(result_df, data_dir, queries.NEAREST_VECTORS_SQL, "embeddings")
