"""Multi-pass search: first-pass thresholds prune the second pass without changing the results."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inkmill.llm.search import TopKHeaps, search_top_k, split_passes_by_hash
from tests.helpers import rows

INT64_MAX = np.iinfo(np.int64).max
HITS = st.lists(
    st.tuples(st.integers(-3, 3), st.sampled_from([-INT64_MAX, -1, 0, 1, INT64_MAX]))
)


def kept(heaps: TopKHeaps, hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Offer the hits that meet the threshold to a single query's heap and return its contents."""
    for hit_id, score in hits:
        if score >= heaps.thresholds_from(hit_id)[0]:
            heaps.offer(np.array([0]), np.array([hit_id]), np.array([score]))
    return [
        (hit["hit_id"], hit["score"]) for hit in heaps.hits(pa.array([0])).to_pylist()
    ]


def best(hits: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    return sorted(hits, key=lambda hit: (-hit[1], hit[0]))[:k]


@settings(deadline=None, database=None)
@given(HITS, HITS, st.integers(1, 4))
def test_threshold_pruning_preserves_top_k_hits(first_pass_hits, second_pass_hits, k):
    first_pass = TopKHeaps(1, k)
    candidates = kept(first_pass, first_pass_hits)
    candidates += kept(
        TopKHeaps(1, k, first_pass.scores[:, -1], first_pass.ids[:, -1]),
        second_pass_hits,
    )
    assert best(candidates, k) == best(first_pass_hits + second_pass_hits, k)


# When all scores tie, the shard with the smallest ids (one of four) cannot prune any candidates.
@pytest.mark.parametrize("different_scores, share", [(1, 0.25 + 0.05), (10**6, 0.05)])
def test_later_shards_emit_only_hits_that_beat_first_pass(
    spark, different_scores, share
):
    def search_shard(query_batch, batches, heaps):
        for batch in batches:
            ids = batch["id"].to_numpy()
            for query_index, query_id in enumerate(query_batch["query_id"].to_pylist()):
                scores = ids * query_id * 7919 % different_scores
                is_candidate = scores >= heaps.thresholds_from(ids.min())[query_index]
                candidate_count.add(int(is_candidate.sum()))
                heaps.offer(
                    np.full(is_candidate.sum(), query_index),
                    ids[is_candidate],
                    scores[is_candidate],
                )

    candidate_count = spark.sparkContext.accumulator(0)
    queries_df = spark.range(1, 11).selectExpr("id AS query_id", "8 AS bytes")
    corpus_df = spark.range(20_000, numPartitions=4).selectExpr("id", "8 AS bytes")
    result_df = search_top_k(
        queries_df,
        [corpus_df.filter(cond) for cond in split_passes_by_hash("id")],
        search_shard,
        k=3,
    )
    assert rows(result_df) == [
        (query_id, rank, *hit)
        for query_id in range(1, 11)
        for rank, hit in enumerate(
            best(
                [(n, n * query_id * 7919 % different_scores) for n in range(20_000)], 3
            ),
            start=1,
        )
    ]
    assert candidate_count.value < share * 10 * 20_000
