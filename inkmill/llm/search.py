"""Shared helpers for exact search: sending each query to every shard and merging top-k heaps.

A shard that starts with empty heaps prunes little at first and returns k hits for every query, so
the corpus is searched in two passes. The k-th hit of a small first pass sets a *threshold* that
every second-pass hit must beat. This lets shards prune from their first row and leaves few hits to
merge.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from inkmill.llm.workspace import keep, workspace
from inkmill.operators.joins import null_safe_join
from inkmill.operators.sizing import BROADCAST_SETTING, get_byte_limit

# Sentinel score for an empty heap slot. Real hits must never have this score.
NO_SCORE = np.iinfo(np.int64).min

# The first pass samples one in N rows. About k * N later hits then beat a query's threshold.
_FIRST_PASS_ONE_IN = 32


@dataclass(frozen=True)
class TilingSettings:
    """Per-task size targets: query bytes, corpus shard bytes, and hits to merge for one query."""

    query_bytes: int = 8 << 20
    shard_bytes: int = 64 << 20
    merged_hits: int = 1 << 16


class TopKHeaps:
    """The current top ``k`` hits of each query, ordered by score descending, then id ascending.

    Empty slots hold the query's initial threshold: the score and id that any hit must beat.
    """

    def __init__(
        self,
        num_queries: int,
        k: int,
        score: np.ndarray | int = NO_SCORE,
        hit_id: np.ndarray | int = 0,
    ):
        self.k = k
        self._bar = np.reshape(score, (-1, 1)), np.reshape(hit_id, (-1, 1))
        self.scores, self.ids = (
            np.full((num_queries, k), fill_value, np.int64) for fill_value in self._bar
        )

    @property
    def thresholds(self) -> np.ndarray:
        """The minimum score a hit needs to enter each query's heap."""
        return self.scores[:, -1]

    def thresholds_from(self, min_id: int) -> np.ndarray:
        """Return ``thresholds`` for ids of at least ``min_id``, plus one where they lose ties."""
        can_increment = self.thresholds < np.iinfo(np.int64).max
        return self.thresholds + (can_increment & (self.ids[:, -1] <= min_id))

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Insert the hits that outrank the last entry in their query's heap."""
        min_scores = self.thresholds[query_indices]
        is_better = (scores > min_scores) | (
            (scores == min_scores) & (ids < self.ids[query_indices, -1])
        )
        updated_queries = np.unique(query_indices[is_better])
        query_indices = np.concatenate(
            [np.repeat(updated_queries, self.k), query_indices[is_better]]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids[is_better]])
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[is_better]]
        )
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(self.k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_indices],
            scores[top_indices],
        )

    def hits(self, query_ids: pa.ChunkedArray) -> pa.Table:
        """Return ``query_id, hit_id, score`` for every occupied slot."""
        query_indices, slots = np.nonzero(
            (self.scores != self._bar[0]) | (self.ids != self._bar[1])
        )
        ids = self.ids[query_indices, slots]
        scores = self.scores[query_indices, slots]
        return pa.table(
            {"query_id": query_ids.take(query_indices), "hit_id": ids, "score": scores}
        )


# Compares a table of queries with batches of corpus rows and returns a result table.
Comparison = Callable[[pa.Table, Iterable[pa.RecordBatch]], pa.Table]

# Searches batches of corpus rows for a table of queries and offers the hits to their heaps.
Searcher = Callable[[pa.Table, Iterable[pa.RecordBatch], TopKHeaps], None]


def compare_all_pairs(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    compare: Comparison,
    schema: str,
    tiling: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Use ``compare`` to process each (query, corpus row) pair once, in tasks of bounded size.

    Both inputs must have an id as their first column and the row size in ``bytes``. Queries are
    read more than once, so they should be materialized. If they fit within the broadcast limit,
    they are broadcast and the corpus is not shuffled. Otherwise, each combination of query block
    and corpus shard is processed as a separate task.
    """
    spark = queries_df.sparkSession
    total_query_bytes = queries_df.agg(F.sum("bytes")).first()[0]
    if not total_query_bytes:
        return spark.createDataFrame([], schema)
    if total_query_bytes <= get_byte_limit(spark, BROADCAST_SETTING):
        queries_bc = spark.sparkContext.broadcast(queries_df.toArrow().combine_chunks())
        return corpus_df.mapInArrow(
            lambda batches: compare(queries_bc.value, batches).to_batches(), schema
        )
    num_blocks = math.ceil(total_query_bytes / tiling.query_bytes)
    num_shards = math.ceil(
        (corpus_df.agg(F.sum("bytes")).first()[0] or 0) / tiling.shard_bytes
    )
    num_shards = max(
        num_shards, math.ceil(spark.sparkContext.defaultParallelism / num_blocks)
    )
    # Cost grows with the product of the two sides, so partitions must not be coalesced by size.
    grouped_queries, grouped_corpus = (
        df.repartition(2 * num_blocks * num_shards, "block", "shard").groupBy(
            "block", "shard"
        )
        for df in (
            queries_df.withColumns(
                {
                    "block": _hash_partition_id(queries_df, num_blocks),
                    "shard": _explode_partition_ids(num_shards),
                }
            ),
            corpus_df.withColumns(
                {
                    "shard": _hash_partition_id(corpus_df, num_shards),
                    "block": _explode_partition_ids(num_blocks),
                }
            ),
        )
    )
    tiles = grouped_queries.cogroup(grouped_corpus)
    return tiles.applyInArrow(
        lambda block, shard: compare(block, shard.to_batches()), schema
    )


def split_passes_by_hash(key_col: str) -> list[Column]:
    """Return two filters that split rows by hashed key into a small first pass and the rest."""
    is_first_pass = pmod(xxhash64(lit("wave"), key_col), lit(_FIRST_PASS_ONE_IN)) == 0
    return [is_first_pass, ~is_first_pass]


def search_top_k(
    queries_df: DataFrame,
    pass_dfs: Sequence[DataFrame],
    searcher: Searcher,
    k: int,
    tiling: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id, rank, hit_id, score``.

    Runs ``compare_all_pairs`` once per pass. ``query_id`` must be unique. How the corpus is split
    into ``pass_dfs`` affects only performance, never the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    id_type = queries_df.schema["query_id"].dataType.simpleString()
    schema = f"query_id {id_type}, hit_id bigint, score bigint"

    def search_shard(queries: pa.Table, batches: Iterable[pa.RecordBatch]) -> pa.Table:
        heaps = TopKHeaps(
            len(queries), k, queries["score"].to_numpy(), queries["hit_id"].to_numpy()
        )
        searcher(queries, batches, heaps)
        return heaps.hits(queries["query_id"])

    num_queries = queries_df.count()
    top_k_df = queries_df.sparkSession.createDataFrame([], f"{schema}, rank int").limit(
        0
    )
    with workspace(queries_df.sparkSession) as materialize:
        for pass_df in pass_dfs:
            hits_df = compare_all_pairs(
                materialize(_add_thresholds(queries_df, top_k_df, k)),
                pass_df,
                search_shard,
                schema,
                tiling,
            )
            top_k_df = materialize(
                _merge_top_k(
                    materialize(hits_df).unionByName(top_k_df.drop("rank")),
                    num_queries,
                    k,
                    tiling,
                )
            )
        return keep(top_k_df)


def _add_thresholds(queries_df: DataFrame, top_k_df: DataFrame, k: int) -> DataFrame:
    """Add the ``score`` and ``hit_id`` of each query's k-th hit so far."""
    kth_hit_df = top_k_df.filter(col("rank") == k).drop("rank")
    threshold_cols = {
        "score": coalesce("score", lit(NO_SCORE)),
        "hit_id": zeroifnull("hit_id"),
    }
    return null_safe_join(queries_df, kth_hit_df, ["query_id"], "left").withColumns(
        threshold_cols
    )


def _hash_partition_id(df: DataFrame, num_partitions: int) -> Column:
    """Compute each row's partition id by hashing its first column."""
    return pmod(xxhash64(df.columns[0]), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _merge_top_k(
    hits_df: DataFrame, num_queries: int, k: int, tiling: TilingSettings
) -> DataFrame:
    """Merge all shards' hits into a top k per query, reducing large inputs per bucket first."""

    def select_top_k(df: DataFrame, *bucket_cols: Column) -> DataFrame:
        window = Window.partitionBy("query_id", *bucket_cols).orderBy(
            desc("score"), "hit_id"
        )
        return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)

    num_buckets = math.ceil(hits_df.count() / max(1, num_queries) / tiling.merged_hits)
    if num_buckets > 1:
        hits_df = select_top_k(hits_df, pmod(xxhash64("hit_id"), lit(num_buckets)))
    return select_top_k(hits_df).select("query_id", "rank", "hit_id", "score")
