"""Ranked lexical search with integer BM25 scoring and Block-Max MaxScore query evaluation.

Each task indexes its own documents in size-bounded segments, so text is read once and never
shuffled, and posting lists stay short even for a term that occurs in every document. A search
fetches the posting lists of its query terms. Within a segment, per-list upper bounds separate the
essential lists, which generate the candidates, from the non-essential ones. Non-essential lists are
checked against their block maxima first, and a block is decompressed only for a candidate that can
still reach the top k (Turtle and Flood 1995; Chakrabarti, Chaudhuri and Ganti 2011). Each shard
keeps a heap per query, and the heaps are merged. The result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    ln,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    translate,
    when,
    zeroifnull,
)

from inkmill.llm.arrays import SLICE_BYTES, run_start_mask, lists, slice_text_batches
from inkmill.llm.postings import TERM, PostingList, count_terms, build_posting_lists
from inkmill.llm.search import (
    TopKHeaps,
    TilingSettings,
    search_top_k,
    split_passes_by_hash,
)
from inkmill.llm.workspace import keep, workspace
from inkmill.operators.joins import null_safe_join
from inkmill.operators.sizing import broadcast_if_small

# Each row is a term's posting list in a segment or, if term is null, the segment's document table.
INDEX_SCHEMA = """segment bigint, term string, documents bigint, headers binary, data binary,
    occurrences bigint, doc_ids array<bigint>, lengths array<bigint>"""

# Target number of (query, segment) pairs per task, regardless of how few bytes they fetch.
_SEARCHES_PER_TASK = 1 << 12


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )


@dataclass(frozen=True)
class Scorer:
    """Computes BM25 impacts. A term adds its weight times its impact to a document's score."""

    bm25: Bm25Params
    documents: int
    occurrences: int

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length normalization factor, in percent."""
        b = self.bm25.b_percent
        relative_lengths = (
            b * self.documents * lengths.astype(object) // self.occurrences
        )
        return 100 - b + relative_lengths.astype(np.int64)

    def impacts(self, frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 10**9 * frequencies // (1000 * frequencies + self.bm25.k1_tenths * norms)

    def block_maxima(self, headers: np.ndarray) -> np.ndarray:
        """Return each block's impact upper bound, from its lowest possible norm per occurrence."""
        b = self.bm25.b_percent
        # Flooring reduces a norm by less than 1, so use 99 - b as its constant part.
        constant_part = np.minimum((99 - b) / headers["frequency"], 99 - b)
        min_ratio = (
            constant_part + b * self.documents / self.occurrences * headers["dilution"]
        )
        return np.ceil(
            1e9 / (1000 + self.bm25.k1_tenths * min_ratio.clip(min=0))
        ).astype(np.int64)


class ScoredPostingList:
    """A posting list with per-block impact ``maxima`` and an overall upper ``bound``."""

    def __init__(self, postings: PostingList, scorer: Scorer, norms: np.ndarray):
        self._postings = postings
        self._scorer = scorer
        self._norms = norms
        self._maxima = np.append(scorer.block_maxima(postings.headers), 0)
        self.bound = int(self._maxima.max())

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Decompress the given blocks (all by default) into document indices and impacts."""
        blocks = np.arange(len(self._postings.headers)) if blocks is None else blocks
        doc_indices, frequencies = self._postings.decompress(blocks)
        return doc_indices, self._scorer.impacts(frequencies, self._norms[doc_indices])

    def maxima(self, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's impact without decompressing any blocks."""
        return self._maxima[self._postings.blocks_of(candidates)]

    def probe(self, candidates: np.ndarray) -> np.ndarray:
        """Return the impacts of ascending candidates, reading only blocks that may contain them."""
        blocks = self._postings.blocks_of(candidates)
        doc_indices, impacts = self.read(
            blocks[run_start_mask(blocks) & (self._maxima[blocks] > 0)]
        )
        positions = np.searchsorted(doc_indices, candidates)
        return np.append(impacts, 0)[positions] * (
            np.append(doc_indices, -1)[positions] == candidates
        )


# Returns a term's posting list in one segment, or None if the term does not occur there.
PostingListLoader = Callable[[str], ScoredPostingList | None]


def build_index(
    docs: DataFrame, segment_bytes: int = 24 << 20, block_size: int = 64
) -> DataFrame:
    """Build a materialized inverted index of ``doc_id, text`` rows, with schema ``INDEX_SCHEMA``.

    The index can be written anywhere and searched any number of times. Rows with a null id are
    dropped, a null text has no terms, and duplicate rows count as separate documents. A text is
    never split across segments. Other columns are ignored, and empty input gives an empty index.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_id = TaskContext.get().partitionId() << 32
        doc_ids = []
        term_counts = []
        buffered_bytes = 0
        for batch in slice_text_batches(batches, min(SLICE_BYTES, segment_bytes)):
            doc_ids.append(batch["doc_id"].to_numpy().copy())
            term_counts.append(count_terms(batch["text"]))
            buffered_bytes += batch.nbytes
            if buffered_bytes >= segment_bytes:
                yield from _build_segment_batches(
                    segment_id,
                    np.concatenate(doc_ids),
                    *build_posting_lists(term_counts, block_size),
                )
                segment_id = segment_id + 1
                doc_ids = []
                term_counts = []
                buffered_bytes = 0
        if doc_ids:
            yield from _build_segment_batches(
                segment_id,
                np.concatenate(doc_ids),
                *build_posting_lists(term_counts, block_size),
            )

    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return keep(texts.mapInArrow(index_partition, INDEX_SCHEMA))


def merge_indexes(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two indexes, such as an existing index and one built from an incremental batch.

    Posting lists do not depend on the rest of the corpus, so merging only renumbers the segments of
    ``second``. A document present in both indexes counts twice. Either index may be empty.
    """
    segment_offset = (
        first.filter(col("term").isNull()).agg(F.max("segment") + 1).first()[0] or 0
    )
    return first.unionByName(
        second.withColumn("segment", col("segment") + segment_offset)
    )


def search_index(
    index: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    tiling: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return the top ``k`` documents per ``item_id, text`` as ``item_id, rank, doc_id, score``.

    The score is the sum of weight times impact over the item's distinct terms. A weight is the
    term's inverse document frequency in thousandths, over documents with at least one term. Only
    positive scores are returned, so an item may get fewer than ``k`` rows or none. Ties are broken
    by the smaller ``doc_id``. Items are deduplicated by id, which may be null, keeping the maximum
    text. Other columns are ignored.
    """
    doc_tables = index.filter(col("term").isNull())
    corpus_totals = (zeroifnull(F.sum(name)) for name in ("documents", "occurrences"))
    scorer = Scorer(bm25, *doc_tables.agg(*corpus_totals).first())
    text = translate(make_valid_utf8(F.max("text")), ascii_uppercase, ascii_lowercase)
    terms = array_distinct(regexp_extract_all(text, lit(TERM), 0))
    idf_ratio = lit(2.0 * scorer.documents + 2) / (2 * F.sum("documents") + 1)
    with workspace(index.sparkSession) as materialize:
        query_terms = items.groupBy(col("item_id").alias("query_id")).agg(
            terms.alias("terms")
        )
        query_terms = materialize(
            query_terms.select("query_id", explode("terms").alias("term"))
        )
        distinct_terms = broadcast_if_small(query_terms.select("term").distinct())
        postings = index.filter(col("term").isNotNull()).join(
            distinct_terms, "term", "left_semi"
        )
        weights = postings.groupBy("term").agg(
            floor(1000 * ln(idf_ratio)).alias("weight")
        )
        queries = materialize(
            null_safe_join(query_terms, weights.filter(col("weight") > 0), ["term"])
            .groupBy("query_id")
            .agg(
                collect_list(struct("term", "weight")).alias("terms"),
                F.sum(16 + octet_length("term")).alias("bytes"),
            )
        )
        segments_per_task = _SEARCHES_PER_TASK // max(1, queries.count()) + 1
        passes = [
            _join_segment_postings(
                doc_tables.filter(pass_filter),
                postings.filter(pass_filter),
                segments_per_task,
            )
            for pass_filter in split_passes_by_hash("segment")
        ]
        hits = search_top_k(
            queries, passes, partial(_search_shard, scorer=scorer), k, tiling
        )
    return hits.toDF("item_id", "rank", "doc_id", "score")


def max_score_search(
    terms: Sequence[tuple[int, ScoredPostingList]],
    num_docs: int,
    threshold: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return document indices and scores for a superset of the top ``k`` that reach ``threshold``.

    ``terms`` holds a (weight, posting list) pair per query term. ``threshold`` must be positive.
    """
    remaining_terms = sorted(terms, key=lambda term: term[0] * term[1].bound)
    remaining_bound = sum(
        weight * postings.bound for weight, postings in remaining_terms
    )
    scores = np.zeros(num_docs, np.int64)
    # A list is essential if it and the lists with lower bounds can together reach the threshold.
    while remaining_bound >= threshold:
        weight, postings = remaining_terms.pop()
        doc_indices, impacts = postings.read()
        scores[doc_indices] += weight * impacts
        remaining_bound -= weight * postings.bound
        threshold = _update_threshold(threshold, scores[doc_indices], k)
    candidates = np.flatnonzero(scores + remaining_bound >= threshold)
    scores = scores[candidates]
    upper_bounds = scores + sum(
        weight * postings.maxima(candidates) for weight, postings in remaining_terms
    )
    for weight, postings in reversed(remaining_terms):
        is_viable = upper_bounds >= threshold
        candidates, scores, upper_bounds = (
            candidates[is_viable],
            scores[is_viable],
            upper_bounds[is_viable],
        )
        if not len(candidates):
            break
        term_scores = weight * postings.probe(candidates)
        scores += term_scores
        upper_bounds += term_scores - weight * postings.maxima(candidates)
        threshold = _update_threshold(threshold, scores, k)
    return candidates[scores >= threshold], scores[scores >= threshold]


def _update_threshold(threshold: int, scores: np.ndarray, k: int) -> int:
    """Raise the threshold to the k-th best partial score, which is safe as scores only increase."""
    higher_scores = scores[scores > threshold]
    return (
        int(np.partition(higher_scores, -k)[-k])
        if len(higher_scores) >= k
        else threshold
    )


def _search_shard(
    queries: pa.Table,
    batches: Iterable[pa.RecordBatch],
    heaps: TopKHeaps,
    scorer: Scorer,
) -> None:
    query_terms = queries["terms"].to_pylist()
    for batch in batches:
        for doc_ids, lengths, posting_lists in zip(
            batch["doc_ids"], batch["lengths"], batch["lists"]
        ):
            ids = doc_ids.values.to_numpy()
            norms = scorer.norms(lengths.values.to_numpy())
            _search_segment(
                query_terms,
                ids,
                _make_posting_list_loader(posting_lists.values, scorer, norms),
                heaps,
            )


def _make_posting_list_loader(
    posting_lists: pa.StructArray, scorer: Scorer, norms: np.ndarray
) -> PostingListLoader:
    terms, headers, data = posting_lists.flatten()
    term_to_row = {term: row for row, term in enumerate(terms.to_pylist())}

    @cache
    def load_postings(term: str) -> ScoredPostingList | None:
        if (row := term_to_row.get(term)) is None:
            return None
        postings = PostingList(headers[row].as_buffer(), data[row].as_buffer())
        return ScoredPostingList(postings, scorer, norms)

    return load_postings


def _search_segment(
    query_terms: list[list[dict]],
    doc_ids: np.ndarray,
    load_postings: PostingListLoader,
    heaps: TopKHeaps,
) -> None:
    hits = []
    thresholds = heaps.thresholds_from(doc_ids.min()).clip(min=1)
    for query_idx, (terms, threshold) in enumerate(
        zip(query_terms, thresholds.tolist())
    ):
        weighted_postings = [
            (term["weight"], postings)
            for term in terms
            if (postings := load_postings(term["term"]))
        ]
        doc_indices, scores = max_score_search(
            weighted_postings, len(doc_ids), threshold, heaps.k
        )
        top_k = np.lexsort((doc_ids[doc_indices], -scores))[: heaps.k]
        hits.append(
            (np.full(len(top_k), query_idx), doc_ids[doc_indices[top_k]], scores[top_k])
        )
    if hits:
        heaps.offer(*map(np.concatenate, zip(*hits)))


def _join_segment_postings(
    doc_tables: DataFrame, postings: DataFrame, segments_per_task: int
) -> DataFrame:
    """Return one row per segment with matching postings, holding its document table and ``lists``."""
    num_segments = doc_tables.count()
    parallelism = doc_tables.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_segments // segments_per_task, min(num_segments, parallelism), 1
    )
    posting_list = when(col("term").isNotNull(), struct("term", "headers", "data"))
    row_bytes = coalesce(
        octet_length("headers") + octet_length("data"), 16 * size("doc_ids")
    )
    return (
        doc_tables.unionByName(postings)
        .repartition(num_partitions, "segment")
        .groupBy("segment")
        .agg(
            F.first("doc_ids", ignorenulls=True).alias("doc_ids"),
            F.first("lengths", ignorenulls=True).alias("lengths"),
            collect_list(posting_list).alias("lists"),
            F.sum(row_bytes).alias("bytes"),
        )
        .filter(size("lists") > 0)
    )


def _build_segment_batches(
    segment_id: int, doc_ids: np.ndarray, lengths: np.ndarray, postings: pa.RecordBatch
) -> list[pa.RecordBatch]:
    offsets = np.array([0, len(doc_ids)])
    doc_table = {
        "documents": [np.count_nonzero(lengths)],
        "occurrences": [lengths.sum()],
        "doc_ids": lists(offsets, doc_ids),
        "lengths": lists(offsets, lengths),
    }
    # Sort by term so the posting lists compress well and readers can skip most pages.
    sorted_postings = pa.table(postings).take(pc.sort_indices(postings["term"]))
    rows = pa.concat_tables(
        [sorted_postings, pa.table(doc_table)], promote_options="default"
    )
    return rows.add_column(0, "segment", pa.repeat(segment_id, len(rows))).to_batches()
