"""Compare BM25 search with a brute-force Python reference."""

import math
import re
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from inkmill.llm import queries
from inkmill.llm.lexical import (
    Bm25Params,
    ScoredPostingList,
    Scorer,
    build_index,
    max_score_search,
    merge_indexes,
    search_index,
)
from inkmill.llm.postings import PostingList, count_terms, build_posting_lists
from inkmill.llm.search import TilingSettings
from tests.helpers import sort_rows, rows, sample_library_path
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    assert_equals_sql,
    write_tables,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def terms_of(text: str | None) -> Counter:
    lowered = (text or "").encode().lower().decode()
    return Counter(re.findall("[0-9a-z\x80-\U0010ffff]+", lowered))


def brute_force_bm25(docs, items, k: int = 10, k1: int = 8, b: int = 90) -> list[tuple]:
    term_counts = [
        (doc_id, terms_of(text)) for doc_id, text in docs if doc_id is not None
    ]
    n_docs = sum(bool(c) for _, c in term_counts)
    total_terms = sum(c.total() for _, c in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    results = []
    for item_id, text in items:
        scored = []
        for doc_id, counts in term_counts:
            score = 0
            for term in terms_of(text).keys() & counts.keys():
                idf = math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                norm = 100 - b + b * counts.total() * n_docs // total_terms
                score += idf * (
                    10**9 * counts[term] // (1000 * counts[term] + k1 * norm)
                )
            scored += [(-score, doc_id)] if score else []
        results += [
            (item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scored)[:k])
        ]
    return sort_rows(results)


def zipf_texts(seed: int, count: int, length_limit: int) -> list[str]:
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, length_limit, count)
    return [
        " ".join(f"w{n % 3000}" for n in rng.zipf(1.3, length)) for length in lengths
    ]


def lists_of(texts: list, block_size: int) -> tuple[np.ndarray, dict[str, PostingList]]:
    batches = (texts[: len(texts) // 2], texts[len(texts) // 2 :])
    lengths, table = build_posting_lists(
        [count_terms(pa.array(t, pa.string())) for t in batches], block_size
    )
    return lengths, {
        r["term"]: PostingList(r["headers"], r["data"]) for r in table.to_pylist()
    }


def assert_postings_match_texts(texts: list, block_size: int) -> None:
    term_counts = [terms_of(text) for text in texts]
    lengths, posting_lists = lists_of(texts, block_size)
    assert lengths.tolist() == [counts.total() for counts in term_counts]
    assert posting_lists.keys() == {term for counts in term_counts for term in counts}
    for term, postings in posting_lists.items():
        expected = [
            (i, counts[term]) for i, counts in enumerate(term_counts) if term in counts
        ]
        for step in (1, 2):
            blocks = np.arange(step - 1, len(postings.headers), step)
            expected_in_blocks = [
                entry for i, entry in enumerate(expected) if i // block_size in blocks
            ]
            assert list(zip(*postings.decompress(blocks))) == expected_in_blocks


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAzZ09 _-\x00\x7fé🙂", max_size=30)),
    st.integers(1, 4),
)
def test_posting_lists_decompress_to_term_frequencies(texts, block_size):
    assert_postings_match_texts(texts, block_size)


def test_compression_preserves_large_gaps_and_high_frequencies():
    assert_postings_match_texts(
        ["a b", *[None] * 20_000, "a " * 70_000, *EDGE_CASE_TEXTS, "b " * 128], 2
    )


@pytest.mark.parametrize(
    "bm25", [Bm25Params(), Bm25Params(0, 0), Bm25Params(20, 100), Bm25Params(12, 99)]
)
def test_block_maxima_bound_every_impact(bm25):
    lengths, posting_lists = lists_of(
        [*zipf_texts(0, 300, 200), "w1", "w1 " * 9000], block_size=4
    )
    scorer = Scorer(bm25, len(lengths), int(lengths.sum()))
    for postings in posting_lists.values():
        scored = ScoredPostingList(postings, scorer, scorer.norms(lengths))
        doc_ids, impacts = scored.read()
        assert (
            impacts <= scored.maxima(doc_ids)
        ).all() and impacts.max() <= scored.bound


def test_search_skips_decompressing_most_blocks_of_common_terms(monkeypatch):
    texts = zipf_texts(1, 8000, 100)
    lengths, posting_lists = lists_of(texts, block_size=16)
    scorer = Scorer(Bm25Params(), len(lengths), int(lengths.sum()))
    query_terms = ["w1", "w2", "w3", "w5", "w8", "w90", "w150"]
    weighted_postings = []
    for term in query_terms:
        scored = ScoredPostingList(posting_lists[term], scorer, scorer.norms(lengths))
        weighted_postings.append(
            (
                math.floor(1000 * math.log(16002 / (2 * len(scored.read()[0]) + 1))),
                scored,
            )
        )
    decompressed_blocks = []
    decompress = PostingList.decompress
    monkeypatch.setattr(
        PostingList,
        "decompress",
        lambda self, blocks: decompressed_blocks.extend(blocks)
        or decompress(self, blocks),
    )
    doc_ids, scores = max_score_search(weighted_postings, len(texts), threshold=1, k=10)
    expected = brute_force_bm25(list(enumerate(texts)), [(0, " ".join(query_terms))])
    assert sorted(zip(-scores, doc_ids))[:10] == [
        (-s, doc_id) for _, _, doc_id, s in expected
    ]
    assert len(decompressed_blocks) < 0.2 * sum(
        len(posting_lists[term].headers) for term in query_terms
    )


@pytest.mark.parametrize("k, bm25", [(10, Bm25Params()), (3, Bm25Params(15, 100))])
def test_search_matches_brute_force(spark, at_both_sizes, k, bm25):
    texts = [
        *zipf_texts(2, 500, 120),
        *EDGE_CASE_TEXTS,
        "w7 W9 " * 100_000,
        *["w3 w40 w41"] * 250,
    ]
    docs = [(7919 * i % 1009 - 99, text) for i, text in enumerate(texts)]
    docs += [docs[0], (None, "w1 w2")]
    items = [
        *enumerate([*zipf_texts(3, 25, 30), *EDGE_CASE_TEXTS, "W40, w40!", "w7"]),
        (None, "w2"),
    ]
    conflicting_columns = dict.fromkeys(
        ["term", "terms", "segment", "score", "query_id"], lit(1)
    )
    docs_df = spark.createDataFrame(docs, DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    )
    index = build_index(docs_df, segment_bytes=20_000, block_size=4)
    queries_df = spark.createDataFrame(
        items + items[:3] + [(0, "")], ITEMS_SCHEMA
    ).withColumns(conflicting_columns)
    result_df = search_index(
        index, queries_df, k, bm25, TilingSettings(2000, 20_000, merged_hits=8)
    )
    assert rows(result_df) == brute_force_bm25(
        docs, items, k, bm25.k1_tenths, bm25.b_percent
    )
    assert index.select("segment").distinct().count() > 4


@pytest.mark.parametrize("texts", [[], [None, "", "?!"], EDGE_CASE_TEXTS], ids=len)
def test_query_handles_edge_case_rows(spark, tmp_path, texts):
    docs = list(enumerate(texts * 2))
    items = list(enumerate(EDGE_CASE_TEXTS))
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=(docs, DOCUMENTS_SCHEMA),
        benchmark=(items, ITEMS_SCHEMA),
    )
    assert rows(queries.best_documents(spark, data_dir)) == brute_force_bm25(
        docs, items
    )


def test_merged_indexes_match_full_corpus_ranking(spark):
    docs = list(enumerate(zipf_texts(4, 300, 80)))
    items = list(enumerate(zipf_texts(5, 12, 20)))
    batches = [[], docs[:200], docs[190:], [(300, None)]]
    indexes = [
        build_index(spark.createDataFrame(batch, DOCUMENTS_SCHEMA), 9000)
        for batch in batches
    ]
    result_df = search_index(
        reduce(merge_indexes, indexes), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert rows(result_df) == brute_force_bm25(sum(batches, []), items)


def test_empty_query_table_returns_no_results(spark):
    index = build_index(spark.createDataFrame([(1, "one")], DOCUMENTS_SCHEMA))
    assert rows(search_index(index, spark.createDataFrame([], ITEMS_SCHEMA))) == []


def test_query_matches_reference_sql(spark):
    data_dir = sample_library_path("sf0.01")
    result_df = queries.best_documents(spark, data_dir)
    assert_equals_sql(
        result_df, data_dir, queries.BEST_DOCUMENTS_SQL, "documents", "benchmark"
    )
