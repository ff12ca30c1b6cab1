"""Tests for both execution paths of the LDA solver, using synthetic data with known topics."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from inkmill.sources.outputs import new_release
from inkmill.topics import batches
from inkmill.topics.corpus import Corpus
from inkmill.topics.evaluation import compare_topic_counts, seed_stability
from tests.helpers import rows

CELL_SCHEMA = "document bigint, term string, n bigint"


def synthetic_cells(num_books: int = 4, num_chapters: int = 40) -> list[tuple]:
    """Generate document-term counts with 20 terms unique to each book and one to each chapter."""
    cells = []
    for book in range(num_books):
        for chapter in range(num_chapters):
            doc_id = 1000 * book + chapter
            cells += [
                (doc_id, f"{book}-{j}", 1 + (7 * chapter + 3 * j) % 5)
                for j in range(20)
            ]
            cells += [(doc_id, "common", 3), (doc_id, f"only in {doc_id}", 1)]
    return cells


@pytest.fixture(scope="module")
def corpus(spark):
    return Corpus.from_cells(spark.createDataFrame(synthetic_cells(), CELL_SCHEMA))


def test_digamma_matches_log_gamma_derivative():
    points = np.array([0.01, 0.25, 1.0, 7.5, 1e4])
    expected = [
        (math.lgamma(x * 1.000001) - math.lgamma(x * 0.999999)) / (2e-6 * x)
        for x in points
    ]
    assert batches.digamma(points) == pytest.approx(expected, rel=1e-7)


def test_chunks_respect_document_boundaries():
    lengths = np.array([1, 3 * batches.CELLS_PER_CHUNK, 5, batches.CELLS_PER_CHUNK, 2])
    counts = batches.DocumentCounts(lengths, np.arange(lengths.sum(), dtype=float))
    chunk_sums = [
        chunk.by_document(counts.n[span]) for chunk, _, span in counts.chunks()
    ]
    assert len(chunk_sums) == 3
    assert list(np.concatenate(chunk_sums)) == list(counts.by_document(counts.n))


def test_batch_slicing_preserves_topic_mixtures(monkeypatch):
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 30, size=40)
    documents = {
        "model": [0] * 40,
        "document": list(range(40)),
        "terms": [[str(term) for term in range(length)] for length in lengths],
        "counts": [rng.integers(1, 9, size=length) for length in lengths],
    }
    batch = pa.record_batch(documents)
    model_rows = [
        {"model": 0, "term": str(term), "beta": rng.random(3)} for term in range(25)
    ]
    term_table = batches.build_term_table(pa.Table.from_pylist(model_rows), "beta", 3)

    def infer_mixtures():
        inference = batches.Inference(0.3, steps=5)
        return list(
            batches.run(inference, batches.mixtures, term_table, [batch[:0], batch])
        )

    unsliced = infer_mixtures()
    monkeypatch.setattr(batches, "ARRAY_ENTRIES", 150)
    sliced = infer_mixtures()
    assert len(sliced) > len(unsliced) == 1
    assert pa.Table.from_batches(sliced) == pa.Table.from_batches(unsliced)


@pytest.fixture(scope="module")
def with_a_giant(spark):
    """Unsplit and split synthetic corpora, with an extra document containing every term."""
    terms = sorted({term for _, term, _ in synthetic_cells()})
    large_doc_cells = [(-1, term, 1 + index % 7) for index, term in enumerate(terms)]
    cells_df = spark.createDataFrame(synthetic_cells() + large_doc_cells, CELL_SCHEMA)
    return Corpus.from_cells(cells_df), Corpus.from_cells(cells_df, terms_per_row=40)


def test_only_oversized_documents_are_split(with_a_giant):
    unsplit, split = with_a_giant
    assert split.has_parts and not unsplit.has_parts
    parts = rows(
        split.documents.filter("part IS NOT NULL").selectExpr("document", "size(terms)")
    )
    assert len(parts) == 7 and all(doc_id == -1 and size < 60 for doc_id, size in parts)
    assert rows(split.cells().drop("part")) == rows(unsplit.cells().drop("part"))


def test_holdout_evaluation_recovers_true_topic_count(corpus):
    scores_df = compare_topic_counts(corpus, candidates=(2, 4, 6))
    assert rows(scores_df, "topics", "recommended") == [
        (2, False),
        (4, True),
        (6, False),
    ]


def test_holdout_set_has_at_least_one_document(corpus):
    scores_df = compare_topic_counts(corpus, candidates=(1, 4), held_out=1e-9)
    assert rows(scores_df, "held_out_documents", "recommended") == [
        (1, False),
        (1, True),
    ]
