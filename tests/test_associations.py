"""Tests for term co-occurrence and correlation against a dense-matrix reference."""

from __future__ import annotations

import numpy as np

from inkmill.operators.associations import top_term_correlations
from tests.helpers import assert_same_rows, rows, shuffled_bytes


def test_finds_top_correlations_without_shuffling_all_pairs(spark):
    term_doc_matrix = np.random.default_rng(0).random((600, 40)) < 0.4
    doc_terms = [
        (int(document), f"t{term}") for term, document in np.argwhere(term_doc_matrix)
    ]
    doc_terms_df = spark.createDataFrame(doc_terms, "document bigint, term string")
    result_df = top_term_correlations(doc_terms_df, partners=2, min_documents=1)
    correlations = np.corrcoef(term_doc_matrix) - np.eye(600)
    cooccurrences = term_doc_matrix.astype(int) @ term_doc_matrix.T
    expected = []
    for term, scores in enumerate(correlations.round(9)):
        for other in np.flatnonzero(scores >= np.sort(scores)[-2]):
            rank = 1 + (scores > scores[other]).sum()
            expected.append(
                (
                    f"t{term}",
                    f"t{other}",
                    cooccurrences[term, other],
                    correlations[term, other],
                    rank,
                )
            )
    assert_same_rows(rows(result_df), expected)
    assert shuffled_bytes(result_df) < 2 * 600 * 600
