"""Tests for document-term matrices and operators on topic model output tables."""

from __future__ import annotations

import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import SparseVector

from inkmill.operators import matrix, topic_tables
from tests.helpers import assert_same_rows, rows

CELLS = [
    (1, "Sea", 1),
    (1, "sea", 3),
    (2, "sea", 2**40),
    (2, "\N{GRINNING FACE}", 2),
    (2, "ｚ", 5),
]


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame(CELLS, "document bigint, term string, n bigint")


@pytest.fixture(scope="module")
def classified(spark):
    topic1_gammas = {
        "A_1": 0.9,
        "A_2": 0.8,
        "A_3": 0.3,
        "B_1": 0.1,
        "B_2": 0.5,
        "B_3": 0.2,
    }
    gamma_rows = [(doc_id, 1, gamma) for doc_id, gamma in topic1_gammas.items()]
    gamma_rows += [(doc_id, 2, 1 - gamma) for doc_id, gamma in topic1_gammas.items()]
    gamma_df = spark.createDataFrame(
        gamma_rows, "document string, topic int, gamma double"
    )
    return topic_tables.classify_chapters(topic_tables.chapter_gamma(gamma_df))


def test_vocabulary_is_indexed_in_code_point_order(cells):
    expected = ["Sea", "sea", "ｚ", "\N{GRINNING FACE}"]
    assert rows(matrix.vocabulary(cells)) == list(enumerate(expected, start=1))


def test_sparse_rows_round_trip(cells, at_both_sizes):
    vocab_df = matrix.vocabulary(cells)
    assert rows(
        matrix.sparse_rows_to_cells(matrix.to_sparse_rows(cells, vocab_df), vocab_df)
    ) == sorted(CELLS)


def test_feature_vectors_are_compatible_with_mllib(cells):
    small_counts_df = cells.filter("n < 100")
    vectors_df = matrix.to_feature_vectors(
        matrix.to_sparse_rows(small_counts_df, matrix.vocabulary(small_counts_df))
    )
    assert dict(vectors_df.collect()) == {
        1: SparseVector(4, {0: 1, 1: 3}),
        2: SparseVector(4, {2: 5, 3: 2}),
    }
    assert LDA(k=2, maxIter=1, subsamplingRate=1.0).fit(vectors_df).vocabSize() == 4


def test_topic_log_ratio(spark):
    betas = {
        "sea": (0.5, 0.125),
        "war": (0.125, 0.5),
        "rare": (0.0005, 0.001),
        "new": (0.0, 0.2),
    }
    betas["faint"] = (2.0**-1074, 0.25)
    beta_rows = [
        (topic, term, beta)
        for term in betas
        for topic, beta in enumerate(betas[term], 1)
    ]
    beta_df = spark.createDataFrame(beta_rows, "topic int, term string, beta double")
    assert_same_rows(
        rows(topic_tables.topic_log_ratio(beta_df), "term", "log_ratio"),
        [("faint", 1072.0), ("new", None), ("sea", -2.0), ("war", 2.0)],
    )


def test_consensus_topics_and_misclassified_chapters(classified):
    assert rows(topic_tables.consensus_topics(classified)) == [("A", 1, 2), ("B", 2, 3)]
    misclassified_df = topic_tables.misclassified_chapters(classified)
    assert rows(misclassified_df, "title", "chapter", "consensus") == [
        ("A", 3, "B"),
        ("B", 2, "A"),
    ]


def test_consensus_flags_match_misclassified_chapters(classified):
    flagged_df = topic_tables.flag_consensus_agreement(classified)
    key_cols = ("title", "chapter", "topic")
    expected = [("A", 3, 2), ("B", 2, 1)]
    assert rows(flagged_df.filter("misclassified"), *key_cols) == expected
    assert rows(flagged_df.filter("NOT agrees"), *key_cols) == expected


def test_chapters_in_shared_consensus_topic_are_flagged_misclassified(spark):
    chapters = [("A", 1, 1), ("B", 1, 1), ("B", 2, 1), ("B", 3, 2)]
    chapters_df = spark.createDataFrame(
        chapters, "title string, chapter int, topic int"
    )
    assert rows(topic_tables.flag_consensus_agreement(chapters_df)) == [
        ("A", 1, 1, True, 1, True),
        ("B", 1, 1, True, 1, True),
        ("B", 2, 1, True, 1, True),
        ("B", 3, 2, False, 0, False),
    ]
