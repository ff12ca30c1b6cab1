"""Sentiment tests on two tiny books, with synthetic lexicons and hand-computed results."""

from __future__ import annotations

import pytest

from inkmill.operators import sentiment
from inkmill.operators.lines import annotate_lines
from inkmill.operators.tokens import tokenize_words
from tests.helpers import assert_same_rows, rows

LEXICON_SCHEMA = "word string, sentiment string"


@pytest.fixture(scope="module")
def tokens(spark, two_books):
    annotated = tokenize_words(annotate_lines(two_books))
    return spark.createDataFrame(annotated.toArrow())


@pytest.fixture(scope="module")
def polarity(spark):
    positive = [(word, "positive") for word in ("happy", "good", "love")]
    negative = [(word, "negative") for word in ("sad", "bad", "fear", "miss")]
    return spark.createDataFrame(positive + negative, LEXICON_SCHEMA)


@pytest.fixture(scope="module")
def emotions(spark):
    labels = {
        "happy": "joy positive",
        "love": "joy",
        "storm": "negative",
        "sea": "positive negative",
    }
    entries = [(word, label) for word in labels for label in labels[word].split()]
    return spark.createDataFrame(entries, LEXICON_SCHEMA)


def test_trajectory(tokens, polarity):
    assert rows(sentiment.sentiment_trajectory(tokens, polarity, size=4)) == [
        *[("A", 0, 1, 0, -1), ("A", 1, 3, 3, 0), ("A", 2, 1, 0, -1)],
        *[("B", 0, 0, 2, 2), ("B", 1, 2, 0, -2)],
    ]


def test_word_with_both_labels_counts_toward_both(tokens, emotions):
    expected = [("A", 1, 2, 2, 0), ("B", 0, 1, 1, 0), ("B", 1, 2, 2, 0)]
    assert rows(sentiment.sentiment_trajectory(tokens, emotions, size=4)) == expected


def test_scored_trajectory(spark, tokens):
    entries = {"happy": 3, "good": 2, "love": 3, "sad": -2, "bad": -3, "fear": -1}
    scores = spark.createDataFrame(entries.items(), "word string, score int")
    expected = [("A", 0, -2), ("A", 1, 4), ("A", 2, -1), ("B", 0, 5), ("B", 1, -5)]
    assert rows(sentiment.scored_trajectory(tokens, scores, size=4)) == expected


def test_top_sentiment_words_keeps_ties(tokens, polarity):
    top = sentiment.top_sentiment_words(
        sentiment.sentiment_word_counts(tokens, polarity), n=1
    )
    expected = [(1, "bad"), (2, "fear"), (3, "good"), (4, "happy"), (5, "sad")]
    assert rows(top, "level", "word") == expected


def test_comparison_cloud(tokens, polarity):
    matrix = sentiment.sentiment_matrix(
        sentiment.sentiment_word_counts(tokens, polarity)
    )
    positive = {"good": 1 / 5, "happy": 1 / 5, "love": 1 / 10}
    negative = {"bad": 1 / 7, "fear": 1 / 7, "sad": 1 / 7}
    assert_same_rows(
        rows(
            sentiment.comparison_weights(matrix, max_words=6),
            "word",
            "weight",
            "sentiment",
        ),
        [(*entry, "positive") for entry in positive.items()]
        + [(*entry, "negative") for entry in negative.items()],
    )


def test_comparison_cloud_with_unused_label(spark):
    matrix = spark.createDataFrame(
        [("sad", 3, 0)], "word string, negative long, positive long"
    )
    assert rows(sentiment.comparison_weights(matrix)) == [
        ("sad", 3, 0, "negative", 0.5)
    ]


def test_most_negative_chapters_ignores_duplicate_lexicon_entries(tokens, polarity):
    expected = [("A", 3, 1, 4, 0.25), ("B", 2, 1, 4, 0.25), ("B", 3, 1, 4, 0.25)]
    assert (
        rows(sentiment.most_negative_chapters(tokens, polarity.union(polarity)))
        == expected
    )


def test_semi_and_anti_joins_cover_all_tokens(tokens, emotions):
    results = (
        rows(sentiment.look_up(tokens, emotions, how))
        for how in ("left_semi", "left_anti")
    )
    assert [len(result) for result in results] == [8, 39]
