"""Test queries against hand-computed results on a small dataset with ties, nulls and duplicate rows."""

from __future__ import annotations

from math import log, log2, log10, sqrt

import pytest

from inkmill.jobs.chosen_books import study_chosen_books
from inkmill.plans.catalog import all_queries
from inkmill.sources.library import Library
from tests import odd_library
from tests.helpers import assert_same_rows, rows

LINES = [
    (1, 1, "Chapter 1"),
    *[(1, 2, "Good good sea. The bad sea!")] * 2,
    (1, 3, None),
    (1, 5000, " "),
    (1, 9000, "Good miss."),
    (2, 1, "Bad bad. Bad bad. Sea sea good 7."),
    (3, 1, "good good good sea sea bad"),
    (5, 1, "the of"),
]
TABLES = {
    "book_lines": [(*line, odd_library.START_TIME) for line in LINES],
    "works": [
        (1, "A", "Orvella Thandrisk", "Manners"),
        (2, "B", "Ash", "Sea"),
        (3, "C", None, None),
        (4, "Empty", None, "Sea"),
    ],
    "stop_words": [
        *[("the", "brief")] * 2,
        ("the", "broad"),
        ("of", "broad"),
        (None, "press"),
    ],
    "sentiment_words": [
        *[("good", "positive", "polarity")] * 2,
        *((word, "negative", "polarity") for word in ("bad", "miss", None)),
        *[("bad", "fear", "emotion")] * 3,
        ("good", "joy", "emotion"),
        ("good", "negative", "emotion"),
        ("sea", "positive", "emotion"),
        ("bad", "negative", "finance"),
        ("bad", "litigious", "finance"),
        ("sea", "modal", "finance"),
    ],
    "word_scores": [("good", 2), ("bad", -3), ("sea", 0)],
    "news_terms": [
        *((document, "sea", 1) for document in range(1, 6)),
        *[(1, "bad", 2)] * 2,
        *[(1, None, 4), (2, "bad", 0), (5, "𝒜𝒜", 1), (6, "gone", None)],
    ],
    "study_shares": [
        *[
            (1, "A_1", 1, 0.75),
            (1, "A_1", 2, 0.25),
            (1, "A_2", 1, 0.5),
            (1, "A_2", 2, 0.5),
        ],
        *[(1, "B_1", 1, 0.25), (1, "B_1", 2, 0.75)] * 2,
        *[
            (1, "B_2", 1, None),
            (1, "no key", 1, 1.0),
            (2, "A_1", 1, 3e-13),
            (2, "B_1", 1, 1e-13),
        ],
    ],
}

# (word, count in work 2, count in work 1) for shared normalized words. Token totals are 8 and 9, respectively.
SHARED_WORD_COUNTS = [(None, 1, 1), ("bad", 4, 1), ("good", 1, 3), ("sea", 2, 2)]
WORD_SHARES = [(word, n / 8, baseline / 9) for word, n, baseline in SHARED_WORD_COUNTS]

# Per work: total tokens, then (matched tokens, distinct matched words) for the emotion, finance and polarity lexicons.
LEXICON_COVERAGE = [
    (1, 10, [(6, 3), (3, 2), (5, 3)]),
    (2, 8, [(7, 3), (6, 2), (5, 2)]),
    (3, 6, [(6, 3), (3, 2), (4, 2)]),
    (5, 2, [(0, 0)] * 3),
]
SIGN_AGREEMENT = [
    ("emotion", "polarity", 0),
    ("emotion", "scores", 0),
    ("polarity", "scores", 1),
]

EXPECTED = {
    "corpus_inventory": [
        (1, "A", True, 5, 1, 1, 1),
        (2, "B", True, 1, 0, 0, 0),
        (3, "C", True, 1, 0, 0, 0),
        (4, "Empty", True, 0, 0, 0, 0),
        (5, None, False, 1, 0, 0, 0),
    ],
    "stop_list_effect": [
        ("brief", 1, 2, 24, 0),
        ("broad", 2, 3, 23, 1),
        ("press", 0, 0, 26, 0),
    ],
    "cloud_weights": [("good", 7, 1.0), ("bad", 6, 6 / 7), ("sea", 6, 6 / 7)],
    "compare_frequencies": [
        *((word, "Sea", *proportions) for word, *proportions in WORD_SHARES),
        *((word, "Sea", None, 1 / 9) for word in ("chapter", "miss")),
    ],
    "frequency_gaps": [
        ("Ash", word, p, q, abs(p - q), 100 * p, log10(p), log10(q))
        for word, p, q in WORD_SHARES
    ],
    "author_distinctive_words": [
        ("Ash", w, n, m, log2(9 * n / (8 * m))) for w, n, m in SHARED_WORD_COUNTS
    ],
    "shelf_correlation_matrix": [("Manners", "Sea", 4, -2 / sqrt(2.75 * 6))],
    "closest_shelf": [(3, "Manners", 3, 1.0)],
    "lexicon_coverage": [
        (
            work_id,
            lexicon,
            token_count,
            matched_count,
            distinct_count,
            matched_count / token_count,
        )
        for work_id, token_count, lexicon_counts in LEXICON_COVERAGE
        for lexicon, (matched_count, distinct_count) in zip(
            ("emotion", "finance", "polarity"), lexicon_counts
        )
    ],
    "lexicon_conflicts": [("good", 7, ["polarity", "scores"], ["emotion"])],
    "lexicon_agreement": [
        (work_id, a, b, 1, same_sign, None)
        for work_id in (1, 2, 3)
        for a, b, same_sign in SIGN_AGREEMENT
    ],
    "chapter_emotion_profile": [
        (1, 1, "fear", 3, 0.3, True),
        (1, 1, "joy", 3, 0.3, True),
    ],
    "custom_stop_sentiment": [(1, 4, 5, 1), (2, -2, -2, 0), (3, 5, 5, 0)],
    "extreme_sentences": [
        (1, 1, "chapter 1 good good sea.", 4),
        (1, 2, "the bad sea!", -3),
        (2, 1, "bad bad.", -6),
        (2, 2, "bad bad.", -6),
        (2, 3, "sea sea good 7.", 2),
        (3, 1, "good good good sea sea bad", 3),
    ],
    "news_tone": [
        (1, 5, 4, 0, 4, 0, 0, 0, -4),
        *(
            (document, token_count, *[0] * 7)
            for document, token_count in [(2, 1), (3, 1), (4, 1), (5, 2)]
        ),
    ],
    "prune_dtm": [(document, 1, "sea", 1) for document in range(1, 6)],
    "dtm_summary": [(5, 3, 7, 8, 8 / 15, 3)],
    "inspect_document": [],
    "topic_confusion": [
        *[(1, "A", "A", 2, 1.0), (1, "A", "B", 1, 0.5), (1, "B", "B", 1, 1.0)],
        *((2, title, other_title, 1, 1.0) for title in "AB" for other_title in "AB"),
    ],
    "topic_spread_by_title": [
        (1, "A", 1, 2, 0.5625, 0.625, 0.6875, 0.5, 0.75, 0, 1),
        (1, "A", 2, 2, 0.3125, 0.375, 0.4375, 0.25, 0.5, 0, 1),
        (1, "B", 1, 1, *[0.25] * 5, 0, 2),
        (1, "B", 2, 1, *[0.75] * 5, 0, 2),
        (2, "A", 1, 1, *[3e-13] * 5, 0, 2),
        (2, "B", 1, 1, *[1e-13] * 5, 0, 1),
    ],
}

# A second test dataset for multi-word queries.
PHRASE_LINES = [
    (1, 1, "Chapter 1"),
    *[(1, 2, "Not good, not")] * 2,
    (1, 9000, "bad; the good"),
    (2, 1, "Chapter 1: good"),
]
PHRASE_TABLES = {
    "book_lines": [(*line, odd_library.START_TIME) for line in PHRASE_LINES],
    "works": [(1, "A", None, "Sea"), (2, "B", None, None)],
    "stop_words": [("the", "brief"), ("1", "brief")],
    "word_scores": [("good", 2), ("good", 1), ("bad", -3)],
    "lexicon_files": [
        (1, "scored", "Good\t2\r\ngood\t+1\n# bad\t-1\nbad\t9"),
        (2, "labelled", "bad\tnegative\nnot\tfear"),
        (3, "stop", "the\nthe"),
    ],
    "news_terms": [
        *((document, "sea", 1) for document in range(1, 7)),
        *((document, "ship", 2) for document in range(2, 7)),
        *((document, "road", 1) for document in range(6, 11)),
        *[(6, "ship", 2), (6, "gone", 0)],
    ],
    "model_terms": [
        (1, "good", 0.5),
        (1, "bad", 0.3),
        (1, "unused", 0.2),
        (2, "bad", 1.0),
    ],
}
ONLY_IN_WORK_1 = [("bad", 1), ("not", 2), ("the", 1)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return odd_library.write(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_same_rows(rows(all_queries()[name](spark, folder)), EXPECTED[name])


def test_selects_books_by_single_title_and_ids(spark, folder, tmp_path):
    release = study_chosen_books(
        Library(spark, folder), str(tmp_path), "Empty", [2, 2, 5, 99]
    )
    assert rows(release.read("sections")) == [
        (2, 0, -2, 1, -10, 1, "good"),
        (5, 0, None, None, None, 0, None),
    ]
    assert rows(release.read("joy_words")) == [(2, "good", 1)]
    assert rows(release.read("not_found")) == [(None, "Empty"), (99, None)]
