"""Check document similarity and word co-occurrence against pure Python reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from inkmill.jobs.learning import expand_lexicon
from inkmill.plans import sentiment
from tests import odd_library
from tests.helpers import (
    LINES_SCHEMA,
    assert_same_rows,
    reference_tokenize,
    rows,
    run_sql,
    sample_library_path,
    sample_lines,
    table_rows,
    group_lines_by_work,
)

COUNTS_SCHEMA = "work_id bigint, word string, n bigint"


def words_by_work(lines: list[tuple]) -> dict[int, list[str]]:
    works = group_lines_by_work(lines).items()
    return {
        work_id: [w for _, text in texts for w in reference_tokenize(text)]
        for work_id, texts in works
    }


def brute_force_cosines(counts: dict[int, Counter]) -> dict[int, dict[int, float]]:
    counts = {work_id: term_freq for work_id, term_freq in counts.items() if term_freq}
    doc_freq = Counter(word for term_freq in counts.values() for word in term_freq)
    vectors = {}
    for work_id, term_freq in counts.items():
        tf_idf = {
            word: n * math.log(len(counts) / doc_freq[word])
            for word, n in term_freq.items()
        }
        norm = math.hypot(*tf_idf.values())
        vectors[work_id] = {
            word: weight / norm for word, weight in tf_idf.items() if weight
        }
    return {
        work_id: {
            other_id: sum(vector[word] * other_vector[word] for word in shared_words)
            for other_id, other_vector in vectors.items()
            if other_id != work_id
            and (shared_words := vector.keys() & other_vector.keys())
        }
        for work_id, vector in vectors.items()
    }


def check_and_score_matches(
    matches, counts: dict[int, Counter], top_k: int
) -> list[float]:
    """Validate ranks and similarities, and return each work's ratio of total to optimal similarity."""
    matches, ratios = rows(matches, "work_id", "rank", "other_id", "similarity"), []
    for work_id, cosines in brute_force_cosines(counts).items():
        work_matches = [row[1:] for row in matches if row[0] == work_id]
        best_scores = sorted(cosines.values())[-top_k:]
        assert [rank for rank, _, _ in work_matches] == list(
            range(1, len(best_scores) + 1)
        )
        assert len({other_id for _, other_id, _ in work_matches}) == len(work_matches)
        scores = [score for _, _, score in work_matches]
        assert scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [cosines[other_id] for _, other_id, _ in work_matches]
        )
        ratios += [sum(scores) / sum(best_scores)] if best_scores else []
    return ratios


def zipf_works(num_works: int) -> dict[int, Counter]:
    rng = random.Random(3)
    words = [f"w{n}" for n in range(600)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return {
        n: Counter(rng.choices(words, weights, k=rng.randint(1, 400)))
        for n in range(num_works)
    }


def create_counts_df(spark, counts: dict[int, Counter]):
    data = [
        (work_id, *entry)
        for work_id, term_freq in counts.items()
        for entry in term_freq.items()
    ]
    return spark.createDataFrame(data, COUNTS_SCHEMA)


def test_expand_lexicon_learns_labels_from_cooccurrence(
    spark, tmp_path, nothing_is_small
):
    rng = random.Random(6)
    words_by_label = {
        label: [f"{label}{n}" for n in range(20)] for label in ("negative", "positive")
    }
    lines = [
        (
            1,
            1000 * index,
            " ".join(rng.choices(words_by_label[label] + ["the"] * 20, k=16)),
        )
        for index, label in enumerate(
            label for label in [*words_by_label] * 5 for _ in range(40)
        )
    ]
    seeds = [
        (word, label) for label, words in words_by_label.items() for word in words[:10]
    ]
    seeds += [("unused", "negative")]
    noise = [("positive19", "negative"), ("positive19", "positive"), (None, "positive")]
    lexicon_df = spark.createDataFrame(
        seeds * 2 + noise, "word string, sentiment string"
    )
    release = expand_lexicon(
        spark.createDataFrame(lines * 2, LINES_SCHEMA), lexicon_df, str(tmp_path)
    )
    assert rows(release.read("accuracy")) == [
        ("negative", 2, 1.0),
        ("positive", 2, 1.0),
    ]
    learned = [
        (word, label, "learned")
        for label, words in words_by_label.items()
        for word in words[10:]
    ]
    expanded_df = release.read("lexicon").filter("word != 'the'").drop("score")
    assert rows(expanded_df) == sorted(learned + [(*entry, "given") for entry in seeds])


def test_lexicon_expansion_scores_words_by_mean_section_sentiment(spark):
    library_dir = sample_library_path("sf0.01")
    works = words_by_work(sample_lines("sf0.01")).values()
    unambiguous_sql = """SELECT word, max(sentiment) FROM sentiment_words WHERE lexicon = 'polarity'
        AND sentiment IN ('negative', 'positive') GROUP BY 1 HAVING count(DISTINCT sentiment) = 1"""
    counts = Counter(sum(works, []))
    labels = dict(table_rows(run_sql(library_dir, unambiguous_sql)))
    labelled = sorted(counts.keys() & labels.keys())
    seeds = {
        word: labels[word] == "positive" for word in set(labelled) - set(labelled[4::5])
    }
    positive_rate = sum(counts[word] * seeds[word] for word in seeds) / sum(
        counts[word] for word in seeds
    )
    scores = Counter()
    for section in (
        words[i : i + 256] for words in works for i in range(0, len(words), 256)
    ):
        section_score = sum(
            seeds[word] - positive_rate for word in section if word in seeds
        )
        for word in section:
            scores[word] += section_score / counts[word]
    actual = rows(sentiment.lexicon_expansion_study(spark, library_dir))
    expected = [
        (
            word,
            n,
            labels.get(word),
            scores[word],
            "positive" if scores[word] > 0 else "negative",
        )
        for word, n in counts.items()
        if n >= 20 and word not in seeds
    ]
    assert_same_rows(actual, expected)
    for label in ("negative", "positive"):
        predictions = [
            predicted
            for _, _, true_label, _, predicted in actual
            if true_label == label
        ]
        assert predictions.count(label) > 0.8 * len(predictions)


def test_lexicon_expansion_returns_no_rows_for_empty_corpus(spark, tmp_path):
    assert (
        rows(sentiment.lexicon_expansion_study(spark, odd_library.write(tmp_path, {})))
        == []
    )
