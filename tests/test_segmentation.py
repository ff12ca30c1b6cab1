"""Tests for vocabulary and abbreviation learning. Texts built in these tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from inkmill.jobs.learning import segment_texts
from inkmill.operators.passages import work_sentences
from inkmill.plans.corpus import learn_sentence_breaks
from inkmill.segmentation import lattice
from inkmill.segmentation import vocabulary as learning
from inkmill.segmentation.abbreviations import learn_abbreviations
from inkmill.segmentation.lattice import Trie
from inkmill.segmentation.vocabulary import (
    VocabularySettings,
    learn_vocabulary,
    split_words,
)
from tests import odd_library
from tests.helpers import (
    LINES_SCHEMA,
    rows,
    sample_library_path,
    sample_lines,
    shuffled_types,
    group_lines_by_work,
)

UNKNOWN_COST = 30

SENTENCE_BOUNDARY_PATTERN = (
    r"""(?<=[!?]["'’”)\]]*) +|(?<=\.["'’”)\]]*) +(?=["'‘“(\[_]*\p{Lu})"""
)


def all_splits(text: str) -> list[list[str]]:
    ends = range(1, len(text) + 1)
    return [[text[:end], *rest] for end in ends for rest in all_splits(text[end:])] or [
        []
    ]


def piece_spans(pieces: list[str]) -> set[tuple[int, int]]:
    return set(pairwise(accumulate(map(len, pieces), initial=0)))


def reference_sentences(lines: list[tuple], abbreviations: set[str]) -> list[tuple]:
    sentences = []
    for work_id, texts in group_lines_by_work(lines).items():
        text = regex.sub(
            r"[\t-\r]", " ", " ".join(text for _, text in texts if text is not None)
        )
        words = regex.finditer(r"[\pL\pM\pN]+(?:['’.][\pL\pM\pN]+)*\.*", text)
        abbreviation_ends = {
            word.end() for word in words if word[0].lower() in abbreviations
        }
        boundaries = [
            gap.start()
            for gap in regex.finditer(SENTENCE_BOUNDARY_PATTERN, text)
            if gap.start() not in abbreviation_ends
        ]
        pieces = (
            text[start:end].strip(" ")
            for start, end in pairwise([0, *boundaries, None])
        )
        sentences += [
            (work_id, i + 1, piece.lower())
            for i, piece in enumerate(filter(None, pieces))
        ]
    return sentences


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab🙂", min_size=1, max_size=4), st.integers(0, 40)),
    st.lists(st.text("abc🙂\0", max_size=8), max_size=5),
    st.booleans(),
)
def test_lattice_finds_minimum_cost_segmentation(costs, texts, force_split):
    def total_cost(pieces: list[str]) -> float:
        if force_split and len(pieces) == 1 < len(pieces[0]):
            return np.inf
        return sum(
            costs.get(piece, UNKNOWN_COST if len(piece) == 1 else np.inf)
            for piece in pieces
        )

    trie = Trie(list(costs), np.array(list(costs.values()), np.int64), UNKNOWN_COST)
    for text, pieces in zip(texts, trie.split(texts, force_split), strict=True):
        assert "".join(pieces) == text and total_cost(pieces) == min(
            map(total_cost, all_splits(text))
        )
        assert trie.split([text], force_split) == [pieces]


def test_segmentation_is_invariant_to_memory_layout_and_cost_scale(monkeypatch):
    rng = random.Random(4)
    words = ["a", "ab", "bab", "🙂b", "abab"]
    texts = ["".join(rng.choices("abc🙂", k=length)) for length in [3000, *range(70)]]
    costs = np.array([7, 9, 11, 5, 18])
    baseline = Trie(words, costs, UNKNOWN_COST).split(texts)
    monkeypatch.setattr(lattice, "_GRID_CHARACTERS", 50)
    monkeypatch.setattr(lattice, "_TABLE_ENTRIES", 0)
    assert Trie(words, costs << 22, UNKNOWN_COST << 22).split(texts) == baseline


def test_adjacent_pair_counts_are_exact_without_shuffling_text(spark, monkeypatch):
    monkeypatch.setattr(learning, "_TALLY_PAIRS", 10)
    texts = [f"{'sea' * (n % 9)}{n}ship🙂" for n in range(200)] + ["?"]
    vocabulary = spark.createDataFrame(
        [("sea", 5), ("ship", 3), ("1", 1)], "word string, n bigint"
    )
    trie = learning._broadcast_trie(vocabulary, VocabularySettings())
    pairs = learning._count_adjacent_pairs(
        spark.createDataFrame(zip(texts), "text string"), trie
    )
    assert shuffled_types(pairs) == {"bigint"}
    piece_counts = rows(
        learning._decode_pieces(pairs.filter(pairs.next_piece == learning._ANY), trie)
    )
    segmented = trie.value.split(texts)
    words = {piece: word for piece, word, _ in piece_counts}
    assert {word: n for _, word, n in piece_counts} == Counter(sum(segmented, []))
    expected = Counter(pair for pieces in segmented for pair in pairwise(pieces))
    actual = {(words[a], words[b]): n for a, b, n in rows(pairs) if b in words}
    assert actual == {pair: n for pair, n in expected.items() if n > 1}


def test_recovers_ground_truth_vocabulary(spark, tmp_path):
    rng = random.Random(1)
    letters = [chr(0x4E00 + n) for n in range(60)]
    true_words = [
        "".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(150)
    ]
    weights = [1 / (rank + 3) for rank in range(len(true_words))]
    lines = [
        rng.choices(true_words, weights, k=rng.randint(3, 12)) for _ in range(3000)
    ]
    texts = [(i, "".join(words)) for i, words in enumerate(lines + lines[:1] * 1000)]
    texts_df = spark.createDataFrame(
        [*texts, (-2, None), (-1, "")], "id int, text string"
    )
    release = segment_texts(texts_df, str(tmp_path))
    null, empty, *segmented = (
        pieces for _, pieces in rows(release.read("texts"), "id", "pieces")
    )
    assert (null, empty) == (None, [])
    assert ["".join(pieces) for pieces in segmented] == [text for _, text in texts]
    num_correct = sum(
        len(piece_spans(words) & piece_spans(pieces))
        for words, pieces in zip(lines, segmented)
    )
    assert num_correct > 0.98 * max(
        sum(map(len, lines)), sum(map(len, segmented[: len(lines)]))
    )
    assert set(true_words) <= {word for word, _ in rows(release.read("vocabulary"))}


def test_vocabulary_limits_preserve_all_text(spark, nothing_is_small):
    texts = spark.createDataFrame(
        [(f"sea{n}ship{n % 7}",) for n in range(99)], "text string"
    )
    limits = VocabularySettings(max_words=9, max_length=2, max_rounds=2)
    vocabulary = learn_vocabulary(texts, settings=limits)
    for text, pieces in rows(split_words(texts, vocabulary, settings=limits)):
        assert "".join(pieces) == text and max(map(len, pieces)) == 2
    assert rows(learn_vocabulary(texts.limit(0))) == []


def test_learns_abbreviations_but_not_sentence_final_words(spark):
    rng, lines = random.Random(2), []
    for number in range(400):
        title = rng.choices(["Zq.", "_Vrk.", "ZQ.", "Zq"], [20, 20, 1, 1])[0]
        ending = rng.choice(
            ["too.", "too.", "too,", "well...", "1811.", "e.t.c. and so on"]
        )
        lines.append((1, number, f"{title} Ash came {ending}"))
    lines += [(2, number, "Unaccountably.") for number in range(12)]
    learned = learn_abbreviations(spark.createDataFrame(lines, LINES_SCHEMA))
    assert rows(learned, "abbreviation") == [("e.t.c.",), ("vrk.",), ("zq.",)]


@pytest.mark.parametrize("between", [None, (2, 3)])
def test_abbreviations_suppress_sentence_breaks_across_blocks(
    spark, between, at_both_sizes
):
    texts = [
        "See Mr.",
        " ",
        None,
        'Ash. Or "Mr." Then _MR.  Elm, amr. So',
        "Mr.",
        "",
        "Mr. Mr.",
    ]
    lines = [line[:3] for line in odd_library.generate_tables()["book_lines"]]
    lines += [
        (77 + gap, gap * i, text) for gap in (1, 5000) for i, text in enumerate(texts)
    ]
    abbreviations = {"mr.", "i.e.", "sea."}
    abbreviations_df = spark.createDataFrame(
        [(word,) for word in [*abbreviations, None]] * 2, "abbreviation string"
    )
    first, last = between or (1, 10**9)
    assert rows(
        work_sentences(
            spark.createDataFrame(lines, LINES_SCHEMA), between, abbreviations_df
        )
    ) == [
        row
        for row in reference_sentences(lines, abbreviations)
        if first <= row[1] <= last
    ]


def test_honorifics_do_not_end_sentences_in_smallest_sample(spark):
    actual = rows(learn_sentence_breaks(spark, sample_library_path("sf0.001")))
    assert actual == reference_sentences(sample_lines("sf0.001"), {"mr.", "mrs."})
