"""Tests for line numbering, chapter detection and passage splitting across block boundaries."""

from __future__ import annotations

import random
from itertools import accumulate, product

import pytest
import regex

from inkmill.operators import joins, lines, passages
from inkmill.operators.tokens import tokenize_words
from tests.helpers import sort_rows, rows
from tests.odd_library import random_line

LINE_SCHEMA = "work_id bigint, ord bigint, text string"


def create_lines_df(spark, works, gap):
    data = [
        (work_id, index * gap, text)
        for work_id, texts in enumerate(works)
        for index, text in enumerate(texts)
    ]
    return spark.createDataFrame(data, LINE_SCHEMA)


def reference_split(works, separator, split_fn):
    return sort_rows(
        (work_id, pos, passage.lower())
        for work_id, texts in enumerate(works)
        for pos, passage in enumerate(
            filter(
                None,
                split_fn(separator.join(text for text in texts if text is not None)),
            ),
            start=1,
        )
    )


def sentences_of(text):
    closing_punct = r"""["'’”)\]]*"""
    boundary_pattern = rf"""(?<=[!?]{closing_punct}) +|(?<=\.{closing_punct}) +(?=["'‘“(\[_]*\p{{Lu}})"""
    return [
        sentence.strip(" ")
        for sentence in regex.split(boundary_pattern, regex.sub(r"[\t-\r]", " ", text))
    ]


def segments_of(text):
    return regex.split("Chapter|CHAPTER [0-9IVXLC]", text)


def test_annotate_lines_assigns_chapters_per_work(two_books, at_both_sizes):
    annotated_df = lines.annotate_lines(two_books)
    chapters = [
        chapter
        for *_, chapter in rows(annotated_df, "work_id", "linenumber", "chapter")
    ]
    assert chapters == [0, 0, 1, 1, 1, 2, 2, 3] + [1, 1, 1, 2, 2, 3, 3]
    word_counts = rows(
        tokenize_words(annotated_df).groupBy("work_id", "chapter").count()
    )
    assert [count for *_, count in word_counts] == [4, 14, 8, 4] + [9, 4, 4]


def test_chapter_rules_produce_different_counts(two_books):
    assert rows(lines.compare_chapter_rules(two_books)) == [
        ("A", 3, 3, 2, False),
        ("B", 3, 4, 4, False),
    ]
    assert rows(passages.count_segments(two_books)) == [("A", 3), ("B", 4)]


def test_select_works_above_filter_pushdown_limit(spark, monkeypatch, at_both_sizes):
    monkeypatch.setattr(joins, "MAX_FILTER_VALUES", 2)
    work_ids_df = spark.createDataFrame(
        [(0,), (2,), (2,), (3,), (9,), (None,)], "work_id bigint"
    )
    selected_df = lines.select_works(
        create_lines_df(spark, ["a", "b", "c", "d"], gap=1), work_ids_df
    )
    assert rows(selected_df, "text") == [("a",), ("c",), ("d",)]


def test_select_works_supports_string_ids(two_books):
    assert (
        lines.select_works(two_books, two_books.filter("text = 'Bad sea.'")).count()
        == 7
    )


def test_number_lines_preserves_metadata_columns(spark):
    data = [(1, 9, "b", "p. 2"), (1, 5, "a", "p. 1"), (1, 5, "a", "p. 1")]
    lines_df = spark.createDataFrame(data, f"{LINE_SCHEMA}, page string")
    assert rows(lines.number_lines(lines_df)) == [
        (1, 5, "a", "p. 1", 1),
        (1, 9, "b", "p. 2", 2),
    ]


def test_annotate_lines_handles_full_bigint_ord_range(spark, at_both_sizes):
    rng = random.Random(3)
    ordinals = {-(2**63), 2**63 - 1, *range(-5000, 9000)}
    ordinals |= {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (20, 35, 55, 63)
        for _ in range(300)
    }
    work_lines = [(1, ordinal, random_line(rng)) for ordinal in sorted(ordinals)]
    heading_pattern = regex.compile("(?i)chapter [0-9ivxlc]")
    chapters = accumulate(
        int(bool(heading_pattern.match(text or ""))) for *_, text in work_lines
    )
    expected = [
        (*line, n, chapter)
        for n, (line, chapter) in enumerate(zip(work_lines, chapters), 1)
    ]
    input_rows = (
        work_lines + work_lines[:1] * len(work_lines) + rng.sample(work_lines, 500)
    )
    rng.shuffle(input_rows)
    assert (
        rows(lines.annotate_lines(spark.createDataFrame(input_rows, LINE_SCHEMA)))
        == expected
    )


@pytest.mark.parametrize("gap", [1, 2048, 4096, 2**54])
def test_sentences_match_reference_for_all_line_combinations(spark, gap):
    line_variants = [
        None,
        "",
        " ",
        "low",
        'Up."',
        "end. ",
        "stop!",
        '"(Up? and. Again',
        "\tlow. Up.",
    ]
    works = list(product(line_variants, repeat=4))
    sentences_df = passages.work_sentences(create_lines_df(spark, works, gap))
    assert rows(sentences_df) == reference_split(works, " ", sentences_of)


@pytest.mark.parametrize("gap", [1, 2048, 4096, 2**54])
def test_segments_match_reference_for_all_line_combinations(spark, gap):
    line_variants = [
        None,
        "",
        "Text",
        "Chapter",
        "ChapterChapter",
        "CHAPTER II",
        "a Chapter",
        "aChapterb",
    ]
    works = list(product(line_variants, repeat=4))
    lines_df = create_lines_df(spark, works, gap)
    expected = reference_split(works, "\n", segments_of)
    assert rows(passages.split_into_segments(lines_df)) == expected
    assert dict(rows(passages.count_segments(lines_df))) == {
        work_id: pos for work_id, pos, _ in expected
    }
