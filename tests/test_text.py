"""Check tokenization, stop words, section indexes and keys against hand-computed examples."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from inkmill.functions.keys import document_key, split_document_key
from inkmill.functions.text import extract_ascii_word, section_index
from inkmill.operators.dictionaries import default_stop_words, extend_stop_words
from inkmill.operators.tokens import (
    tokenize_content_words,
    count_words,
    remove_stop_words,
    tokenize_sentences,
    tokenize_words,
)
from inkmill.sources.library import create_line_table
from tests.helpers import rows


def split(spark, tokenize, text, **options):
    tokens = tokenize(create_line_table(spark, [text]), **options).drop(
        "work_id", "ord"
    )
    token_rows = rows(tokens)
    assert [pos for pos, _ in token_rows] == list(range(1, len(token_rows) + 1))
    return [token for _, token in token_rows]


def test_tokens_preserve_line_ordinal(spark):
    lines = create_line_table(
        spark, ["The tide came in -", None, "", "and in it stayed"]
    )
    assert rows(tokenize_words(lines), "ord", "pos", "word") == [
        *[(1, 1, "the"), (1, 2, "tide"), (1, 3, "came"), (1, 4, "in")],
        *[(4, 1, "and"), (4, 2, "in"), (4, 3, "it"), (4, 4, "stayed")],
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Don't _any_ well-known café--1,000", "don't _any_ well known café 1 000"),
        ("3.14 U.S.A. o’clock boys' ___", "3 14 u s a o’clock boys ___"),
        ("rock'n'roll a''b 'tis", "rock'n'roll a b tis"),
        ("ΟΔΟΣ İz", "οδος i\N{COMBINING DOT ABOVE}z"),
        ("-- ... \N{GRINNING FACE}", ""),
    ],
)
def test_word_boundaries(spark, text, expected):
    assert split(spark, tokenize_words, text) == expected.split()


def test_custom_word_pattern(spark):
    assert split(spark, tokenize_words, "Pi is 3.14", pattern=r"\S+") == [
        "pi",
        "is",
        "3.14",
    ]


def test_very_long_words_and_sentences_stay_intact(spark):
    word = "a'" * 100_000 + "a"
    assert split(spark, tokenize_words, word) == [word]
    sentence = "a.b. " * 100_000 + "end"
    assert split(spark, tokenize_sentences, sentence) == [sentence]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            'It was late\nin the day. "Is Mr. Grey in?" He was\nnot, i.e. he had left.',
            [
                "it was late in the day.",
                '"is mr.',
                'grey in?"',
                "he was not, i.e. he had left.",
            ],
        ),
        ("  No!  no?!\t(_Yes_.)  Élan.  ", ["no!", "no?!", "(_yes_.)", "élan."]),
        ("One.Two  and\r\nthree. 4 more", ["one.two  and  three. 4 more"]),
        (" \n ", []),
        (None, []),
    ],
)
def test_sentence_boundaries(spark, text, expected):
    assert split(spark, tokenize_sentences, text) == expected


def test_extract_ascii_word(spark):
    words = create_line_table(spark, ["_any_", "café", "1811", "don't", "don’t", "2nd"])
    ascii_words = rows(words.select("ord", extract_ascii_word("text")))
    assert [word for _, word in ascii_words] == [
        "any",
        "caf",
        None,
        "don't",
        "don",
        "nd",
    ]


def test_section_zero_is_one_line_short(spark):
    lines = spark.createDataFrame(
        [(1,), (79,), (80,), (159,), (160,)], "linenumber bigint"
    )
    assert rows(lines.select(section_index("linenumber", 80))) == [
        (0,),
        (0,),
        (1,),
        (1,),
        (2,),
    ]
    with pytest.raises(ValueError):
        section_index("linenumber", 0)


def test_document_key_round_trip(spark):
    parts = [("", 3), ("A", 1), ("A_2", 10), ("_\N{GRINNING FACE}_", 10**17)]
    chapters = spark.createDataFrame(
        [*parts, (None, 1)], "title string, chapter bigint"
    )
    keys = chapters.select(document_key("title", "chapter").alias("document"))
    parsed = keys.withColumns(split_document_key("document"))
    assert rows(parsed, "title", "chapter") == [(None, None), *parts]


def test_stop_words_and_counts(two_books, stop_words):
    tokens = tokenize_words(two_books)
    assert (tokens.count(), remove_stop_words(tokens, stop_words).count()) == (47, 39)
    assert (
        remove_stop_words(tokens, extend_stop_words(stop_words, ["miss"])).count() == 38
    )
    counts = count_words(tokenize_content_words(two_books, stop_words), name="uses")
    used_twice = dict.fromkeys(["bad", "fear", "good", "happy", "sad", "storm"], 2)
    assert dict(rows(counts.filter(col("uses") > 1))) == {
        "chapter": 7,
        "sea": 3,
        **used_twice,
    }


def test_default_stop_words(spark):
    line = create_line_table(spark, ["The lamp and the road"])
    assert rows(tokenize_content_words(line, default_stop_words(spark)), "word") == [
        ("lamp",),
        ("road",),
    ]
