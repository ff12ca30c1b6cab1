"""Test Unicode word segmentation against a reference that applies the UAX #29 rules at each position."""

from __future__ import annotations

import random
from functools import cache
from itertools import pairwise

import regex
from pyspark.sql.functions import regexp_replace

from inkmill.functions.word_breaks import CHAR_CLASSES, extract_unicode_words
from inkmill.plans.corpus import unicode_word_tokens
from tests.helpers import rows, sample_library_path, sample_lines

LETTERS = {"ALetter", "Hebrew_Letter"}
LINE_ENDS = {"CR", "LF", "Newline"}
IGNORED = {"Extend", "Format", "ZWJ"}
QUOTES = {"MidNumLet", "Single_Quote"}
WORD_BREAK_PROPERTY_VALUES = {
    "letter": LETTERS,
    "hebrew": {"Hebrew_Letter"},
    "katakana": {"Katakana"},
    "numeric": {"Numeric"},
    "connector": {"ExtendNumLet"},
    "mid_letter": {"MidLetter", *QUOTES},
    "mid_number": {"MidNum", *QUOTES},
    "ignored": IGNORED,
    "space": {"WSegSpace"},
    "line_end": LINE_ENDS,
    "flag": {"Regional_Indicator"},
}


@cache
def kind_of(character: str) -> str:
    values = {"Double_Quote"}.union(*WORD_BREAK_PROPERTY_VALUES.values())
    return next(
        (v for v in values if regex.match(rf"\p{{WB={v}}}", character)), "Other"
    )


def is_break_prohibited(text: str, pos: int) -> bool:
    left = kind_of(text[pos - 1])
    right = kind_of(text[pos])
    if {left, right} & LINE_ENDS:
        return (left, right) == ("CR", "LF")
    if left == "ZWJ" and regex.match(r"\p{Extended_Pictographic}", text[pos]):
        return True
    if left == right == "WSegSpace" or right in IGNORED:
        return True
    preceding = [
        kind
        for kind in map(kind_of, text[max(0, pos - 30) : pos])
        if kind not in IGNORED
    ]
    following = [
        kind for kind in map(kind_of, text[pos : pos + 30]) if kind not in IGNORED
    ]
    (a, b), (c, d) = [None, None, *preceding][-2:], [*following, None][:2]
    infix_rules = [
        (LETTERS, WORD_BREAK_PROPERTY_VALUES["mid_letter"]),
        ({"Numeric"}, WORD_BREAK_PROPERTY_VALUES["mid_number"]),
        ({"Hebrew_Letter"}, {"Double_Quote"}),
    ]
    regional_indicator_count = next(
        n
        for n, kind in enumerate([*preceding[::-1], None])
        if kind != "Regional_Indicator"
    )
    return (
        {b, c} <= {*LETTERS, "Numeric", "ExtendNumLet"}
        or {b, c} <= {"Katakana", "ExtendNumLet"}
        or any(
            {b, d} <= outer and c in mid or {a, c} <= outer and b in mid
            for outer, mid in infix_rules
        )
        or (b, c) == ("Hebrew_Letter", "Single_Quote")
        or (c == "Regional_Indicator" and regional_indicator_count % 2 == 1)
    )


def reference_word_split(text: str | None) -> list[str]:
    boundaries = [
        pos for pos in range(1, len(text or "")) if not is_break_prohibited(text, pos)
    ]
    segments = (
        (text or "")[start:end] for start, end in pairwise([0, *boundaries, None])
    )
    return [
        segment.lower() for segment in segments if regex.search(r"[\pL\pN]", segment)
    ]


def split(spark, texts: list[str | None]) -> list[list[str] | None]:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [tokens for (tokens,) in df.select(extract_unicode_words("text")).collect()]


def test_worked_examples(spark):
    text = "2.75, 4,000 3rd _any_ o’clock Q.R.S. £12 ___ well-known a\xa0b 漢字 カナ cafe\u0301 ΟΔΟΣ"
    expected = "2.75 4,000 3rd _any_ o’clock q.r.s 12 well known a b 漢 字 カナ cafe\u0301 οδος"
    long_token = "a." * 100_000 + "a"
    assert split(spark, [text, "", None, long_token]) == [
        expected.split(),
        [],
        None,
        [long_token],
    ]


def test_random_string_tokens_match_reference(spark):
    rng = random.Random(4)
    alphabet = "aZé\u05d07\u0663_‿.,:;'\"’  \n\r-\xa0カーあ漢ก½\u0301\xad\u200d\u200d\uff9e🙂ℹ🇩🇪"
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(30_000)
    ]
    texts += ["".join(rng.choices("\u05d0a1_'\".\u0301", k=7)) for _ in range(5000)]
    assert split(spark, texts) == [reference_word_split(text) for text in texts]


def test_char_classes_match_spark_bundled_icu(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0xF0000)
        if not 0xD800 <= code_point < 0xF900
    )
    df = spark.createDataFrame([(all_chars,)], "text string")
    assigned_chars_df = df.select(regexp_replace("text", r"\p{Cn}", "").alias("text"))
    class_columns = (
        regexp_replace("text", f"[^{char_class}]", "").alias(class_name)
        for class_name, char_class in CHAR_CLASSES.items()
    )
    actual = assigned_chars_df.select("text", *class_columns).first()
    icu_patterns = {
        name: "".join(f"[:WB={v}:]" for v in values)
        for name, values in WORD_BREAK_PROPERTY_VALUES.items()
    }
    for name, pattern in {
        **icu_patterns,
        "pictograph": "[:Extended_Pictographic:]",
    }.items():
        icu_set = spark._jvm.com.ibm.icu.text.UnicodeSet(f"[{pattern}]")
        assert (
            set(actual[name]) ^ set(icu_set.stripFrom(actual.text, False)) == set()
        ), name


def test_query_tokenizes_each_distinct_line_once(spark):
    assert rows(unicode_word_tokens(spark, sample_library_path("sf0.001"))) == [
        (work_id, line_position, token_index + 1, word)
        for work_id, line_position, text in sorted(set(sample_lines("sf0.001")))
        for token_index, word in enumerate(reference_word_split(text))
    ]
