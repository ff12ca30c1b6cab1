"""Check phrases, contexts and sections that span lines and blocks against a sequential scan."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, reverse

from inkmill.operators.ordering import exclusive_prefix_scan
from inkmill.operators.phrases import (
    locate_phrases,
    match_phrases,
    normalize_phrase_entries,
    phrase_sentiment_by_section,
    phrase_sentiment,
    build_token_trie,
)
from inkmill.operators.sequences import concordance, chunk_tokens, word_sections
from tests import odd_library
from tests.helpers import (
    LINES_SCHEMA,
    WORD_PATTERN,
    final_plan,
    reference_tokenize,
    rows,
    partition_row_counts,
    group_lines_by_work,
)

SCORES_SCHEMA = "word string, score int"


def tokens_of(text: str | None) -> tuple[str, ...]:
    return tuple(reference_tokenize(text, rf"{WORD_PATTERN}|\P{{White_Space}}"))


def reference_greedy_match(lines: list[tuple], phrases: list[str]) -> Counter:
    entries = sorted(set(map(tokens_of, phrases)) - {()}, key=len, reverse=True)
    match_counts = Counter()
    for work_id, texts in group_lines_by_work(lines).items():
        tokens, pos = sum((tokens_of(text) for _, text in texts), ()), 0
        while pos < len(tokens):
            entry = next((e for e in entries if tokens[pos : pos + len(e)] == e), ())
            match_counts[work_id, " ".join(entry)] += bool(entry)
            pos += len(entry) or 1
    return +match_counts


@pytest.mark.parametrize("length", [64, 65, 4200])
def test_prefix_scan_combines_preceding_rows_in_order(spark, length):
    df = spark.range(length).selectExpr(
        "0 AS work", "id * id - 99 AS place", "array(id) AS ids"
    )

    def keep_last_three(left, right):
        return reverse(F.slice(reverse(concat(left, right)), 1, 3))

    scanned = exclusive_prefix_scan(
        df, ["work"], {"place": length**2}, "ids", keep_last_three, length
    )
    expected = [([n], list(range(max(0, n - 3), n)) or None) for n in range(length)]
    assert rows(scanned, "ids", "ids_before") == expected


def test_trie_stores_longest_prefix_match_per_node(spark):
    scores = spark.createDataFrame(
        [("Not", 1), ("not at  all", 1), (":)", 1), (" ", 1)], SCORES_SCHEMA
    )
    assert rows(build_token_trie(normalize_phrase_entries(scores))) == [
        (":", 1, None, 2),
        (": )", 2, 2, 2),
        ("not", 1, 1, 3),
        ("not at", 2, 1, 3),
        ("not at all", 3, 3, 3),
    ]


def test_scores_phrases_and_emoticons(spark):
    texts = ["Good :-) but NOT", None, "", "good at all :-", ")", "not good not", "bad"]
    lines = [(1, 5000 * i, text) for i, text in enumerate(texts)]
    lines += [(2, 1, "not"), (3, 1, "good")]
    scores = [
        ("good", 2),
        ("Good ", 1),
        ("not good", -2),
        ("not good at all", -4),
        ("good not", 5),
    ]
    scores += [
        (":-)", 2),
        (":-)", 2),
        ("not bad", 0),
        ("bad", -3),
        ("\N{NO-BREAK SPACE}", 5),
    ]
    actual = phrase_sentiment(
        spark.createDataFrame(lines * 2, LINES_SCHEMA),
        spark.createDataFrame(scores, SCORES_SCHEMA),
    )
    assert rows(actual) == [
        (1, ": - )", 2, 8),
        (1, "good", 1, 3),
        (1, "not bad", 1, 0),
        (1, "not good", 1, -2),
        (1, "not good at all", 1, -4),
        (3, "good", 1, 3),
    ]


def test_matches_across_lines_and_blocks_equal_sequential_reference(
    spark, at_both_sizes
):
    rng = random.Random(3)

    def generate_text(max_tokens: int) -> str:
        return " ".join(
            rng.choices(["a", "A", "b", "c", "!"], k=rng.randint(0, max_tokens))
        )

    lines = [
        (
            work_id,
            first + gap * i,
            rng.choice([None, generate_text(2), generate_text(9)]),
        )
        for work_id, (first, gap) in enumerate(odd_library.ORD_SPACINGS)
        for i in range(150)
    ]
    # In this work each match suppresses overlapping ones, so the last match depends on the first.
    lines += [(99, 3000 * i, "la " * (1 + i % 4)) for i in range(300)]
    phrases = ["la la la", "la " * 11, *(generate_text(6) for _ in range(40))]
    entries = normalize_phrase_entries(
        spark.createDataFrame([(phrase, 1) for phrase in phrases], SCORES_SCHEMA)
    )
    matches = match_phrases(
        spark.createDataFrame(lines + lines[::7], LINES_SCHEMA), entries, size=4
    )
    assert Counter(rows(matches)) == reference_greedy_match(lines, phrases)


def test_match_is_assigned_to_its_starting_section(spark, at_both_sizes):
    texts = [
        "Good :-) but NOT",
        None,
        "",
        "good at all :-",
        ") so bad",
        "plain",
        "plain",
        "not bad",
    ]
    lines = spark.createDataFrame(
        [(1, 3000 * n - 9, t) for n, t in enumerate(texts)] * 2, LINES_SCHEMA
    )
    scores = [
        ("good", 2),
        ("not good at all", -4),
        (":-)", 1),
        ("not bad", 0),
        ("bad", -3),
    ]
    entries = normalize_phrase_entries(spark.createDataFrame(scores, SCORES_SCHEMA))
    matches = locate_phrases(lines, entries, size=3)
    assert rows(matches) == [
        (1, -9, 1, "good"),
        (1, -9, 2, ": - )"),
        (1, -9, 6, "not good at all"),
        (1, 8991, 4, ": - )"),
        (1, 11991, 3, "bad"),
        (1, 20991, 1, "not bad"),
    ]
    sections = phrase_sentiment_by_section(matches, entries, lines, size=2)
    assert rows(sections) == [(1, 0, -1, 2, -3), (1, 2, -2, 1, 1), (1, 4, 0, 1, 0)]


@pytest.mark.parametrize("lines, scores", [([], [("a b", 1)]), ([(1, 1, "a b")], [])])
def test_empty_text_or_lexicon_returns_no_matches(spark, lines, scores):
    tables = spark.createDataFrame(lines, LINES_SCHEMA), spark.createDataFrame(
        scores, SCORES_SCHEMA
    )
    assert rows(phrase_sentiment(*tables)) == []


def test_concordance_context_spans_lines_but_not_works(spark):
    texts = ["Miss A,", "--", "b", None, "c miss", "d. E f"]
    lines = [(1, 9000 * i, text) for i, text in enumerate(texts)] + [(2, 0, "miss")]
    keywords = spark.createDataFrame([("miss",), ("miss",), (None,)], "word string")
    assert rows(
        concordance(spark.createDataFrame(lines, LINES_SCHEMA), keywords, width=2)
    ) == [
        (1, 0, 1, "miss", "", "a b"),
        (1, 36000, 2, "miss", "b c", "d e"),
        (2, 0, 1, "miss", "", ""),
    ]


def test_sections_depend_only_on_word_sequence(spark, nothing_is_small):
    lines = [line[:3] for line in odd_library.generate_tables()["book_lines"]]
    expected = []
    for work_id, texts in group_lines_by_work(lines).items():
        words = [word for _, text in texts for word in reference_tokenize(text)]
        expected += [
            (work_id, n // 7, " ".join(words[n : n + 7]))
            for n in range(0, len(words), 7)
        ]
    assert (
        rows(word_sections(spark.createDataFrame(lines, LINES_SCHEMA), 7)) == expected
    )


def test_large_work_is_scanned_once_and_spread_across_partitions(
    spark, tmp_path, nothing_is_small
):
    large_work = spark.range(200_000).selectExpr(
        "7 AS work_id", "id AS ord", "'one more line' AS text"
    )
    large_work.write.parquet(f"{tmp_path}/lines")
    chunks = chunk_tokens(spark.read.parquet(f"{tmp_path}/lines"), 2, 2)
    assert max(partition_row_counts(chunks)) < 0.5 * sum(partition_row_counts(chunks))
    assert final_plan(chunks).count("FileScan") == 1
