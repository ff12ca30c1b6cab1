"""Token tables: one row per word, preserving the other columns of the source row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lower, posexplode, split, trim

from inkmill.functions.text import WORD, extract_ascii_word, sentence_pieces, words
from inkmill.functions.word_breaks import extract_unicode_words
from inkmill.operators.sizing import broadcast_if_small


def tokenize_words(
    texts: DataFrame, column: str = "text", pattern: str = WORD
) -> DataFrame:
    """Replace a text column with a 1-based ``pos`` and a lower-cased ``word``."""
    return explode_with_position(texts, column, words(column, pattern), "word")


def tokenize_unicode_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Like ``tokenize_words``, but on Unicode word boundaries; ``2.75`` and ``q.r.s`` stay whole."""
    return explode_with_position(texts, column, extract_unicode_words(column), "word")


def partial_word_counts(
    texts: DataFrame, by: Sequence[str] = (), column: str = "text", pattern: str = WORD
) -> DataFrame:
    """Return partial counts ``n`` per ``word``; a word can have several rows in a group.

    Text is split on spaces and pre-aggregated, so the expensive word regex runs only on distinct
    substrings. With a few large groups, this cuts the work by more than half.
    """
    raw_tokens = texts.select(*by, explode(split(column, " ")).alias("piece"))
    raw_counts = raw_tokens.groupBy(*by, "piece").agg(count("*").alias("n"))
    return raw_counts.select(*by, explode(words("piece", pattern)).alias("word"), "n")


def tokenize_sentences(texts: DataFrame, column: str = "text") -> DataFrame:
    """Replace a text column with ``pos`` and a lower-cased ``sentence``, splitting row by row.

    For sentences that span multiple lines of a work, see ``passages.work_sentences``.
    """
    sentences = explode_with_position(
        texts, column, sentence_pieces(column), "sentence"
    )
    trimmed = trim("sentence")
    return sentences.filter(trimmed != "").withColumn("sentence", lower(trimmed))


def explode_with_position(
    texts: DataFrame, column: str, items: Column, name: str, position_col: str = "pos"
) -> DataFrame:
    """Replace ``column`` with one row per element of ``items``, numbered from 1."""
    other_cols = [col for col in texts.columns if col != column]
    exploded = texts.select(*other_cols, posexplode(items).alias(position_col, name))
    return exploded.withColumn(position_col, F.col(position_col) + 1)


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop tokens that exactly match a word in any stop list."""
    return tokens.join(
        broadcast_if_small(stop_words.select("word")), "word", "left_anti"
    ).select(*tokens.columns)


def keep_plain_letters(tokens: DataFrame) -> DataFrame:
    """Extract the ASCII word from each token. Tokens without one become null."""
    return tokens.withColumn("word", extract_ascii_word("word"))


def count_words(
    tokens: DataFrame, by: Sequence[str] = (), name: str = "n"
) -> DataFrame:
    """Count the occurrences of each word per group."""
    return tokens.groupBy(*by, "word").agg(count("*").alias(name))


def sum_partial_counts(partial_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the output of ``partial_word_counts`` into one count per group and word."""
    return partial_counts.groupBy(*by, "word").agg(F.sum("n").alias("n"))


def tokenize_content_words(
    texts: DataFrame, stop_words: DataFrame, column: str = "text"
) -> DataFrame:
    """Tokenize and remove stop words, the first step of every frequency analysis."""
    return remove_stop_words(tokenize_words(texts, column), stop_words)
