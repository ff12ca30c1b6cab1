"""Expand a polarity lexicon to a corpus's vocabulary using co-occurrence with seed words.

Sentiment tends to persist across nearby text, so works are split into sections with a fixed number
of words. A section's sentiment is its positive seed count minus the count expected from the
corpus-wide positive rate. A word's score is the mean sentiment of the sections it occurs in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    posexplode,
    split,
    when,
    zeroifnull,
)

from inkmill.operators.dictionaries import POLARITIES, filter_by_labels
from inkmill.operators.ordering import number_rows
from inkmill.operators.skew import broadcast_or_salted_join
from inkmill.sources.scratch import materialize

SECTION_WORDS = 256

_SECTION_KEY = ["work_id", "section"]


def unambiguous_polarities(lexicon: DataFrame) -> DataFrame:
    """Return ``word, sentiment`` for words labelled either negative or positive, but not both."""
    labels = (
        filter_by_labels(lexicon, POLARITIES)
        .filter(col("word").isNotNull())
        .groupBy("word")
    )
    labels = labels.agg(
        F.min("sentiment").alias("sentiment"), F.max("sentiment").alias("other")
    )
    return labels.filter(col("sentiment") == col("other")).drop("other")


def mark_held_out(labelled: DataFrame, interval: int) -> DataFrame:
    """Flag every ``interval``-th word, in code point order, as ``held_out``. Words must be unique."""
    numbered = number_rows(labelled, ["word"], "number")
    return numbered.withColumn("held_out", col("number") % interval == 0).drop("number")


def score_by_cooccurrence(sections: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``word, n, score, sentiment`` for each non-seed word in the ``word_sections`` output.

    ``seeds`` has one ``word, sentiment`` row per word. A word that never co-occurs with a seed
    scores 0 and is labelled negative. Only integers are summed, so labels do not depend on
    partitioning.
    """
    sections = materialize(sections)
    words = split("text", " ")
    tokens = sections.select(*_SECTION_KEY, posexplode(words).alias("place", "word"))
    count_exprs = (
        count_if(col("sentiment") == label).alias(label) for label in POLARITIES
    )
    seed_counts = materialize(
        broadcast_or_salted_join(tokens, seeds, ["word"])
        .groupBy(*_SECTION_KEY)
        .agg(*count_exprs)
    )
    sum_exprs = [zeroifnull(F.sum(label)).alias(label) for label in POLARITIES]
    negative, positive = seed_counts.agg(*sum_exprs).first()
    positive_rate = positive / (negative + positive) if positive else 0.0
    excess_positive = (1 - positive_rate) * col("positive") - positive_rate * col(
        "negative"
    )
    return (
        sections.join(seed_counts, _SECTION_KEY, "left")
        .select(explode(words).alias("word"), *POLARITIES)
        .groupBy("word")
        .agg(count("*").alias("n"), *sum_exprs)
        .join(seeds, "word", "left_anti")
        .select("word", "n", (excess_positive / col("n")).alias("score"))
        .withColumn(
            "sentiment", when(col("score") > 0, "positive").otherwise("negative")
        )
    )


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Return the word count (``words``) and accuracy (``right``) for each ``known`` label."""
    is_correct = (col("sentiment") == col("known")).cast("int")
    grouped = scored.filter(col("known").isNotNull()).groupBy("known")
    return grouped.agg(count("*").alias("words"), avg(is_correct).alias("right"))
