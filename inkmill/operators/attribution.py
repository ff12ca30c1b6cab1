"""Authorship attribution from word frequencies.

Each author has a profile over all the words they use, and a work is assigned to the top-scoring
profile. As in MaxScore (Turtle and Flood 1995), one likely author's score sets a threshold, and
per-word upper bounds prune the authors who cannot reach it. The rest are scored in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, log2, struct, when

from inkmill.functions.text import WORD
from inkmill.operators.frequency import count_known_and_unknown
from inkmill.operators.joins import null_safe_join
from inkmill.operators.lines import join_catalog
from inkmill.operators.products import products_reaching
from inkmill.operators.reshape import stack
from inkmill.operators.statistics import with_group_proportions
from inkmill.operators.tokens import tokenize_words
from inkmill.sources.scratch import materialize

# Subtracted from an author's count of each word, so that a single occurrence has little weight.
_DISCOUNT = 0.9

# Scores that agree to this many decimals are tied.
_DECIMALS = 9


def predict_authors(counts: DataFrame, author_counts: DataFrame) -> DataFrame:
    """Return ``work_id, predicted_author`` for ``work_id, word, n``, fit on ``author, word, n``.

    Each word in a work is weighted by the square of the author's share of its usage, after
    normalizing all authors to the same length. The highest total wins, with ties broken by author
    name. Works with no known words are omitted.
    """
    profiles = materialize(_build_author_profiles(author_counts))
    max_weight = F.max("weight").alias("top")
    top_author = _top_author("weight").alias("keenest")
    word_stats = profiles.groupBy("word").agg(
        max_weight, top_author, count("*").alias("users")
    )
    work_words = null_safe_join(
        counts.select("work_id", "word", "n"), word_stats, ["word"]
    )
    upper_bound = col("n") * col("top")
    work_words = work_words.withColumns(
        {"bound": upper_bound, "tier": floor(log2(upper_bound / col("users")))}
    )
    work_words = materialize(work_words.drop("top", "users"))
    scores = _scores(
        work_words, _select_candidate_authors(work_words, profiles), profiles
    )
    return scores.groupBy("work_id").agg(_top_author("score").alias("predicted_author"))


def attribute_works(lines: DataFrame, authors: DataFrame) -> DataFrame:
    """Predict authors for the anonymous works in ``work_id, author`` and for a held-out test set.

    Works without words are excluded. For each author with multiple works, the last is held out from
    training. A work with no known words falls back to the most prolific author and is flagged as
    ``guessed``.
    """
    nonempty_ids = lines.filter(col("text").rlike(WORD)).select("work_id").distinct()
    works = materialize(authors.join(nonempty_ids, "work_id", "left_semi"))
    author_stats = works.dropna().groupBy("author")
    author_stats = author_stats.agg(
        F.max("work_id").alias("work_id"), count("*").alias("works")
    )
    held_out = author_stats.filter(col("works") > 1).select("work_id", "author")
    targets = materialize(stack([held_out, works.filter(col("author").isNull())]))
    masked_labels = stack(
        [works.join(targets, "work_id", "left_anti"), targets.select("work_id")]
    )
    tokens = tokenize_words(join_catalog(lines, masked_labels))
    author_counts, target_counts = count_known_and_unknown(tokens, "author")
    predictions = predict_authors(target_counts, author_counts)
    most_prolific = author_stats.agg(
        F.min(struct(-col("works"), "author"))["author"]
    ).scalar()
    predicted = col("predicted_author")
    return targets.join(predictions, "work_id", "left").withColumns(
        {
            "predicted_author": coalesce(predicted, most_prolific),
            "guessed": predicted.isNull(),
        }
    )


def _build_author_profiles(author_counts: DataFrame) -> DataFrame:
    """Return ``author, word, weight``, the score contribution of each occurrence of the word."""
    proportions = materialize(
        with_group_proportions(author_counts, ["author"]).dropna(subset="word")
    )
    pooled = proportions.groupBy("word").agg(F.sum("proportion").alias("pooled"))
    weight = (col("proportion") / col("pooled")) ** 2 * (1 - _DISCOUNT / col("n"))
    return null_safe_join(proportions, pooled, ["word"]).select(
        "author", "word", weight.alias("weight")
    )


def _select_candidate_authors(work_words: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``work_id, author`` for authors who may reach the work's threshold and so win or tie.

    Low-tier words contribute little and are used by many authors. The lowest tiers whose upper
    bounds sum to less than half the threshold are ``minor`` (non-essential in MaxScore). Only the
    other words are looked up, and an author's partial score on them must reach ``needed``: the
    threshold minus the upper bound of the minor tiers.
    """
    tiers = work_words.groupBy("work_id", "tier").agg(F.sum("bound").alias("bound"))
    tiers = null_safe_join(
        tiers, _score_lower_bounds(work_words, profiles), ["work_id"]
    )
    cumulative_bound = F.sum("bound").over(
        Window.partitionBy("work_id").orderBy("tier")
    )
    tiers = tiers.withColumn("minor", cumulative_bound < col("bar") / 2)
    is_minor = col("minor")
    cutoffs = tiers.groupBy("work_id").agg(
        F.min(when(~is_minor, col("tier"))).alias("first_tier"),
        (F.max("bar") - F.sum(when(is_minor, col("bound")).otherwise(0))).alias(
            "needed"
        ),
    )
    essential_words = null_safe_join(work_words, cutoffs, ["work_id"]).filter(
        col("tier") >= col("first_tier")
    )
    essential_words = materialize(
        essential_words.select("work_id", "word", col("n").alias("weight"), "needed")
    )
    return products_reaching(essential_words, profiles).drop("product")


def _score_lower_bounds(work_words: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each work's pruning threshold ``bar``, just below the score of a seed author.

    The seed is the author who scores highest on the words for which they have the top weight.
    """
    partial_scores = work_words.groupBy("work_id", col("keenest").alias("author"))
    partial_scores = partial_scores.agg(F.sum("bound").alias("claim"))
    seed_authors = partial_scores.groupBy("work_id").agg(
        _top_author("claim").alias("author")
    )
    # The margin admits scores that tie after rounding and covers floating-point summation error.
    threshold = col("score") - (col("score") + 2) * 10.0**-_DECIMALS
    return _scores(work_words, seed_authors, profiles).select(
        "work_id", threshold.alias("bar")
    )


def _scores(
    work_words: DataFrame, candidates: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the ``score`` of each ``work_id, author`` candidate over all the work's words."""
    return (
        null_safe_join(
            work_words.select("work_id", "word", "n"), candidates, ["work_id"]
        )
        .join(profiles, ["author", "word"])
        .groupBy("work_id", "author")
        .agg(F.round(F.sum(col("n") * col("weight")), _DECIMALS).alias("score"))
    )


def _top_author(metric_col: str) -> Column:
    return F.min(struct(-col(metric_col), "author"))["author"]
