"""Sentiment analysis by word, section, chapter and sentence, using caller-supplied lexicons.

``tokens`` has one row per word occurrence and must include ``work_id``. Section-level operators
also require ``linenumber``, and chapter-level operators require ``chapter``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    row_number,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from inkmill.functions.numeric import correlation
from inkmill.functions.text import section_index
from inkmill.operators.dictionaries import (
    POLARITIES,
    label_weights,
    method_weights,
    net_sentiment,
    score_weights,
    filter_by_labels,
)
from inkmill.operators.ranking import assign_chart_levels, top_n_by_count, top_n
from inkmill.operators.reshape import pivot_sum
from inkmill.operators.sizing import broadcast_if_small
from inkmill.operators.tokens import tokenize_words
from inkmill.sources.scratch import materialize

SECTION_LINES = 80


def look_up(tokens: DataFrame, dictionary: DataFrame, how: str = "inner") -> DataFrame:
    """Join tokens to a dictionary on ``word``. An inner join gives a row per token and match."""
    return tokens.join(broadcast_if_small(dictionary), "word", how)


def sentiment_word_counts(
    tokens: DataFrame,
    lexicon: DataFrame,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count each word's contribution to each ``sentiment`` as ``n``.

    For pre-aggregated input, ``weight`` names the column holding each row's occurrence count.
    """
    entry_counts = lexicon.groupBy("word", "sentiment").agg(count("*").alias("entries"))
    grouped = look_up(tokens, entry_counts).groupBy(*by, "word", "sentiment")
    return grouped.agg(
        F.sum(col("entries") * (col(weight) if weight else 1)).alias("n")
    )


def top_sentiment_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top words for each sentiment, with their ``level`` on a shared chart axis."""
    top_words = materialize(top_n(counts, n, "n", ["sentiment"]))
    levels = assign_chart_levels(top_words, "word", "n")
    return top_words.join(levels, "word").withColumn("level", col("level").cast("int"))


def sentiment_matrix(
    counts: DataFrame, labels: Sequence[str] = POLARITIES
) -> DataFrame:
    """Pivot ``sentiment_word_counts`` output into a zero-filled word-by-label matrix."""
    return pivot_sum(filter_by_labels(counts, labels), "sentiment", "n", labels, fill=0)


def comparison_weights(matrix: DataFrame, max_words: int = 100) -> DataFrame:
    """Compute word weights for a comparison cloud from a ``sentiment_matrix``.

    A word's rate for a label is its share of that label's total. Each word is assigned the label
    with its highest rate, and its ``weight`` is that rate minus its mean rate across labels.
    """
    labels = [column for column in matrix.columns if column != "word"]
    totals = matrix.agg(array(*(F.sum(label) for label in labels))).scalar()
    rates = [
        zeroifnull(try_divide(label, col("totals")[index]))
        for index, label in enumerate(labels)
    ]
    max_rate = array_max(array(*rates))
    top_label = coalesce(
        *(when(rate == max_rate, label) for rate, label in zip(rates, labels))
    )
    return (
        matrix.withColumn("totals", totals)
        .withColumns(
            {"sentiment": top_label, "weight": max_rate - sum(rates) / len(rates)}
        )
        .drop("totals")
        .orderBy(desc("weight"), "word")
        .limit(max_words)
    )


def sentiment_trajectory(
    tokens: DataFrame, lexicon: DataFrame, size: int = SECTION_LINES
) -> DataFrame:
    """Compute positive minus negative word counts per section, omitting sections with no match."""
    return (
        look_up(tokens, label_weights(lexicon))
        .groupBy("work_id", _section_index(size))
        .agg(*(F.sum(label).alias(label) for label in POLARITIES))
        .withColumn("sentiment", net_sentiment())
    )


def scored_trajectory(
    tokens: DataFrame, scores: DataFrame, size: int = SECTION_LINES
) -> DataFrame:
    """Sum word scores per section."""
    sections = look_up(tokens, score_weights(scores)).groupBy(
        "work_id", _section_index(size)
    )
    return sections.agg(F.sum("score").alias("sentiment"))


def compare_lexicons(
    tokens: DataFrame, lexicons: Mapping[str, DataFrame], size: int = SECTION_LINES
) -> DataFrame:
    """Compute a trajectory for each labelled or scored lexicon, identified by ``method``."""
    return (
        look_up(tokens, method_weights(lexicons))
        .groupBy("work_id", "method", _section_index(size))
        .agg(*(F.sum(column).alias(column) for column in (*POLARITIES, "sentiment")))
    )


def lexicon_agreement(trajectories: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Measure pairwise agreement of ``compare_lexicons`` methods per work, on shared sections."""
    section_scores = trajectories.select("work_id", "index", "method", "sentiment")
    pairs = (
        struct(
            lit(method_a).alias("method_a"),
            lit(method_b).alias("method_b"),
            col(f"`{method_a}`").alias("a"),
            col(f"`{method_b}`").alias("b"),
        )
        for method_a, method_b in combinations(sorted(methods), 2)
    )
    return (
        pivot_sum(section_scores, "method", "sentiment", methods)
        .select("work_id", inline(array(*pairs)))
        .dropna(subset=["a", "b"])
        .groupBy("work_id", "method_a", "method_b")
        .agg(
            count("*").alias("sections"),
            count_if(signum("a") == signum("b")).alias("same_sign"),
            correlation("a", "b").alias("r"),
        )
    )


def chapter_negativity(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute ``negativewords``, ``words`` and their ``ratio`` per chapter, skipping front matter."""
    return (
        look_up(
            tokens.filter(col("chapter") > 0),
            label_weights(lexicon, ["negative"]),
            "left",
        )
        .groupBy("work_id", "chapter")
        .agg(count("negative").alias("negativewords"), count("*").alias("words"))
        .withColumn("ratio", col("negativewords") / col("words"))
    )


def most_negative_chapters(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each work's chapters with the highest nonzero ratio of negative words."""
    chapters = chapter_negativity(tokens, lexicon).filter(col("negativewords") > 0)
    return top_n(chapters, 1, "ratio", ["work_id"])


def chapter_emotions(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each emotion's count and rate per chapter, and flag the ``strongest``."""
    emotions = (
        lexicon.filter(~col("sentiment").isin(*POLARITIES))
        .groupBy("word", col("sentiment").alias("emotion"))
        .agg(count("*").alias("entries"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("word").orderBy("emotion"))
        )
    )
    # Count a token with several emotions only once in the chapter total, under its first emotion.
    counts_toward_total = col("place").isNull() | (col("place") == 1)
    chapter_window = Window.partitionBy("work_id", "chapter")
    return (
        look_up(tokens.filter(col("chapter") > 0), emotions, "left")
        .groupBy("work_id", "chapter", "emotion")
        .agg(F.sum("entries").alias("n"), count_if(counts_toward_total).alias("words"))
        .withColumn("ratio", col("n") / F.sum("words").over(chapter_window))
        .withColumn("strongest", col("n") == F.max("n").over(chapter_window))
        .filter(col("emotion").isNotNull())
        .drop("words")
    )


def extreme_sentences(
    sentences: DataFrame, scores: DataFrame, bucket_size: int = 1 << 16
) -> DataFrame:
    """Return each work's most positive and most negative sentences, with their ``score``.

    All ties are kept. Sentences are ranked in buckets of ``bucket_size``, so a frequently
    repeated sentence cannot overload a single task.
    """
    tokens = tokenize_words(
        sentences.withColumnRenamed("pos", "sentence_pos"), "sentence"
    )
    scored = (
        look_up(tokens, score_weights(scores))
        .groupBy("work_id", col("sentence_pos").alias("pos"))
        .agg(F.sum("score").alias("score"))
        .filter(col("score") != 0)
        .withColumns({"positive": col("score") > 0, "strength": F.abs("score")})
    )
    bucket = floor(col("pos") / bucket_size)
    extremes = top_n_by_count(scored, 1, "strength", ["work_id", "positive"], bucket)
    return sentences.join(extremes.drop("positive", "strength"), ["work_id", "pos"])


def stop_word_sentiment_impact(
    tokens: DataFrame, lexicon: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Compute each work's net sentiment before and after stop word removal, and matches removed."""
    stop_word_flags = stop_words.select("word", lit(True).alias("stopped")).distinct()
    weights = label_weights(lexicon).unionByName(
        stop_word_flags, allowMissingColumns=True
    )
    weights = weights.groupBy("word").agg(
        F.sum(net_sentiment()).alias("net"),
        F.sum(col("positive") + col("negative")).alias("entries"),
        (count("stopped") > 0).alias("stopped"),
    )
    return (
        look_up(tokens, weights.filter(col("entries") > 0))
        .groupBy("work_id")
        .agg(
            F.sum("net").alias("net_before"),
            F.sum(when(col("stopped"), 0).otherwise(col("net"))).alias("net_after"),
            F.sum(when(col("stopped"), col("entries")).otherwise(0)).alias("removed"),
        )
    )


def lexicon_coverage(tokens: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Compute how many of each work's words appear in each ``lexicon``."""
    lexicons_by_word = lexicons.groupBy("word").agg(
        collect_set("lexicon").alias("known_to")
    )
    vocabulary = lexicons_by_word.select("word", col("word").alias("known"))
    # Out-of-vocabulary words collapse into a single null key before the shuffle.
    counts = (
        look_up(tokens, vocabulary, "left")
        .groupBy("work_id", "known")
        .agg(count("*").alias("n"))
    )
    matched_count = when(array_contains("known_to", col("lexicon")), col("n"))
    return (
        look_up(counts.withColumnRenamed("known", "word"), lexicons_by_word, "left")
        .withColumn("lexicons", lexicons.agg(collect_set("lexicon")).scalar())
        .select("work_id", "n", "known_to", explode("lexicons").alias("lexicon"))
        .groupBy("work_id", "lexicon")
        .agg(
            F.sum("n").alias("words"),
            zeroifnull(F.sum(matched_count)).alias("matched"),
            count(matched_count).alias("matched_distinct"),
        )
        .withColumn("coverage", col("matched") / col("words"))
    )


def document_sentiment(
    term_counts: DataFrame, lexicon: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Score ``document, term, n`` counts, returning one column per label and net ``sentiment``."""
    totals = (zeroifnull(F.sum(col("n") * col(label))).alias(label) for label in labels)
    return (
        look_up(
            term_counts.withColumnRenamed("term", "word"),
            label_weights(lexicon, labels),
            "left",
        )
        .groupBy("document")
        .agg(F.sum("n").alias("words"), *totals)
        .withColumn("sentiment", net_sentiment())
    )


def _section_index(size: int) -> Column:
    return section_index("linenumber", size).alias("index")
