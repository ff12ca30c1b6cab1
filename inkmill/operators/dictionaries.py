"""Stop lists (``word, lexicon``), labelled lexicons (``word, sentiment``) and scored lexicons.

A word counts once for each matching dictionary row. Dictionaries are aggregated by word before
they are joined to the corpus, so duplicate entries add weight without duplicating tokens.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    size,
    sort_array,
    split,
    trim,
    when,
)

from inkmill.functions.text import split_lines
from inkmill.operators.reshape import stack
from inkmill.operators.tokens import explode_with_position

POLARITIES = ("negative", "positive")
FINANCE_LABELS = (
    *POLARITIES,
    "litigious",
    "uncertainty",
    "constraining",
    "superfluous",
)

# Lexicons label "miss" as negative, but novels mostly use it as a title.
MISLEADING_WORDS = ("miss",)


def create_stop_words(
    spark: SparkSession, words: Sequence[str], lexicon: str = "custom"
) -> DataFrame:
    """Create a stop-word table from a short list of custom words."""
    word_col = explode(lit(list(words)).cast("array<string>")).alias("word")
    return spark.range(1, numPartitions=1).select(
        word_col, lit(lexicon).alias("lexicon")
    )


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Return Spark's built-in stop list for a language, for use when no custom list is available."""
    return create_stop_words(
        spark, StopWordsRemover.loadDefaultStopWords(language), language
    )


def extend_stop_words(
    stop_words: DataFrame, words: Sequence[str], lexicon: str = "custom"
) -> DataFrame:
    """Add custom words to a stop-word table."""
    return stack(
        [create_stop_words(stop_words.sparkSession, words, lexicon), stop_words]
    )


def filter_by_labels(lexicon: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the lexicon rows whose ``sentiment`` is in ``labels``."""
    return lexicon.filter(col("sentiment").isin(*labels))


def label_weights(lexicon: DataFrame, labels: Sequence[str] = POLARITIES) -> DataFrame:
    """Count the lexicon entries for each word, with one count column per label."""
    label_counts = (
        count_if(col("sentiment") == label).alias(label) for label in labels
    )
    return filter_by_labels(lexicon, labels).groupBy("word").agg(*label_counts)


def score_weights(scores: DataFrame) -> DataFrame:
    """Sum the scores for each word."""
    return scores.groupBy("word").agg(F.sum("score").alias("score"))


def net_sentiment() -> Column:
    """Return the ``positive`` count minus the ``negative`` count."""
    return col("positive") - col("negative")


def method_weights(lexicons: Mapping[str, DataFrame]) -> DataFrame:
    """Union labelled and scored lexicons so that all can be applied in one pass over a corpus.

    Returns ``word, method, negative, positive, sentiment``. Counts are null for scored lexicons.
    """

    def compute_weights(lexicon: DataFrame) -> DataFrame:
        if "score" not in lexicon.columns:
            return label_weights(lexicon).withColumn("sentiment", net_sentiment())
        null_counts = {label: lit(None).cast("bigint") for label in POLARITIES}
        return (
            score_weights(lexicon)
            .withColumnRenamed("score", "sentiment")
            .withColumns(null_counts)
        )

    return stack(
        compute_weights(lexicons[name]).withColumn("method", lit(name))
        for name in lexicons
    )


def count_lexicon_labels(
    lexicons: DataFrame, labels: Sequence[str] = POLARITIES
) -> DataFrame:
    """Count the entries per ``lexicon`` and label."""
    grouped = filter_by_labels(lexicons, labels).groupBy("lexicon", "sentiment")
    return grouped.agg(count("*").alias("n"))


def find_conflicting_words(
    lexicons: DataFrame, scores: DataFrame, scores_name: str = "scores"
) -> DataFrame:
    """Find words labelled both positive and negative, and list the lexicons assigning each label."""
    polarity = when(col("score") > 0, "positive").when(col("score") < 0, "negative")
    score_labels = scores.select(
        "word", polarity.alias("sentiment"), lit(scores_name).alias("lexicon")
    )

    def collect_lexicons(label: str) -> Column:
        names = collect_set(when(col("sentiment") == label, col("lexicon")))
        return sort_array(names).alias(f"{label}_in")

    label_sources = (
        stack([lexicons, score_labels])
        .groupBy("word")
        .agg(collect_lexicons("positive"), collect_lexicons("negative"))
    )
    return label_sources.filter((size("positive_in") > 0) & (size("negative_in") > 0))


def parse_lexicon_files(files: DataFrame) -> DataFrame:
    """Parse uploaded ``kind, content`` files into entries, skipping blank lines and comments.

    Each row keeps its ``line_no`` and ``text``. Valid rows get a ``word``, plus a ``sentiment`` or
    ``score`` depending on ``kind``. Invalid rows get a ``problem``: ``fields``, ``empty`` or ``score``.
    """
    lines = explode_with_position(
        files, "content", split_lines(col("content")), "text", "line_no"
    )
    entries = lines.filter((trim("text") != "") & ~col("text").startswith("#"))
    fields = split(lower("text"), "\t")
    word = trim(get(fields, 0))
    value = trim(get(fields, 1))
    kind = col("kind")
    rejection_reason = (
        when(size(fields) != when(kind == "stop", 1).otherwise(2), "fields")
        .when((word == "") | (value == ""), "empty")
        .when((kind == "scored") & ~value.rlike(r"\A[+-]?[0-5]\z"), "score")
    )
    is_valid = col("problem").isNull()
    return entries.withColumn("problem", rejection_reason).withColumns(
        {
            "line_no": col("line_no").cast("bigint"),
            "word": when(is_valid, word),
            "sentiment": when(is_valid & (kind == "labelled"), value),
            "score": when(is_valid & (kind == "scored"), value.try_cast("int")),
        }
    )
