"""Queries that join tokens to lexicons and reshape the resulting counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, try_divide, zeroifnull

from inkmill import views
from inkmill.functions.text import section_index
from inkmill.operators import sentiment, statistics
from inkmill.operators.dictionaries import (
    POLARITIES,
    label_weights,
    score_weights,
    filter_by_labels,
)
from inkmill.operators.joins import null_safe_join
from inkmill.operators.reshape import stack, pivot_sum
from inkmill.plans import sql_parts as sql
from inkmill.plans.sentiment import SENTIMENT_TRAJECTORY_SQL, sentiment_trajectory
from inkmill.sources.library import Library
from inkmill.sources.scratch import materialize

# Emotion lexicon labels, excluding the two polarity labels.
EMOTIONS = (
    "anger",
    "anticipation",
    "disgust",
    "fear",
    "joy",
    "sadness",
    "surprise",
    "trust",
)

_EMOTION_TOKENS_SQL = f"""{sql.TOKENS},
    felt AS (SELECT * FROM tokens JOIN sentiment_words USING (word) WHERE lexicon = 'emotion')"""


def lexicon_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join tokens to the emotion lexicon, returning one row per token and matching entry."""
    library = Library(spark, folder)
    return sentiment.look_up(views.book_tokens(library), library.lexicon("emotion"))


LEXICON_JOIN_SQL = (
    f"WITH {_EMOTION_TOKENS_SQL} SELECT word, work_id, ord, pos, sentiment FROM felt"
)


def lexicon_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return negative tokens, using a semi join so repeated lexicon entries add no duplicates."""
    library = Library(spark, folder)
    negative_lexicon = filter_by_labels(views.polarity(library), ["negative"])
    return sentiment.look_up(views.book_tokens(library), negative_lexicon, "left_semi")


LEXICON_SEMI_JOIN_SQL = f"""
    WITH {sql.LABELLED}
    SELECT DISTINCT word, work_id, ord, pos FROM labelled WHERE sentiment = 'negative'"""


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words that the emotion lexicon labels positive or negative."""
    library = Library(spark, folder)
    lexicon = filter_by_labels(library.lexicon("emotion"), POLARITIES)
    return sentiment.sentiment_word_counts(
        views.book_token_counts(library), lexicon, weight="n"
    )


FILTER_IN_SQL = f"""
    WITH {_EMOTION_TOKENS_SQL} SELECT word, sentiment, count(*) AS n FROM felt WHERE {sql.HAS_POLARITY} GROUP BY ALL"""


def count_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens by emotion label in each 80-line section."""
    library = Library(spark, folder)
    emotion_tokens = sentiment.look_up(
        views.annotated_tokens(library), library.lexicon("emotion")
    )
    section = section_index("linenumber", sentiment.SECTION_LINES).alias("index")
    return emotion_tokens.groupBy("work_id", section, "sentiment").agg(
        count("*").alias("n")
    )


COUNT_BY_BUCKET_SQL = f"""
    WITH {_EMOTION_TOKENS_SQL} SELECT work_id, index, sentiment, count(*) AS n FROM felt GROUP BY ALL"""


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the word sentiment scores for each work."""
    library = Library(spark, folder)
    weights = score_weights(library.table("word_scores"))
    scored_tokens = sentiment.look_up(views.book_tokens(library), weights)
    return scored_tokens.groupBy("work_id").agg(F.sum("score").alias("sentiment"))


GROUP_SUM_SQL = f"""
    WITH {sql.TOKENS}
    SELECT work_id, sum(score)::BIGINT AS sentiment
    FROM tokens JOIN word_scores USING (word) GROUP BY ALL"""


def totals_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each chapter's word count to its negative word count (null if it has none)."""
    library = Library(spark, folder)
    keys = ["work_id", "chapter"]
    tokens = views.annotated_tokens(library).filter(col("chapter") > 0)
    labelled_tokens = sentiment.look_up(
        tokens, label_weights(views.polarity(library), ["negative"]), "left"
    )
    counts = materialize(
        labelled_tokens.groupBy(*keys, isnotnull("negative").alias("dark")).count()
    )
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("words"))
    negative_counts = counts.filter("dark").select(
        *keys, col("count").alias("negativewords")
    )
    ratio = (zeroifnull("negativewords") / col("words")).alias("ratio")
    return null_safe_join(totals, negative_counts, keys, "left").select(
        *keys, "negativewords", "words", ratio
    )


TOTALS_LEFT_JOIN_SQL = f"""
    WITH {sql.LABELLED},
    totals AS (
        SELECT work_id, chapter, count(*) AS words FROM tokens WHERE chapter > 0 GROUP BY ALL),
    dark AS (
        SELECT work_id, chapter, count(DISTINCT (ord, pos)) AS n
        FROM labelled WHERE sentiment = 'negative' GROUP BY ALL)
    SELECT work_id, chapter, n AS negativewords, words, coalesce(n, 0) / words AS ratio
    FROM totals LEFT JOIN dark USING (work_id, chapter)"""


def arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Add a ``balance`` column with each section's net sentiment normalized to [-1, 1]."""
    balance = try_divide("sentiment", col("positive") + col("negative"))
    return sentiment_trajectory(spark, folder).withColumn("balance", balance)


ARITHMETIC_SQL = f"""
    SELECT *, sentiment / (positive + negative) AS balance FROM ({SENTIMENT_TRAJECTORY_SQL})"""


def pearson_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test the Pearson correlation of positive and negative counts across each work's sections."""
    sections = sentiment_trajectory(spark, folder)
    return statistics.pearson_test(sections, "positive", "negative", ["work_id"])


PEARSON_TEST_SQL = f"""
    WITH moments AS (
        SELECT work_id, count(*) AS n, {sql.pearson("positive", "negative")} AS r
        FROM ({SENTIMENT_TRAJECTORY_SQL}) GROUP BY work_id)
    {sql.pearson_test_query("moments")}"""


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union the polarity and score trajectories by name; score rows have null polarity counts."""
    library = Library(spark, folder)
    lexicons = {
        "polarity": views.polarity(library),
        "scores": library.table("word_scores"),
    }
    trajectories = materialize(
        sentiment.compare_lexicons(views.annotated_tokens(library), lexicons)
    )
    trajectories = trajectories.select(
        "work_id", "index", *POLARITIES, "sentiment", "method"
    )
    score_trajectories = trajectories.filter("method = 'scores'").drop(*POLARITIES)
    return stack([trajectories.filter("method = 'polarity'"), score_trajectories])


UNION_BY_NAME_SQL = f"""
    WITH {sql.TRAJECTORIES}
    SELECT * EXCLUDE (method), method FROM trajectories WHERE method <> 'emotion'"""


def pivot_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each work's emotion counts to one column per emotion, filling missing counts with 0."""
    library = Library(spark, folder)
    emotion_lexicon = filter_by_labels(library.lexicon("emotion"), EMOTIONS)
    emotion_tokens = sentiment.look_up(views.book_tokens(library), emotion_lexicon)
    occurrences = emotion_tokens.select("work_id", "sentiment", lit(1).alias("n"))
    return pivot_sum(occurrences, "sentiment", "n", EMOTIONS, fill=0)


_EMOTION_COUNTS = ", ".join(
    f"count(*) FILTER (sentiment = '{e}') AS {e}" for e in EMOTIONS
)
PIVOT_FILL_SQL = f"""
    WITH {_EMOTION_TOKENS_SQL}
    SELECT work_id, {_EMOTION_COUNTS} FROM felt WHERE sentiment IN {EMOTIONS} GROUP BY work_id"""


def count_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the zero-filled word-by-sentiment count matrix used by the comparison word cloud."""
    return sentiment.sentiment_matrix(views.polarity_counts(Library(spark, folder)))


COUNT_MATRIX_SQL = f"""
    WITH {sql.LABELLED} SELECT word, {sql.POLARITY_COUNTS} FROM labelled GROUP BY word"""
