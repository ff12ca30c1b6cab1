"""Queries that run streaming jobs until all available data in a library's tables is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkmill.plans import sql_parts as sql
from inkmill.sources.library import Library
from inkmill.sources.scratch import new_scratch_dir
from inkmill.streaming import watchers


def stream_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Update word counts per shelf as lines arrive, excluding stop words."""
    output_dir = new_scratch_dir(spark, "word-counts")
    return watchers.watch_word_counts(Library(spark, folder), output_dir).catch_up()


STREAM_WORD_FREQUENCIES_SQL = f"""
    WITH {sql.CONTENT}
    SELECT shelf, word, count(*) AS n FROM content LEFT JOIN works USING (work_id) GROUP BY ALL"""


def stream_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment by fetch date, updating the results for late-arriving lines."""
    output_dir = new_scratch_dir(spark, "daily-sentiment")
    return watchers.watch_daily_sentiment(Library(spark, folder), output_dir).catch_up()


STREAM_DAILY_SENTIMENT_SQL = f"""
    WITH {sql.LABELLED},
    days AS (SELECT DISTINCT work_id, ord, fetched_at::DATE AS fetch_day FROM book_lines)
    SELECT *, positive - negative AS sentiment FROM (
        SELECT fetch_day, count(DISTINCT (work_id, ord)) AS lines, {sql.POLARITY_COUNTS}
        FROM days LEFT JOIN labelled USING (work_id, ord) GROUP BY fetch_day)"""


def stream_sentiment_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Update each work's sentiment per 80-line section, handling out-of-order lines."""
    output_dir = new_scratch_dir(spark, "sentiment-sections")
    return watchers.watch_sentiment_sections(
        Library(spark, folder), output_dir
    ).catch_up()


STREAM_SENTIMENT_TRAJECTORY_SQL = f"""
    WITH {sql.TRAJECTORIES},
    starts AS (
        SELECT work_id, linenumber // 80 AS index, min(ord) AS first_ord
        FROM annotated GROUP BY ALL)
    SELECT * EXCLUDE (method) FROM starts JOIN trajectories USING (work_id, index)
    WHERE method = 'polarity'"""


def stream_chapter_index(spark: SparkSession, folder: str) -> DataFrame:
    """Update each work's chapter index as its lines arrive."""
    output_dir = new_scratch_dir(spark, "chapters")
    return watchers.watch_chapters(Library(spark, folder), output_dir).catch_up()


STREAM_CHAPTER_INDEX_SQL = f"""
    WITH {sql.ANNOTATED}
    SELECT work_id, chapter, if(chapter > 0, first(text ORDER BY ord), NULL) AS heading,
        min(ord) AS first_ord, max(ord) AS last_ord, count(*) AS lines
    FROM annotated GROUP BY work_id, chapter"""


def stream_latest_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain word counts for the latest edition of each work as book files arrive."""
    output_dir = new_scratch_dir(spark, "editions")
    return watchers.watch_editions(Library(spark, folder), output_dir).catch_up()


STREAM_LATEST_EDITIONS_SQL = f"""
    WITH {sql.EDITIONS}
    SELECT work_id, word, count(*) AS n, file_id
    FROM (SELECT work_id, file_id, unnest({sql.split_words("content")}) AS word FROM editions)
    ANTI JOIN stop_words USING (word) GROUP BY ALL"""


def stream_topic_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compute topic proportions for each incoming book file using the imported model."""
    output_dir = new_scratch_dir(spark, "file-topics")
    return watchers.watch_file_topics(Library(spark, folder), output_dir).catch_up()


STREAM_TOPIC_SCORING_SQL = f"""
    WITH totals AS (
        SELECT term, sum(beta) AS total FROM model_terms GROUP BY term HAVING total > 0),
    known AS (
        SELECT *, unnest((SELECT list(DISTINCT topic) FROM model_terms)) AS topic
        FROM (SELECT file_id, unnest({sql.split_words("content")}) AS term FROM book_files)
        JOIN totals USING (term))
    SELECT file_id, topic, count(*) AS known_words, avg(coalesce(beta, 0) / total) AS share
    FROM known LEFT JOIN model_terms USING (topic, term) GROUP BY ALL"""


def stream_topic_learning(spark: SparkSession, folder: str) -> DataFrame:
    """Train a two-topic model incrementally on news batches and return its beta values."""
    output_dir = new_scratch_dir(spark, "news-topics")
    return watchers.watch_news_topics(Library(spark, folder), output_dir).catch_up()
