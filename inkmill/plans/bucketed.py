"""Queries on the bucketed corpus. Each writes the corpus first, which users need to do only once."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from inkmill import views
from inkmill.functions.text import PREFIXED_HEADING
from inkmill.jobs.buckets import update_buckets
from inkmill.jobs.ingest import bucket_corpus
from inkmill.operators import lines, sentiment
from inkmill.plans import sql_parts as sql
from inkmill.plans.corpus import ANNOTATE_LINES_SQL
from inkmill.plans.sentiment import MOST_NEGATIVE_CHAPTER_SQL, SENTIMENT_TRAJECTORY_SQL
from inkmill.plans.upkeep import CORPUS_UPSERT_SQL
from inkmill.sources.library import Library
from inkmill.sources.scratch import new_scratch_dir
from inkmill.streaming.watchers import watch_buckets


def bucketed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line with its line number and chapter directly from the bucketed corpus."""
    return views.annotated_lines(_bucketed_library(spark, folder))


BUCKETED_LINES_SQL = ANNOTATE_LINES_SQL


def bucketed_loose_chapters(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute chapters with the looser heading rule, without shuffling the bucketed text."""
    return lines.annotate_lines(
        _bucketed_library(spark, folder).lines(), PREFIXED_HEADING
    )


BUCKETED_LOOSE_CHAPTERS_SQL = f"""
    WITH {sql.LINES}
    SELECT *, row_number() OVER w AS linenumber,
        (count_if({sql.HAS_CHAPTER_PREFIX}) OVER w)::BIGINT AS chapter
    FROM lines WINDOW w AS (PARTITION BY work_id ORDER BY ord)"""


def bucketed_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each work's sentiment trajectory from the bucketed corpus, shuffling only counts."""
    library = _bucketed_library(spark, folder)
    return sentiment.sentiment_trajectory(
        views.annotated_tokens(library), views.polarity(library)
    )


BUCKETED_TRAJECTORY_SQL = SENTIMENT_TRAJECTORY_SQL


def bucketed_negative_chapter(spark: SparkSession, folder: str) -> DataFrame:
    """Find each work's most negative chapter in the bucketed corpus, shuffling only counts."""
    library = _bucketed_library(spark, folder)
    tokens = views.annotated_tokens(library)
    return sentiment.most_negative_chapters(tokens, views.polarity(library))


BUCKETED_NEGATIVE_CHAPTER_SQL = MOST_NEGATIVE_CHAPTER_SQL


def bucketed_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming editions into the bucketed corpus and return its renumbered lines."""
    library = Library(spark, folder)
    output_dir = new_scratch_dir(spark, "bucketed-corpus")
    update_buckets(library, output_dir)
    return views.annotated_lines(replace(library, corpus=output_dir))


BUCKETED_EDITIONS_SQL = f"""
    SELECT work_id, ord, text, row_number() OVER w AS linenumber,
        (count_if({sql.IS_NUMBERED_HEADING}) OVER w)::BIGINT AS chapter
    FROM ({CORPUS_UPSERT_SQL}) WINDOW w AS (PARTITION BY work_id ORDER BY ord)"""


def stream_bucketed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines into the bucketed corpus and return each with its line number and chapter."""
    output_dir = new_scratch_dir(spark, "bucketed-corpus")
    return watch_buckets(Library(spark, folder), output_dir).catch_up()


STREAM_BUCKETED_LINES_SQL = ANNOTATE_LINES_SQL


def _bucketed_library(spark: SparkSession, folder: str) -> Library:
    library = Library(spark, folder)
    output_dir = new_scratch_dir(spark, "bucketed-corpus")
    bucket_corpus(library, output_dir)
    return replace(library, corpus=output_dir)
