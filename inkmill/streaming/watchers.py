"""Entry points that build streaming jobs from a library's tables."""

from __future__ import annotations

from dataclasses import replace

from inkmill import views
from inkmill.jobs.buckets import add_lines
from inkmill.jobs.topic_studies import NEWS_TOPICS, SEED
from inkmill.operators.sentiment import SECTION_LINES
from inkmill.sources.library import Library
from inkmill.streaming import files, learning, lines
from inkmill.streaming.runner import StreamJob
from inkmill.topics.lda import LdaSettings


def watch_word_counts(library: Library, output: str) -> StreamJob:
    """Update word counts per shelf as lines arrive, excluding stop words."""
    works = library.table("works")
    stop_words = library.table("stop_words")
    return lines.shelf_word_counts(
        library.stream("book_lines"), works, stop_words, output
    )


def watch_daily_sentiment(library: Library, output: str) -> StreamJob:
    """Update sentiment per fetch date, including late-arriving lines."""
    return lines.daily_sentiment(
        library.stream("book_lines"), views.polarity(library), output
    )


def watch_sentiment_sections(
    library: Library, output: str, section_lines: int = SECTION_LINES
) -> StreamJob:
    """Update each work's sentiment by section as lines arrive out of order."""
    stream_df = library.stream("book_lines")
    return lines.sentiment_sections(
        stream_df, views.polarity(library), output, section_lines
    )


def watch_chapters(library: Library, output: str) -> StreamJob:
    """Update each work's table of contents as lines arrive."""
    return lines.chapter_index(library.stream("book_lines"), output)


def watch_buckets(
    library: Library,
    output: str,
    buckets: int | None = None,
    files_per_batch: int = 100_000,
) -> StreamJob:
    """Merge incoming lines into the bucketed corpus without shuffling its stored text.

    Every batch rewrites the corpus, so batches should be large and infrequent. Replaying a batch
    after a restart is idempotent because its lines are deduplicated.
    """
    return StreamJob(
        library.stream("book_lines", files_per_batch),
        output,
        lambda batch_df, _: add_lines(batch_df, output, buckets),
        lambda: views.annotated_lines(replace(library, corpus=output)),
    )


def watch_editions(library: Library, output: str) -> StreamJob:
    """Update word counts for each work's latest edition as book files arrive."""
    stream_df = library.stream("book_files")
    return files.latest_edition_counts(stream_df, library.table("stop_words"), output)


def watch_file_topics(library: Library, output: str) -> StreamJob:
    """Infer topic proportions for each incoming book file using the imported model."""
    stream_df = library.stream("book_files")
    return files.file_topic_shares(stream_df, library.table("model_terms"), output)


def watch_news_topics(
    library: Library,
    output: str,
    topics: int = NEWS_TOPICS,
    seed: int = SEED,
    refit_growth: float = learning.REFIT_GROWTH,
) -> StreamJob:
    """Train a news topic model incrementally, refitting as the corpus grows by a given factor."""
    settings = LdaSettings(topics, seed)
    return learning.learn_topics(
        library.stream("news_terms"), output, settings, refit_growth
    )
