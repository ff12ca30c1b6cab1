"""Sentiment analysis for a small set of books selected by title or id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, struct, when, zeroifnull

from inkmill import views
from inkmill.functions.text import section_index, words
from inkmill.operators.dictionaries import label_weights, method_weights
from inkmill.operators.joins import null_safe_join, build_pushdown_filter
from inkmill.operators.lines import number_lines
from inkmill.operators.reshape import stack
from inkmill.operators.sentiment import SECTION_LINES, look_up
from inkmill.operators.sizing import broadcast_if_small
from inkmill.sources.library import Library
from inkmill.sources.outputs import Release, new_release
from inkmill.sources.scratch import materialize

_NET_SENTIMENT_COLUMNS = {
    "net_polarity": "polarity",
    "net_emotion": "emotion",
    "net_score": "scores",
}


def study_chosen_books(
    library: Library,
    output: str,
    titles: str | Sequence[str] | None = None,
    work_ids: int | Sequence[int] | None = None,
    section_lines: int = SECTION_LINES,
) -> Release:
    """Score the sentiment of the requested books, defaulting to those on the reading lists.

    Reads only those books' lines. Writes ``sections`` scored with three lexicons, ``joy_words``,
    and ``not_found``, which lists the requested titles and ids that match no lines.
    """
    requests = _build_book_requests(library, titles, work_ids)
    by_title = requests.join(library.catalog("title").toDF("chosen", "title"), "title")
    by_id = requests.dropna(subset="work_id").withColumn("chosen", col("work_id"))
    resolved = materialize(stack([by_id, by_title]))
    works = resolved.select(col("chosen").alias("work_id")).distinct()
    lines = library.lines().filter(build_pushdown_filter(works, "work_id"))
    tokens = number_lines(
        lines.join(broadcast_if_small(works), "work_id", "left_semi")
    ).select(
        "work_id",
        section_index("linenumber", section_lines).alias("index"),
        explode_outer(words("text")).alias("word"),
    )
    net_sentiment_aggs = [F.sum(name).alias(name) for name in _NET_SENTIMENT_COLUMNS]
    joy = col("joy")
    counts = materialize(
        look_up(tokens, _weights(library), "left")
        .groupBy("work_id", "index", when(joy > 0, col("word")).alias("word"))
        .agg(*net_sentiment_aggs, F.sum(joy).alias("joy"))
    )
    sections = counts.groupBy("work_id", "index").agg(
        *net_sentiment_aggs,
        zeroifnull(F.sum(joy)).alias("joy"),
        F.min(when(joy > 0, struct(-joy, "word")))["word"].alias("joy_word"),
    )
    joy_words = (
        counts.filter(joy > 0).groupBy("work_id", "word").agg(F.sum(joy).alias("n"))
    )
    found = resolved.join(
        counts.select("work_id").distinct().toDF("chosen"), "chosen", "left_semi"
    )
    not_found = null_safe_join(requests, found, ["work_id", "title"], "left_anti")
    with new_release(library.spark, output) as release:
        release.write_all(
            {"sections": sections, "joy_words": joy_words, "not_found": not_found}
        )
    return release


def _build_book_requests(
    library: Library,
    titles: str | Sequence[str] | None,
    work_ids: int | Sequence[int] | None,
) -> DataFrame:
    """Return distinct ``work_id, title`` rows, each with exactly one non-null column."""
    if titles is None and work_ids is None:
        requests = library.table("reading_lists")
    else:
        titles = [titles] if isinstance(titles, str) else titles or []
        work_ids = [work_ids] if isinstance(work_ids, int) else work_ids or []
        rows = [(work_id, None) for work_id in work_ids] + [
            (None, title) for title in titles
        ]
        requests = library.spark.createDataFrame(rows, "work_id bigint, title string")
    return stack(
        requests.select(column).dropna() for column in ("work_id", "title")
    ).distinct()


def _weights(library: Library) -> DataFrame:
    """Return each word's per-occurrence weight for each net sentiment and joy, or null if none."""
    joy_weights = label_weights(library.lexicon("emotion"), ["joy"])
    entries = stack([method_weights(views.sentiment_methods(library)), joy_weights])
    net_sentiment_aggs = (
        F.sum(when(col("method") == method, col("sentiment"))).alias(name)
        for name, method in _NET_SENTIMENT_COLUMNS.items()
    )
    return entries.groupBy("word").agg(*net_sentiment_aggs, F.sum("joy").alias("joy"))
