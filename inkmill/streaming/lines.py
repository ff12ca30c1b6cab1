"""Streaming jobs that handle out-of-order, arbitrarily late and duplicate book lines.

Each takes a stream of ``work_id, ord, text, fetched_at`` and returns a ``StreamJob``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from inkmill.functions.text import is_heading, section_index, words
from inkmill.operators.dictionaries import POLARITIES, label_weights, net_sentiment
from inkmill.operators.lines import (
    annotate_lines,
    join_catalog,
    number_lines,
    deduplicate_lines,
)
from inkmill.operators.sentiment import SECTION_LINES, look_up
from inkmill.operators.tokens import (
    remove_stop_words,
    sum_partial_counts,
    partial_word_counts,
)
from inkmill.sources.outputs import StoredTable
from inkmill.streaming.runner import StreamJob
from inkmill.streaming.stretches import SegmentStore
from inkmill.streaming.totals import SEEN_KEY, SEEN_SCHEMA, RunningTotals

_LINE_COLUMNS = ["work_id", "ord", "text"]
_POLARITY_COUNTS_SCHEMA = "negative bigint, positive bigint"


def shelf_word_counts(
    lines: DataFrame, works: DataFrame, stop_words: DataFrame, output: str
) -> StreamJob:
    """Maintain ``shelf, word, n`` counts. Works without a shelf are grouped under null."""
    schema = "shelf string, word string, n bigint"
    table = StoredTable(
        lines.sparkSession, f"{output}/word_counts", schema, ["shelf", "word"]
    )

    def count_words(new_lines: DataFrame) -> DataFrame:
        with_shelf = join_catalog(new_lines, works.select("work_id", "shelf"), "left")
        partial_counts = remove_stop_words(
            partial_word_counts(with_shelf, ["shelf"]), stop_words
        )
        return sum_partial_counts(partial_counts, ["shelf"])

    return _build_totals_job(lines.select(*_LINE_COLUMNS), output, table, count_words)


def daily_sentiment(lines: DataFrame, lexicon: DataFrame, output: str) -> StreamJob:
    """Maintain the line count and sentiment per ``fetch_day``, including past days."""
    schema = (
        f"fetch_day date, lines bigint, {_POLARITY_COUNTS_SCHEMA}, sentiment bigint"
    )
    table = StoredTable(lines.sparkSession, f"{output}/days", schema, ["fetch_day"])

    def aggregate_by_day(new_lines: DataFrame) -> DataFrame:
        return (
            _label_words(deduplicate_lines(new_lines), lexicon)
            .groupBy(col("fetched_at").cast("date").alias("fetch_day"))
            .agg(count_if(zeroifnull("place") == 0).alias("lines"), *_polarity_sums())
            .withColumn("sentiment", net_sentiment())
        )

    return _build_totals_job(lines, output, table, aggregate_by_day)


def sentiment_sections(
    lines: DataFrame,
    lexicon: DataFrame,
    output: str,
    section_lines: int = SECTION_LINES,
) -> StreamJob:
    """Maintain each work's sentiment by section. A late line shifts all subsequent sections."""
    spark = lines.sparkSession
    ledger = StoredTable(
        spark,
        f"{output}/lines",
        f"work_id bigint, ord bigint, {_POLARITY_COUNTS_SCHEMA}",
    )
    schema = (
        f"work_id bigint, index bigint, first_ord bigint, {_POLARITY_COUNTS_SCHEMA}"
    )
    table = StoredTable(spark, f"{output}/sections", schema, ["work_id", "index"])

    def build_sections(affected_lines: DataFrame) -> DataFrame:
        line_offset = greatest(col("resumed") * section_lines - 1, lit(0))
        return (
            number_lines(affected_lines)
            .withColumn("linenumber", line_offset + col("linenumber"))
            .groupBy(
                "work_id", section_index("linenumber", section_lines).alias("index")
            )
            .agg(F.min("ord").alias("first_ord"), *_polarity_sums())
        )

    def count_labels(batch_df: DataFrame) -> DataFrame:
        labelled = _label_words(deduplicate_lines(batch_df), lexicon)
        return labelled.groupBy("work_id", "ord").agg(*_polarity_sums())

    def read_sections() -> DataFrame:
        scored = table.read().filter(col("negative") + col("positive") > 0)
        return scored.withColumn("sentiment", net_sentiment())

    section_store = SegmentStore(ledger, table, "index", count_labels, build_sections)
    return StreamJob(
        lines.select(*_LINE_COLUMNS), output, section_store.add, read_sections
    )


def chapter_index(lines: DataFrame, output: str) -> StreamJob:
    """Maintain each work's table of contents. A late heading renumbers subsequent chapters."""
    spark = lines.sparkSession
    ledger = StoredTable(
        spark, f"{output}/lines", "work_id bigint, ord bigint, text string"
    )
    schema = (
        "work_id bigint, chapter bigint, heading string,"
        " first_ord bigint, last_ord bigint, lines bigint"
    )
    table = StoredTable(spark, f"{output}/chapters", schema, ["work_id", "chapter"])

    def build_chapters(affected_lines: DataFrame) -> DataFrame:
        chapter_offset = greatest(col("resumed") - 1, lit(0))
        return (
            annotate_lines(affected_lines)
            .groupBy("work_id", (chapter_offset + col("chapter")).alias("chapter"))
            .agg(
                F.max("text").alias("heading"),
                F.min("ord").alias("first_ord"),
                F.max("ord").alias("last_ord"),
                count("*").alias("lines"),
            )
        )

    def nullify_body_text(batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn("text", when(is_heading("text"), col("text")))

    chapter_store = SegmentStore(
        ledger, table, "chapter", nullify_body_text, build_chapters
    )
    return StreamJob(
        lines.select(*_LINE_COLUMNS), output, chapter_store.add, table.read
    )


def _build_totals_job(
    lines: DataFrame,
    output: str,
    table: StoredTable,
    count_fn: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    seen_lines = StoredTable(
        lines.sparkSession, f"{output}/seen_lines", SEEN_SCHEMA, SEEN_KEY
    )
    return StreamJob(
        lines, output, RunningTotals(table, seen_lines, count_fn).add, table.read
    )


def _label_words(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Explode into words with ``place`` and label counts; a line without words keeps one row."""
    tokens = lines.select("*", posexplode_outer(words("text")).alias("place", "word"))
    return look_up(tokens.drop("text"), label_weights(lexicon), "left")


def _polarity_sums() -> list[Column]:
    return [zeroifnull(F.sum(label)).alias(label) for label in POLARITIES]
