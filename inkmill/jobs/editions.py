"""Incrementally updated corpus and word count tables that track each work's latest edition."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from inkmill.operators.editions import split_files_into_lines, select_latest_editions
from inkmill.operators.lines import deduplicate_lines
from inkmill.operators.reshape import stack
from inkmill.operators.sizing import broadcast_if_small
from inkmill.operators.tokens import tokenize_content_words, count_words
from inkmill.sources.library import Library
from inkmill.sources.outputs import StoredTable
from inkmill.sources.scratch import materialize

_EDITION_SCHEMA = "file_id bigint, fetched_at timestamp_ntz"


@dataclass(frozen=True)
class EditionTable:
    """A table computed by applying ``derive`` to each work's ``work_id, ord, text, file_id`` lines.

    One metadata row per work records the source edition; only that row has a ``fetched_at``.
    Derived rows and metadata are updated in a single write, so a work never mixes two editions.
    """

    table: StoredTable
    derive: Callable[[DataFrame], DataFrame]

    def start(self, lines: DataFrame) -> None:
        """Initialize the table from lines with ``fetched_at``. No-op if already initialized."""
        editions = lines.groupBy("work_id").agg(F.max("fetched_at").alias("fetched_at"))
        null_file_id = lit(None).cast("bigint")
        deduplicated = deduplicate_lines(lines.drop("fetched_at")).withColumn(
            "file_id", null_file_id
        )
        self.table.write(stack([self.derive(deduplicated), editions]), number=0)

    def merge(self, files: DataFrame, version: int | None = None) -> None:
        """Upsert the works that have a newer file, leaving all other works unchanged."""
        current_editions = self.table.read_matching(files, "work_id").filter(
            col("fetched_at").isNotNull()
        )
        new_editions = materialize(select_latest_editions(files, current_editions))
        if new_editions.isEmpty():
            return
        file_ids = broadcast_if_small(new_editions.select("file_id"))
        new_files = files.select("file_id", "work_id", "content").join(
            file_ids, "file_id", "left_semi"
        )
        self.table.write(
            stack([self.derive(split_files_into_lines(new_files)), new_editions]),
            number=version,
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the derived rows at the latest version or at ``as_of``; 0 is the initial load."""
        return (
            self.table.read(as_of).filter(col("fetched_at").isNull()).drop("fetched_at")
        )


def corpus_table(spark: SparkSession, path: str) -> EditionTable:
    """Return the table of lines from each work's latest edition."""
    schema = f"work_id bigint, ord bigint, text string, {_EDITION_SCHEMA}"
    return EditionTable(
        StoredTable(spark, path, schema, ["work_id"]), lambda lines: lines
    )


def word_count_table(stop_words: DataFrame, path: str) -> EditionTable:
    """Return the table of word counts for each work's latest edition, excluding stop words."""
    schema = f"work_id bigint, word string, n bigint, {_EDITION_SCHEMA}"
    return EditionTable(
        StoredTable(stop_words.sparkSession, path, schema, ["work_id"]),
        lambda lines: count_words(
            tokenize_content_words(lines, stop_words), ["work_id", "file_id"]
        ),
    )


def update_corpus(library: Library, output: str) -> DataFrame:
    """Upsert new editions into the corpus in ``output``, and return its lines.

    The first run initializes the corpus from the library's ``book_lines``.
    """
    corpus = corpus_table(library.spark, output)
    corpus.start(library.table("book_lines"))
    corpus.merge(library.table("book_files"))
    return corpus.read()


def update_word_counts(library: Library, output: str) -> DataFrame:
    """Recompute word counts for works with a new edition, and return word totals before and after.

    The first run initializes the counts in ``output`` from the library's ``book_lines``.
    """
    counts = word_count_table(library.table("stop_words"), output)
    counts.start(library.table("book_lines"))
    counts_before = counts.read().withColumnRenamed("n", "n_before")
    counts.merge(library.table("book_files"))
    combined = stack([counts_before, counts.read().withColumnRenamed("n", "n_after")])
    totals = (
        zeroifnull(F.sum(column)).alias(column) for column in ("n_before", "n_after")
    )
    return combined.groupBy("word").agg(*totals)
