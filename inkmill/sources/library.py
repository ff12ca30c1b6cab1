"""The input tables of a digital library, read with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inkmill.sources.bucketed import read_bucketed
from inkmill.sources.outputs import latest_release

SCHEMAS = {
    "works": "work_id bigint, title string, author string, shelf string",
    "book_lines": "work_id bigint, ord bigint, text string, fetched_at timestamp_ntz",
    "book_files": "file_id bigint, work_id bigint, fetched_at timestamp_ntz, content string",
    "reading_lists": "list_id bigint, work_id bigint, title string",
    "documents": "doc_id bigint, text string, lang string, source string",
    "stop_words": "word string, lexicon string",
    "sentiment_words": "word string, sentiment string, lexicon string",
    "word_scores": "word string, score int",
    "lexicon_files": "upload_id bigint, kind string, content string",
    "news_terms": "document bigint, term string, n bigint",
    "model_terms": "topic int, term string, beta double",
    "study_shares": "study_id bigint, document string, topic int, gamma double",
}

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Library:
    """An input directory in which each table is a file or directory named ``<table>.parquet``.

    ``corpus`` optionally points to the output of ``jobs.ingest.bucket_corpus``. Lines are then read
    from the snapshot taken when that job ran, and analyses don't need to shuffle them.
    """

    spark: SparkSession
    folder: str
    corpus: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream of its existing files and any that are added later."""
        # With the default maxFileAge, the stream would skip late files that have old timestamps.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        # The file stream source rejects a single file's path, but accepts a glob that matches it.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(pattern)
        )

    def lines(self) -> DataFrame:
        """Read the corpus as ``work_id, ord, text``. It may contain duplicate lines."""
        if self.corpus:
            return self.bucketed_lines().select("work_id", "block", "ord", "text")
        return self.table("book_lines").drop("fetched_at")

    def bucketed_lines(self) -> DataFrame:
        """Read the deduplicated, bucketed corpus with ``block``, ``linenumber`` and ``chapter``."""
        return read_bucketed(latest_release(self.spark, self.corpus), "lines")

    def catalog(self, attribute: str) -> DataFrame:
        """Return ``work_id`` and one attribute, such as ``author``, where it is not null."""
        return (
            self.table("works")
            .select("work_id", attribute)
            .filter(col(attribute).isNotNull())
        )

    def lexicon(self, name: str) -> DataFrame:
        """Read one labelled lexicon as ``word, sentiment``."""
        return (
            self.table("sentiment_words").filter(col("lexicon") == name).drop("lexicon")
        )


def create_line_table(
    spark: SparkSession, lines: Sequence[str | None], work_id: int = 1
) -> DataFrame:
    """Create a line table from a short in-memory text, such as a poem, to try out the operators."""
    rows = [(work_id, position, text) for position, text in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "work_id bigint, ord bigint, text string")
