"""Streaming jobs over incoming book files: ``file_id, work_id, fetched_at, content``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkmill.jobs.editions import word_count_table
from inkmill.jobs.ingest import book_tables
from inkmill.operators.editions import failed_files
from inkmill.operators.tokens import tokenize_words
from inkmill.sources.outputs import StoredTable
from inkmill.streaming.runner import StreamJob
from inkmill.topics.imported import ImportedModel


def latest_edition_counts(
    files: DataFrame, stop_words: DataFrame, output: str
) -> StreamJob:
    """Maintain word counts for each work's latest edition, and quarantine failed deliveries."""
    counts = word_count_table(stop_words, f"{output}/word_counts")
    quarantine = book_tables(files.sparkSession, output)["quarantine"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(failed_files(batch), number=batch_id)
        counts.merge(batch, batch_id)

    return StreamJob(files, output, process_batch, counts.read)


def file_topic_shares(files: DataFrame, beta: DataFrame, output: str) -> StreamJob:
    """Append each incoming file's topic shares, using a stored ``topic, term, beta`` model."""
    model = ImportedModel(beta)
    schema = "file_id bigint, topic int, known_words bigint, share double"
    table = StoredTable(files.sparkSession, f"{output}/shares", schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(
            model.word_shares(tokenize_words(batch, "content"), ["file_id"]),
            number=batch_id,
        )

    return StreamJob(
        files.select("file_id", "content"), output, process_batch, table.read
    )
