"""Run streaming queries that apply each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A stream with a micro-batch handler (``apply``) and a result reader (``read``).

    Checkpoints are stored under ``output``, so a job with the same path resumes where the last one
    stopped. Spark then replays the unfinished batch with the same batch ID; ``apply`` passes that
    ID to its tables, which skip writes that are already committed.
    """

    rows: DataFrame
    output: str
    apply: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.rows.writeStream.foreachBatch(self.apply)
        writer = writer.option("checkpointLocation", f"{self.output}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
