"""Incrementally maintain each work's sections or chapters as lines arrive out of order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from inkmill.operators.joins import null_safe_join
from inkmill.operators.sizing import broadcast_if_small
from inkmill.sources.outputs import StoredTable
from inkmill.sources.scratch import materialize


@dataclass(frozen=True)
class SegmentStore:
    """A ``table`` of consecutive line ranges (segments) and a ``ledger`` of ``describe`` output.

    Each segment has an index in the ``counter`` column and starts at ``first_ord``. New lines
    don't affect preceding segments, so a work is recomputed only from the segment containing its
    earliest new line. ``cut`` receives the ledger rows from that point on, with that segment's
    index in ``resumed``, or 0 when the whole work is recomputed.
    """

    ledger: StoredTable
    table: StoredTable
    counter: str
    describe: Callable[[DataFrame], DataFrame]
    cut: Callable[[DataFrame], DataFrame]

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Append a batch and recompute affected segments. Deduplication is left to ``cut``."""
        entries = self.describe(lines).sortWithinPartitions("work_id", "ord")
        self.ledger.write(entries, number=batch_id)
        min_ords = materialize(
            lines.groupBy("work_id").agg(F.min("ord").alias("earliest"))
        )
        segments = self.table.read_matching(min_ords, "work_id")
        resume_df = materialize(self._resume_points(segments, min_ords))
        start_ords = resume_df.withColumnRenamed("first_ord", "ord")
        ledger_df = self.ledger.read_matching(start_ords, "work_id", since="ord")
        affected = null_safe_join(ledger_df, broadcast_if_small(resume_df), ["work_id"])
        affected = affected.filter(
            col("first_ord").isNull() | (col("ord") >= col("first_ord"))
        )
        # Lines are append-only, so only segment 0 can disappear, when front matter gains a heading.
        to_clear = resume_df.filter(col("resumed") == 0).withColumnRenamed(
            "resumed", self.counter
        )
        self.table.write(
            self.cut(affected.drop("first_ord")), clear=to_clear, number=batch_id
        )

    def _resume_points(self, segments: DataFrame, min_ords: DataFrame) -> DataFrame:
        return (
            null_safe_join(segments, broadcast_if_small(min_ords), ["work_id"])
            .filter(col("first_ord") < col("earliest"))
            .unionByName(min_ords, allowMissingColumns=True)
            .groupBy("work_id")
            .agg(
                zeroifnull(F.max(self.counter)).alias("resumed"),
                F.max("first_ord").alias("first_ord"),
            )
        )
