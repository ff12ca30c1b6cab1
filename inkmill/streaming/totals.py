"""Running totals over a stream of lines, deduplicated so that each line counts once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, shiftright, zeroifnull

from inkmill.operators.joins import null_safe_join
from inkmill.operators.reshape import stack
from inkmill.operators.sizing import broadcast_if_small
from inkmill.sources.outputs import StoredTable
from inkmill.sources.scratch import materialize

SEEN_SCHEMA = "work_id bigint, run bigint, bits bigint"
SEEN_KEY = ["work_id", "run"]

# Each 64-bit bitmap tracks which of 2**6 consecutive lines have arrived.
_RUN_BITS = 6


@dataclass(frozen=True)
class RunningTotals:
    """A ``table`` of sums by key, with deduplication state stored in ``seen``.

    Lines can be arbitrarily late, so state never expires. ``dropDuplicates`` would store and look
    up a state row per line; ``seen`` stores one bit. ``count`` receives the lines not seen in
    earlier batches, deduplicates them, and returns the table's key columns and the deltas to add.
    """

    table: StoredTable
    seen: StoredTable
    count: Callable[[DataFrame], DataFrame]

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Count new lines before marking them as seen, so a failure in between loses no data."""
        bit_mask = expr(f"shiftleft(1L, int(pmod(ord, {1 << _RUN_BITS})))")
        with_bits = lines.withColumns(
            {"run": shiftright("ord", _RUN_BITS), "bits": bit_mask}
        )
        seen_df = _merge_bitmaps(
            self.seen.read_matching(with_bits, "work_id", since="run")
        )
        seen_df = seen_df.toDF(*SEEN_KEY, "seen_bits")
        seen_bits = zeroifnull("seen_bits")
        is_new = seen_bits.bitwiseAND(col("bits")) == 0
        new_df = null_safe_join(with_bits, seen_df, SEEN_KEY, "left").filter(is_new)
        self.table.write(
            self.new_totals(self.count(new_df.select(*lines.columns))), number=batch_id
        )
        bitmaps = null_safe_join(_merge_bitmaps(with_bits), seen_df, SEEN_KEY, "left")
        self.seen.write(
            bitmaps.withColumn("bits", seen_bits.bitwiseOR(col("bits"))),
            number=batch_id,
        )

    def new_totals(self, deltas: DataFrame) -> DataFrame:
        """Return updated totals for the keys in ``deltas``. Small batches shuffle no other keys."""
        key_cols, deltas = self.table.key, materialize(deltas)
        sums = [
            F.sum(column).alias(column)
            for column in deltas.columns
            if column not in key_cols
        ]
        keys_df = broadcast_if_small(deltas.select(*key_cols))
        current_totals = null_safe_join(
            self.table.read(), keys_df, key_cols, "left_semi"
        )
        return stack([current_totals, deltas]).groupBy(*key_cols).agg(*sums)


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*SEEN_KEY).agg(bit_or("bits").alias("bits"))
