"""Row numbers and running totals for groups of any size.

A window function processes an entire group in one task. These operators split each group into
chunks of bounded size, process each chunk separately and propagate one summary row per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
    zeroifnull,
)

from inkmill.operators.joins import null_safe_join
from inkmill.sources.scratch import materialize

# A 64-bit position is split into up to three tiers to cap each window at this many narrow rows.
_MAX_WINDOW_ROWS = 1 << 22
_TIER_SHIFTS = (42, 21, 0)

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_ROW_BITS = 33

# A custom fold is recomputed for every row in a window, so its windows are capped at 2**6 rows.
_FOLD_BITS = 6

Combine = Callable[[Column, Column], Column]


class _Fold(NamedTuple):
    running: Callable[[str, WindowSpec], Column]
    combine: Combine


_SUM = _Fold(
    lambda column, window: F.sum(column).over(window),
    lambda acc, x: zeroifnull(acc) + zeroifnull(x),
)
_LAST = _Fold(
    lambda column, window: last(column, ignorenulls=True).over(window),
    lambda acc, x: coalesce(x, acc),
)


def exclusive_prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    order_spans: Mapping[str, int],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before``, the sum of each column over the preceding rows in the group.

    ``order_spans`` maps integer ordering columns to their ``spans``, which determine the number of
    tiers. The ordering and ``by`` columns must be non-null and together form a unique key.
    """
    scanned = _scan(df, by, order_spans, columns, _SUM)
    return scanned.fillna(0, [f"{column}_before" for column in columns])


def last_before(
    df: DataFrame, by: Sequence[str], order_spans: Mapping[str, int], column: str
) -> DataFrame:
    """Like ``exclusive_prefix_sums``, but take the last non-null value from the preceding rows."""
    return _scan(df, by, order_spans, [column], _LAST)


def exclusive_prefix_scan(
    df: DataFrame,
    by: Sequence[str],
    order_spans: Mapping[str, int],
    column: str,
    combine: Combine,
    max_group_size: int,
) -> DataFrame:
    """Like ``exclusive_prefix_sums``, but with any associative ``combine(earlier, later)`` function.

    No group may have more than ``max_group_size`` rows. The first row of each group gets null.
    """
    typed_null = lit(None).cast(df.schema[column].dataType.simpleString())

    def null_safe_combine(acc: Column, x: Column) -> Column:
        return when(acc.isNull(), x).when(x.isNull(), acc).otherwise(combine(acc, x))

    def fold_over_window(name: str, window: WindowSpec) -> Column:
        return aggregate(collect_list(name).over(window), typed_null, null_safe_combine)

    shifts = range(_FOLD_BITS, max(0, max_group_size - 1).bit_length(), _FOLD_BITS)
    tiers = {
        f"_tier_{shift}": shiftright("_rows_before", shift)
        for shift in reversed(shifts)
    }
    if tiers:
        indexed = exclusive_prefix_sums(
            df.withColumn("_rows", lit(1)), by, order_spans, ["_rows"]
        )
        df = indexed.withColumns(tiers).drop("_rows", "_rows_before")
    scanned = _scan_tier(
        df,
        by,
        list(tiers),
        list(order_spans),
        [column],
        _Fold(fold_over_window, null_safe_combine),
    )
    return scanned.drop(*tiers)


def spans(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the range (max minus min) of each integer column."""
    bounds = df.agg(
        *(array(F.min(column), F.max(column)) for column in columns)
    ).first()
    return {
        column: (high or 0) - (low or 0) for column, (low, high) in zip(columns, bounds)
    }


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group, and the group size in a column named ``size`` if given.

    The table is globally sorted and eagerly materialized, because range partition boundaries are
    sampled and could change on recomputation. Only one count per partition is collected.
    """
    ordered = df.orderBy(*by, *order_by).withColumn(
        "_id", monotonically_increasing_id()
    )
    ordered = materialize(ordered)
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    counts = dict(ordered.groupBy(partition_id).count().collect())
    partition_sizes = [
        counts.get(index, 0) for index in range(max(counts, default=0) + 1)
    ]
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(partition_sizes, initial=1)
    )
    local_index = col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    numbered = ordered.withColumn(
        output_col, expr(f"array({offsets_sql})")[partition_id] + local_index
    ).drop("_id")
    if by:
        group_stats = numbered.groupBy(*by).agg(
            F.min(output_col).alias("_first"), count("*").alias("_size")
        )
        numbered = null_safe_join(numbered, group_stats, by)
        numbered = numbered.withColumn(
            output_col, col(output_col) - col("_first") + 1
        ).drop("_first")
    else:
        numbered = numbered.withColumn(
            "_size", lit(sum(partition_sizes)).cast("bigint")
        )
    return numbered.withColumnRenamed("_size", size) if size else numbered.drop("_size")


def _scan(
    df: DataFrame,
    by: Sequence[str],
    order_spans: Mapping[str, int],
    columns: Sequence[str],
    fold: _Fold,
) -> DataFrame:
    # Non-nullable keys stop Spark from pushing a null filter into only one side of the joins
    # between tiers, so both sides keep the same subplan and it is computed once.
    tiers = {
        f"_{column}_{shift}": coalesce(shiftright(column, shift), lit(0))
        for column, span in order_spans.items()
        for shift in _TIER_SHIFTS
        if span >> shift or not shift
    }
    tiers.popitem()
    if math.prod(span + 1 for span in order_spans.values()) <= _MAX_WINDOW_ROWS:
        tiers = {}
    scanned = _scan_tier(
        df.withColumns(tiers), by, list(tiers), list(order_spans), columns, fold
    )
    return scanned.drop(*tiers)


def _scan_tier(
    df: DataFrame,
    by: Sequence[str],
    tiers: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    fold: _Fold,
) -> DataFrame:
    """Run a prefix scan per chunk, then recursively scan the chunk totals and combine the results."""
    chunk_key = [*by, *tiers]
    window = Window.partitionBy(*chunk_key).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = {column: f"{column}_before" for column in columns}
    scanned = df.withColumns(
        {prefix_cols[c]: fold.running(c, preceding_window) for c in columns}
    )
    if not tiers:
        return scanned
    chunk_totals = (
        scanned.withColumn("_next", lead(order_by[-1]).over(window))
        .filter(col("_next").isNull())
        .select(
            *chunk_key,
            *(fold.combine(col(prefix_cols[c]), col(c)).alias(c) for c in columns),
        )
    )
    carry_cols = {column: f"_{column}_carried" for column in columns}
    chunk_prefixes = _scan_tier(chunk_totals, by, tiers[:-1], tiers[-1:], columns, fold)
    chunk_prefixes = chunk_prefixes.select(
        *chunk_key, *(col(prefix_cols[c]).alias(carry_cols[c]) for c in columns)
    )
    return (
        scanned.join(chunk_prefixes.hint("merge"), chunk_key)
        .withColumns(
            {
                prefix_cols[c]: fold.combine(col(carry_cols[c]), col(prefix_cols[c]))
                for c in columns
            }
        )
        .drop(*carry_cols.values())
    )
