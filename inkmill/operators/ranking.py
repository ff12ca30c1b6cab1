"""Ranking, top-N selection and chart ordering. Tied rows share a rank and are kept together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    desc_nulls_last,
    format_string,
    isnotnull,
)

from inkmill.operators.joins import null_safe_join
from inkmill.operators.ordering import number_rows
from inkmill.operators.skew import SALT_COLUMN, SkewedKeys, broadcast_or_salted_join
from inkmill.sources.scratch import materialize

# Round means to this many significant digits so that summation order cannot break a tie.
_MEAN_DIGITS = 12


def top_n(
    frame: DataFrame,
    n: int,
    weight: Column | str,
    by: Sequence[str],
    rank: str | None = None,
) -> DataFrame:
    """Return each group's top ``n`` rows by weight, including ties, with an optional ``rank``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles only its top rows.
    """
    window = Window.partitionBy(*by).orderBy(desc_nulls_last(weight))
    ranked = frame.withColumn("_rank", F.rank().over(window)).filter(col("_rank") <= n)
    ranked = ranked.filter(isnotnull(weight))
    return ranked.withColumnRenamed("_rank", rank) if rank else ranked.drop("_rank")


def top_n_salted(
    frame: DataFrame,
    n: int,
    weight: Column | str,
    by: Sequence[str],
    rank: str | None = None,
) -> DataFrame:
    """Compute ``top_n`` for any weight type when a group can have arbitrarily many ties.

    Skewed groups are salted and the top rows of each salt bucket become candidates. Only their
    distinct weights are ranked, so tied rows never end up in one task. The input is read twice.
    """
    weighted = frame.withColumn(
        "_weight", col(weight) if isinstance(weight, str) else weight
    )
    salted = SkewedKeys.of(weighted, by).split(weighted)
    candidates = materialize(
        top_n(salted, n, "_weight", [*by, SALT_COLUMN]).drop(SALT_COLUMN)
    )
    ranks = _ranks(candidates, "_weight", by, "_rank").filter(col("_rank") <= n)
    ranked = broadcast_or_salted_join(candidates, materialize(ranks), [*by, "_weight"])
    rank_columns = [col("_rank").cast("int").alias(rank)] if rank else []
    return ranked.select(*frame.columns, *rank_columns)


def top_n_by_count(
    frame: DataFrame, n: int, count: str, by: Sequence[str], bucket: Column
) -> DataFrame:
    """Return the ``top_n`` rows by count when there may be too many ties for one task.

    The top rows of each ``bucket`` within a group are selected, then ranked by distinct count.
    """
    candidates = top_n(
        frame.withColumn("_part", bucket), n, count, [*by, "_part"]
    ).drop("_part")
    ranked = rank_counts(materialize(candidates), count, by)
    return ranked.filter(col("rank") <= n).select(*frame.columns)


def rank_counts(frame: DataFrame, count: str, by: Sequence[str]) -> DataFrame:
    """Add a ``rank`` column by descending count within each group.

    Only distinct counts are ranked; counts that sum to N have fewer than sqrt(2N) distinct values.
    """
    return null_safe_join(frame, _ranks(frame, count, by, "rank"), [*by, count])


def rank_values(frame: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add a ``rank`` column by descending value within each group, for mostly distinct values."""
    tiebreakers = [column for column in frame.columns if column not in (*by, value)]
    numbered = number_rows(frame, [desc(value), *tiebreakers], "_place", by)
    ranks = numbered.groupBy(*by, value).agg(F.min("_place").alias("rank"))
    return null_safe_join(numbered, ranks, [*by, value]).drop("_place")


def assign_chart_levels(
    frame: DataFrame, category: str, weight: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per category with its chart axis ``level``, by ascending mean weight."""
    mean = format_string(f"%.{_MEAN_DIGITS - 1}e", avg(weight).cast("double"))
    means = frame.groupBy(*within, category).agg(mean.try_cast("double").alias("_mean"))
    return number_rows(means, ["_mean", category], "level", within).drop("_mean")


def _ranks(frame: DataFrame, value: str, by: Sequence[str], name: str) -> DataFrame:
    """Return each group's distinct values with the rank shared by their rows."""
    value_counts = frame.groupBy(*by, value).agg(F.count("*").alias("_rows"))
    running_total = F.sum("_rows").over(Window.partitionBy(*by).orderBy(desc(value)))
    return value_counts.select(
        *by, value, (running_total - col("_rows") + 1).alias(name)
    )
