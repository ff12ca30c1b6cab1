"""Proportions, correlation tests and box-plot statistics per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atanh,
    ceil,
    col,
    count,
    floor,
    lit,
    regr_count,
    sqrt,
    tanh,
    try_divide,
    when,
)

from inkmill.functions.numeric import correlation, correlation_p_value
from inkmill.operators.joins import null_safe_join
from inkmill.operators.ordering import number_rows
from inkmill.operators.sizing import broadcast_if_small

# The z-score of a 95% confidence interval, and the maximum whisker length in interquartile ranges.
Z_SCORE_95 = 1.959964
WHISKER_IQR_MULTIPLIER = 1.5

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def with_group_proportions(
    counts: DataFrame, by: Sequence[str], count_col: str = "n", stored: bool = False
) -> DataFrame:
    """Add ``proportion``: each row's count divided by its group's total.

    If the counts are materialized (``stored``), sizing the totals is cheap, so they are broadcast
    when small enough.
    """
    totals = counts.groupBy(*by).agg(F.sum(count_col).alias("_total"))
    totals = broadcast_if_small(totals) if stored else totals
    proportions = null_safe_join(counts, totals, by).withColumn(
        "proportion", try_divide(count_col, "_total")
    )
    return proportions.drop("_total")


def pearson_test(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Run a Pearson correlation test per group, over rows where both columns are non-null.

    Returns ``n, r, t, df, p_value`` and the 95% confidence interval ``conf_low, conf_high``. The
    test needs at least three pairs and the interval four. A perfect correlation has no finite ``t``.
    """
    n, r = col("n"), col("r")
    dof = when(n >= 3, n - 2)
    margin = when(n >= 4, try_divide(lit(Z_SCORE_95), sqrt(n - 3)))
    correlations = df.groupBy(*by).agg(
        regr_count(y, x).alias("n"), correlation(x, y).alias("r")
    )
    return correlations.withColumns(
        {
            "t": r * sqrt(try_divide(dof, (1 - r) * (1 + r))),
            "df": dof,
            "p_value": correlation_p_value(r, dof),
            "conf_low": tanh(atanh(r) - margin),
            "conf_high": tanh(atanh(r) + margin),
        }
    )


def box_statistics(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, exact quartiles, both whisker ends and the ``outliers`` count per group."""
    inlier_value = when(col("side").isNull(), col(value_col))
    return (
        _with_quartiles(df, value_col, by)
        .groupBy(*by, "_n", *QUARTILES)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            count("side").alias("outliers"),
        )
        .withColumnRenamed("_n", "n")
    )


def box_outliers(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return the rows outside their group's whiskers, with ``side`` set to low or high."""
    flagged = _with_quartiles(df, value_col, by)
    return flagged.filter(col("side").isNotNull()).select(*df.columns, "side")


def _with_quartiles(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Add group quartiles and the outlier ``side`` to rows with a non-null value.

    Quartiles are computed from row numbers because ``percentile`` would hold a group in memory.
    """
    tiebreakers = [column for column in df.columns if column not in (*by, value_col)]
    non_null = df.filter(col(value_col).isNotNull())
    ranked = number_rows(non_null, [value_col, *tiebreakers], "_place", by, size="_n")
    quartiles = ranked.groupBy(*by, "_n").agg(
        *(_quantile(value_col, p).alias(name) for name, p in QUARTILES.items())
    )
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    side = when(col(value_col) < col("q1") - max_whisker_length, "low")
    side = side.when(col(value_col) > col("q3") + max_whisker_length, "high")
    return null_safe_join(ranked, quartiles, [*by, "_n"]).withColumn("side", side)


def _quantile(value_col: str, p: float) -> Column:
    rank = (col("_n") - 1) * p + 1
    lower = F.max(when(col("_place") == floor(rank), col(value_col)))
    upper = F.max(when(col("_place") == ceil(rank), col(value_col)))
    return lower + (upper - lower) * (rank - floor(rank))
