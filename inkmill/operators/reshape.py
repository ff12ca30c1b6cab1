"""Reshape long DataFrames into wide or nested ones, and union DataFrames by column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from inkmill.functions.keys import topic_label


def pivot_sum(
    df: DataFrame,
    key: str,
    value: str,
    labels: Sequence[str],
    fill: float | None = None,
) -> DataFrame:
    """Pivot on ``key``, producing one column per label with the sum of ``value``.

    All other columns form the grouping key. Missing cells are null, or ``fill`` if given. Labels
    are explicit, so the schema doesn't depend on the data and one aggregation suffices.
    """
    group_columns = [column for column in df.columns if column not in (key, value)]
    aggregations = (
        coalesce(F.sum(when(col(key) == label, col(value))), lit(fill)).alias(label)
        for label in labels
    )
    return df.groupBy(*group_columns).agg(*aggregations)


def pivot_topics(df: DataFrame, value: str, topics: Sequence[int]) -> DataFrame:
    """Pivot the ``topic`` column into ``topic1``, ``topic2`` and so on."""
    selected = df.filter(col("topic").isin(*topics)).withColumn(
        "topic", topic_label("topic")
    )
    return pivot_sum(selected, "topic", value, [f"topic{topic}" for topic in topics])


def collect_sorted_arrays(
    df: DataFrame, by: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Collect each group into parallel arrays, sorted by the first of ``columns``.

    Groups must be of bounded size. ``columns`` maps each array name to its source column. The
    input is repartitioned first because a group's rows are spread across many tasks, so partial
    aggregation would only build single-element lists.
    """
    entry = struct(*(col(column).alias(name) for name, column in columns.items()))
    entries = sort_array(collect_list(entry)).alias("entries")
    aggregated = df.repartition(*by).groupBy(*by).agg(entries)
    return aggregated.select(*by, *(f"entries.{name}" for name in columns))


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
