"""Check row numbering, ranking and running totals against in-memory reference results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, desc

from inkmill.operators.joins import null_safe_join
from inkmill.operators.ordering import (
    last_before,
    number_rows,
    spans,
    exclusive_prefix_sums,
)
from inkmill.operators.ranking import (
    assign_chart_levels,
    rank_counts,
    rank_values,
    top_n_by_count,
    top_n,
)
from inkmill.operators.reshape import pivot_sum
from tests.helpers import sort_rows, rows


@pytest.fixture(scope="module")
def weighted():
    """Skewed ``(group, name, weight)`` rows, including a hot key and a null key."""
    rng = random.Random(1)
    return [
        (rng.choice(["hot", "hot", "a", "b", None]), name, int(rng.paretovariate(1)))
        for name in range(600)
    ]


@pytest.fixture
def frame(spark, weighted):
    return spark.createDataFrame(weighted, "group string, name bigint, weight bigint")


def reference_rank(weighted):
    return sort_rows(
        (
            group,
            name,
            weight,
            1 + sum(g == group and w > weight for g, _, w in weighted),
        )
        for group, name, weight in weighted
    )


@pytest.mark.parametrize("rank", [rank_counts, rank_values])
def test_ranks_match_reference(frame, weighted, rank, nothing_is_small):
    assert rows(rank(frame, "weight", ["group"])) == reference_rank(weighted)


def test_top_n_keeps_ties(frame, weighted):
    expected = [row for row in reference_rank(weighted) if row[-1] <= 20]
    assert len(expected) > 4 * 20
    assert rows(top_n(frame, 20, "weight", ["group"], rank="rank")) == expected


@pytest.mark.parametrize("n", [1, 20])
def test_top_n_by_count_keeps_ties_across_buckets(frame, weighted, n, at_both_sizes):
    expected = [row[:-1] for row in reference_rank(weighted) if row[-1] <= n]
    assert (
        rows(top_n_by_count(frame, n, "weight", ["group"], col("name") % 7)) == expected
    )


def test_top_n_excludes_null_weights(spark):
    weights_df = spark.createDataFrame(
        [(1, None), (2, None), (2, 0.5)], "group int, weight double"
    )
    assert rows(top_n(weights_df, 2, "weight", ["group"])) == [(2, 0.5)]


def test_number_rows_across_partitions(frame, weighted, nothing_is_small):
    numbered_df = number_rows(frame, [desc("weight"), "name"], "place", size="rows")
    expected = sorted(weighted, key=lambda row: (-row[2], row[1]))
    assert rows(numbered_df, "place", "name", "rows") == [
        (row_number, name, 600)
        for row_number, (_, name, _) in enumerate(expected, start=1)
    ]


def test_number_rows_within_groups(frame, weighted, nothing_is_small):
    numbered_df = number_rows(frame, ["name"], "place", by=["group"], size="rows")
    groups = [group for group, *_ in weighted]
    assert rows(numbered_df, "name", "place", "rows") == [
        (name, groups[: name + 1].count(group), groups.count(group))
        for group, name, _ in weighted
    ]


def test_chart_levels_are_ordered_by_mean_then_name(spark):
    bars = [("b", 0.1), ("b", 0.2), ("b", 0.3), ("a", 0.2), ("c", 0.2), ("d", 0.1)]
    levels_df = assign_chart_levels(
        spark.createDataFrame(bars, "bar string, x double"), "bar", "x"
    )
    assert rows(levels_df) == [("a", 2), ("b", 3), ("c", 4), ("d", 1)]


@pytest.mark.parametrize(
    "sizes", [(1, 2, 3, 4), (1, 2, 9, 15), (1, 2, 22, 30), (1, 2, 22, 43, 62)]
)
def test_prefix_scans_with_two_sort_columns(spark, sizes):
    rng = random.Random(2)
    positions = [sign * 2**bits + 1 for sign in (-1, 1) for bits in sizes]
    data = [
        (group, major, minor, rng.choice([None, None, 0, 1, 5]))
        for group in "ab"
        for major in sorted(positions)
        for minor in sorted(rng.sample(positions, 6))
    ]
    df = spark.createDataFrame(
        data, "group string, major bigint, minor bigint, n bigint"
    )
    preceding_values = [
        [n for g, _, _, n in data[:index] if g == row[0] and n is not None]
        for index, row in enumerate(data)
    ]
    order_spans = spans(df, ["major", "minor"])
    assert rows(exclusive_prefix_sums(df, ["group"], order_spans, ["n"])) == [
        (*row, sum(values)) for row, values in zip(data, preceding_values)
    ]
    assert rows(last_before(df, ["group"], order_spans, "n")) == [
        (*row, values[-1] if values else None)
        for row, values in zip(data, preceding_values)
    ]


def test_null_safe_join_matches_null_keys(spark):
    df = spark.createDataFrame([(None, 1), ("a", 2)], "word string, n int")
    joined_df = null_safe_join(df, df.withColumnRenamed("n", "m"), ["word"])
    assert rows(joined_df) == [(None, 1, 1), ("a", 2, 2)]


def test_pivot_sum_creates_one_column_per_label(spark):
    data = [("w", "a.b", 2), ("v", "ë?", 1)]
    long_df = spark.createDataFrame(data, "word string, by string, n long")
    assert pivot_sum(long_df, "by", "n", ["a.b", "ë?", "c"]).columns == [
        "word",
        "a.b",
        "ë?",
        "c",
    ]
    assert rows(pivot_sum(long_df, "by", "n", ["a.b", "ë?"])) == [
        ("v", None, 1),
        ("w", 2, None),
    ]
    assert rows(pivot_sum(long_df, "by", "n", ["a.b", "c"], fill=0)) == [
        ("v", 0, 0),
        ("w", 2, 0),
    ]
