"""Check correlation tests and box plot statistics against textbook values and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from inkmill.operators import frequency
from inkmill.operators.statistics import box_outliers, box_statistics, pearson_test
from inkmill.plans.frequency import AUTHOR_CORRELATION_SQL, author_correlation
from tests.helpers import rows, run_sql, sample_library_path, table_rows


def run_pearson_test(spark, pairs):
    floats = [
        tuple(None if value is None else float(value) for value in pair)
        for pair in pairs
    ]
    df = spark.createDataFrame(floats, "x double, y double")
    return tuple(pearson_test(df, "x", "y").first())


def test_pearson_matches_known_values(spark):
    pairs = [(1, 2), (2, 1), (3, 4), (4, 3), (5, 5), (6, None), (None, 1)]
    expected = (5, 0.8, 2.309401, 3, 0.104088, -0.279640, 0.986196)
    assert run_pearson_test(spark, pairs) == pytest.approx(expected, abs=1e-6)


def test_three_pairs_give_cauchy_p_value_and_no_confidence_interval(spark):
    _, _, t, _, p_value, low, high = run_pearson_test(spark, [(1, 1), (2, 5), (3, 4)])
    assert p_value == pytest.approx(1 - 2 * math.atan(t) / math.pi)
    assert low is high is None


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([], (0, None, None, None, None, None, None)),
        ([(1, 2), (2, 3)], (2, None, None, None, None, None, None)),
        ([(0.1, y) for y in range(50)], (50, None, None, 48, None, None, None)),
        ([(x, x / 3) for x in (1, 2, 7)], (3, 1, None, 1, 0, None, None)),
        ([(x, -x / 7) for x in range(9)], (9, -1, None, 7, 0, -1, -1)),
        ([(1, 1), (2, 2), (3, 1)], (3, 0, 0, 1, 1, None, None)),
    ],
    ids=[
        "none",
        "too few",
        "constant",
        "perfect",
        "perfect with interval",
        "unrelated",
    ],
)
def test_degenerate_correlations(spark, pairs, expected):
    assert run_pearson_test(spark, pairs) == expected


def test_tiny_p_values_keep_their_precision(spark):
    folder = sample_library_path("sf0.01")
    reference_sql = f"SELECT author, if(p_value < 1e-300, 0, p_value) FROM ({AUTHOR_CORRELATION_SQL})"
    expected = dict(table_rows(run_sql(folder, reference_sql).drop_null()))
    assert any(0 < p_value < 1e-100 for p_value in expected.values())
    actual = dict(
        rows(author_correlation(spark, folder).select("author", "p_value").dropna())
    )
    assert actual == pytest.approx(expected, rel=1e-8, abs=0)


def test_p_value_underflows_to_zero(spark):
    _, r, _, _, p_value, _, _ = run_pearson_test(
        spark, [(x, x + x % 7) for x in range(5000)]
    )
    assert r < 1 and p_value == 0


def test_box_statistics_match_known_values(spark):
    values = [("g", x) for x in (1, 2, 3, 4, 5, 100, None)]
    df = spark.createDataFrame(values, "group string, x bigint")
    assert rows(box_statistics(df, "x", ["group"])) == [
        ("g", 6, 2.25, 3.5, 4.75, 1, 5, 1)
    ]
    assert rows(box_outliers(df, "x", ["group"])) == [("g", 100, "high")]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values = [("g", x) for x in (-1, 2, 3, 4, 7)] + [("lone", 9)]
    df = spark.createDataFrame(values, "group string, x int")
    assert box_outliers(df, "x", ["group"]).isEmpty()


def test_quartiles_match_numpy_when_group_spans_partitions(spark, nothing_is_small):
    rng = np.random.default_rng(0)
    groups = {size: rng.lognormal(size=size) for size in (1, 2, 3, 4, 5000)}
    values = [(size, float(x)) for size, sample in groups.items() for x in sample]
    stats = box_statistics(
        spark.createDataFrame(values, "size int, x double"), "x", ["size"]
    )
    for size, *quartiles in rows(stats, "n", "q1", "median", "q3"):
        assert quartiles == pytest.approx(np.quantile(groups[size], [0.25, 0.5, 0.75]))


def test_frequency_comparisons_support_many_groups(spark):
    counts = spark.range(1001).selectExpr(
        "string(id) AS shelf", "explode(array(1L, 2L, 3L)) AS n"
    )
    counts = counts.selectExpr(
        "shelf", "string(n) AS word", "if(shelf = '7', 4 - n, n) AS n"
    )
    correlation_counts = (
        frequency.correlation_matrix(counts, "shelf").groupBy("r").count()
    )
    assert dict(rows(correlation_counts)) == {-1: 1000, 1: 1000 * 999 // 2}
    assert frequency.compare_frequencies(counts, "shelf", "0").count() == 3000
    work_counts = counts.filter("shelf = '7'").withColumnRenamed("shelf", "work")
    assert rows(
        frequency.find_most_correlated_group(work_counts, "work", counts, "shelf")
    ) == [("7", "7", 3, 1.0)]
