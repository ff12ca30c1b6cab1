"""Check that skewed keys are balanced without adaptive execution and results are unchanged."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, lit, pmod, when

from inkmill.operators import matrix, ranking
from inkmill.operators.skew import SALTS_PER_TASK, SkewedKeys, salted_join, tiled_join
from inkmill.sources.scratch import materialize
from tests.helpers import (
    FORCE_DISTRIBUTED_SETTINGS,
    sort_rows,
    rows,
    session_settings,
    partition_row_counts,
)

NUM_TASKS = 12


@pytest.fixture
def unaided(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
    }
    with session_settings(spark, {**FORCE_DISTRIBUTED_SETTINGS, **settings}):
        yield


def skewed_cells(spark):
    """Build matrix cells where one term has a third of the rows and the rest follow Zipf's law."""
    rank = floor(exp(pmod(F.hash("id"), lit(10_000)) / 1000))
    term = when(col("id") % 3 == 0, "the").otherwise(rank.cast("string")).alias("term")
    return spark.range(120_000).select(
        col("id").alias("document"), term, lit(1).alias("n")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how, unaided):
    rng = random.Random(0)
    keys = [
        ("hot", 1),
        (None, 1),
        ("hot", None),
        ("lost", 1),
        *((f"k{n}", n) for n in range(99)),
    ]
    facts = [
        (*key, n % 900)
        for n, key in enumerate(rng.choices(keys[:4] * 50 + keys, k=3000))
    ]
    lookup = [
        (*key, n) for n, key in enumerate(keys[:3] * 2 + keys[50:] + [("unused", 0)])
    ]
    matches = {key: [row[2:] for row in lookup if row[:2] == key] for key in keys}
    expected = {
        "inner": [fact + value for fact in facts for value in matches[fact[:2]]],
        "left": [
            fact + value for fact in facts for value in matches[fact[:2]] or [(None,)]
        ],
        "left_semi": [fact for fact in facts if matches[fact[:2]]],
        "left_anti": [fact for fact in facts if not matches[fact[:2]]],
    }
    left = spark.createDataFrame(facts, "a string, b int, n int")
    right = spark.createDataFrame(lookup, "a string, b int, value int")
    assert rows(salted_join(left, right, ["a", "b"], how)) == sort_rows(expected[how])


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        salted_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_skewed_key_count_is_bounded(spark, unaided):
    salt_counts = sorted(
        n for _, n in rows(SkewedKeys.of(skewed_cells(spark), ["term"]).sizes)
    )
    assert len(salt_counts) < 20 and salt_counts[-1] == pytest.approx(
        SALTS_PER_TASK * NUM_TASKS / 3, rel=0.1
    )


def test_index_cells_balances_partitions(spark, unaided):
    cells = skewed_cells(spark)
    terms = matrix.vocabulary(cells)
    mean_size = cells.count() / NUM_TASKS
    assert max(partition_row_counts(cells.join(terms, "term"))) > 4 * mean_size
    partition_sizes = partition_row_counts(matrix.index_cells(cells, terms))
    assert (
        sum(partition_sizes) == cells.count() and max(partition_sizes) < 1.5 * mean_size
    )


def test_tiled_join_balances_key_skewed_on_both_sides(spark, unaided):
    word = (
        when(col("id") < 1000, "the").otherwise(col("id").cast("string")).alias("word")
    )
    works = spark.range(1010).select(word, col("id").alias("work"))
    authors = spark.range(1005).select(word, col("id").alias("author"))
    pairs = tiled_join(works, authors, ["word"], tile_rows=40)
    partition_sizes = partition_row_counts(pairs)
    assert sum(partition_sizes) == pairs.distinct().count() == 1000 * 1000 + 5
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / NUM_TASKS


def test_top_n_salted_spreads_ties_across_partitions(spark, unaided, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    weight = when(col("document") == 0, 0.75).otherwise(0.5)
    top = ranking.top_n_salted(skewed_cells(spark), 2, weight, ["term"], "rank")
    assert rows(top.filter("term = 'the'").groupBy("rank").count()) == [
        (1, 1),
        (2, 39_999),
    ]
    for stage in (materialized[0], top):
        assert max(partition_row_counts(stage)) < 1.5 * 120_000 / NUM_TASKS


@pytest.mark.parametrize("by", [["group"], []])
def test_top_n_salted_matches_reference_ranking(spark, by, at_both_sizes):
    rng = random.Random(1)
    records = [
        (
            rng.choice([None, "a", "a", f"g{n % 40}"]),
            rng.choice([None, n % 97, n // 3]),
            n,
        )
        for n in range(1500)
    ]
    expected = []
    for group, weight, n in (row for row in records if row[1] is not None):
        rank = 1 + sum(
            (g == group or not by) and (w or 0) > weight for g, w, _ in records
        )
        expected += [(group, weight, n, rank)] if rank <= 4 else []
    df = spark.createDataFrame(records, "group string, weight int, n int")
    assert rows(ranking.top_n_salted(df, 4, "weight", by, "rank")) == sort_rows(
        expected
    )
