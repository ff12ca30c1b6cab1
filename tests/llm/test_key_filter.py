"""Test that a Bloom filter join matches a regular join and shuffles few unmatched rows."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from inkmill.llm import key_filter
from inkmill.llm.key_filter import bloom_filter_join
from tests.helpers import rows


def build_join_tables(spark):
    left_df = spark.range(20_000).selectExpr(
        "nullif(id % 10000, 7) AS key", "id AS text"
    )
    return left_df, spark.range(0, 12_000, 20).selectExpr(
        "nullif(id, 40) AS key", "-id AS note"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("words", [1, key_filter.MAX_WORDS])
def test_bloom_filter_join_matches_regular_join(
    spark, how, words, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    left_df, right_df = build_join_tables(spark)
    assert rows(bloom_filter_join(left_df, right_df, ["key"], how)) == rows(
        left_df.join(right_df, "key", how)
    )


def test_most_unmatched_rows_are_not_shuffled(spark, nothing_is_small):
    joined_df = bloom_filter_join(*build_join_tables(spark), ["key"], "left")
    joined_df = joined_df.withColumn("task", spark_partition_id())
    shuffled_df = joined_df.filter(
        col("task") < int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    assert (
        joined_df.filter("note IS NOT NULL").count()
        == 998
        <= shuffled_df.count()
        < 1300
    )
