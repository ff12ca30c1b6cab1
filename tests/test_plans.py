"""Tests for the physical plan properties that determine query scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from inkmill.operators import lines, passages
from inkmill.operators.sizing import BROADCAST_SETTING, broadcast_if_small
from inkmill.operators.statistics import with_group_proportions
from inkmill.plans.catalog import all_queries
from inkmill.sources.outputs import StoredTable
from inkmill.streaming.totals import RunningTotals
from inkmill.topics.betas import normalize
from tests.helpers import final_plan, sample_library_path, session_settings

TEXT_QUERIES = [
    "word_frequencies",
    "author_word_shares",
    "author_top_words",
    "stop_list_effect",
    "compare_lexicons",
    "comparison_weights",
    "most_negative_chapter",
    "chapter_word_counts",
    "tokenize_sentences",
]


def query_plan(spark, name: str) -> str:
    return final_plan(all_queries()[name](spark, sample_library_path("sf0.001")))


@pytest.mark.parametrize("name", TEXT_QUERIES)
def test_text_is_scanned_and_tokenized_once_in_jvm(spark, name, at_both_sizes):
    plan = query_plan(spark, name)
    assert len(re.findall(r"FileScan.*text#", plan)) == 1
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["author_word_shares", "compare_lexicons", "corpus_by_id"]
)
def test_broadcast_respects_size_threshold(spark, name, nothing_is_small):
    assert "Broadcast" not in query_plan(spark, name)
    with session_settings(spark, {BROADCAST_SETTING: "1000000"}):
        assert "BroadcastHashJoin" in query_plan(spark, name)


def test_broadcast_if_small_measures_keys_of_unknown_size(spark, nothing_is_small):
    def is_broadcast(key_length: int) -> bool:
        keys_df = spark.createDataFrame([("x" * key_length,)], "key string")
        return "Broadcast" in final_plan(
            keys_df.join(broadcast_if_small(keys_df), "key")
        )

    with session_settings(spark, {BROADCAST_SETTING: "100"}):
        assert is_broadcast(10) and not is_broadcast(1000)


def test_predicate_pushdown_and_column_pruning(spark):
    assert "ReadSchema: struct<work_id:bigint,ord:bigint>" in query_plan(
        spark, "line_numbers"
    )
    assert "In(work_id, [" in query_plan(spark, "corpus_by_metadata")
    tone_plan = query_plan(spark, "news_tone")
    assert (
        "GreaterThanOrEqual(n,1)" in tone_plan
        and "EqualTo(lexicon,finance)" in tone_plan
    )
    trajectory_plan = query_plan(spark, "sentiment_trajectory")
    assert "fetched_at" not in trajectory_plan and "chapter" not in trajectory_plan


def test_positional_lookups_minimize_text_shuffle(spark):
    nth_row_plan = query_plan(spark, "nth_row")
    assert "partial_min" in nth_row_plan and nth_row_plan.count("Exchange") == 1
    sentences_plan = query_plan(spark, "nth_sentences")
    assert (
        "REPARTITION" not in sentences_plan
        and len(re.findall(r"FileScan.*text#", sentences_plan)) == 1
    )


@pytest.mark.parametrize("name", ["union_by_name", "totals_left_join"])
def test_union_and_join_reuse_materialized_counts(spark, name):
    assert "regexp_extract_all" not in query_plan(spark, name)


def test_normalize_broadcasts_model_totals(spark):
    counts_df = spark.range(99).selectExpr(
        "id % 2 AS model", "string(id) AS term", "array(1D) AS counts"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in final_plan(normalize(counts_df, 1, 0.0))


def test_small_batch_shuffles_only_affected_totals(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    table.write(spark.range(1000).withColumn("n", lit(1)))
    totals_df = RunningTotals(table, table, None).new_totals(
        spark.range(2).withColumn("n", lit(5))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert re.search(r"BroadcastHashJoin.*LeftSemi", final_plan(totals_df))
    assert sorted(totals_df.collect()) == [(0, 6), (1, 6)]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit.*Partial", query_plan(spark, "author_top_words")
    )


@pytest.mark.parametrize("step", ["annotate", "sentences", "titles"])
def test_large_work_is_distributed_across_partitions(spark, step, nothing_is_small):
    text_col = (
        when(col("id") % 50 == 0, "Chapter 1").otherwise("One more line.").alias("text")
    )
    lines_df = spark.range(200_000).select(
        lit(7).alias("work_id"), col("id").alias("ord"), text_col
    )
    titles_df = spark.createDataFrame([(7, "Serial")], "work_id int, title string")
    transforms = {
        "annotate": lines.annotate_lines,
        "sentences": passages.work_sentences,
        "titles": lambda df: lines.assign_title_chapters(df, titles_df),
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        partition_sizes = dict(
            transforms[step](lines_df).groupBy(spark_partition_id()).count().collect()
        )
    assert max(partition_sizes.values()) < 0.25 * sum(partition_sizes.values())


def test_group_proportions_use_skew_join_for_hot_key(spark, nothing_is_small):
    group_col = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000).alias("group")
    counts_df = spark.range(100_000, numPartitions=8).select(
        group_col, col("id").alias("n")
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_settings):
        assert "skew=true" in final_plan(with_group_proportions(counts_df, ["group"]))
