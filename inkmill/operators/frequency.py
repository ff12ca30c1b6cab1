"""Word frequencies and comparisons between groups such as authors or shelves.

``counts`` is always a table of ``word, n`` with one row per group and word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    lit,
    log,
    log10,
    map_from_entries,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from inkmill.functions.numeric import correlation, log2_ratio
from inkmill.operators.joins import null_safe_join
from inkmill.operators.ordering import number_rows
from inkmill.operators.ranking import top_n
from inkmill.operators.sizing import broadcast_if_small
from inkmill.operators.statistics import with_group_proportions, pearson_test
from inkmill.operators.tokens import count_words
from inkmill.sources.scratch import materialize

_CORRELATION_TOLERANCE = 1e-9


def frequent_words(counts: DataFrame, threshold: int = 600) -> DataFrame:
    """Return words with counts above ``threshold``, with their bar chart position as ``level``."""
    return number_rows(counts.filter(col("n") > threshold), ["n", "word"], "level")


def cloud_weights(
    counts: DataFrame, max_words: int = 100, min_count: int = 3
) -> DataFrame:
    """Select words for a word cloud, each with a ``weight`` relative to the most frequent word."""
    selected = (
        counts.filter(col("n") >= min_count).orderBy(desc("n"), "word").limit(max_words)
    )
    word_list = collect_list(struct("word", "n")).alias("words")
    aggregated = selected.agg(word_list, F.max("n").alias("top"))
    words = aggregated.select(inline("words"), "top")
    return words.select("word", "n", (col("n") / col("top")).alias("weight"))


def top_words(
    counts: DataFrame, by: str, n: int = 10, shared: str = "groups"
) -> DataFrame:
    """Return each group's top words with their ``rank`` and the number of top lists they are in."""
    ranked = top_n(counts, n, "n", [by], rank="rank")
    groups_per_word = ranked.groupBy("word").agg(count("*").alias(shared))
    return null_safe_join(ranked, groups_per_word, ["word"])


def tf_idf(counts: DataFrame, by: str) -> DataFrame:
    """Add ``tf``, ``idf`` and ``tf_idf`` columns, treating each group as a document."""
    counts = materialize(counts)
    num_groups = counts.agg(count_distinct(by)).first()[0]
    idf = counts.groupBy("word").agg(log(num_groups / count("*")).alias("idf"))
    tf = with_group_proportions(counts, [by], stored=True).withColumnRenamed(
        "proportion", "tf"
    )
    joined = null_safe_join(tf, broadcast_if_small(idf), ["word"])
    return joined.withColumn("tf_idf", col("tf") * col("idf"))


def stop_list_effect(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count each stop list's ``entries`` and the tokens it removes, keeps and uniquely removes."""
    lexicons_by_word = stop_words.groupBy("word").agg(
        sort_array(collect_set("lexicon")).alias("lists")
    )
    token_counts = (
        counts.join(broadcast_if_small(lexicons_by_word), "word", "left")
        .groupBy("lists")
        .agg(F.sum("n").alias("n"))
    )
    removed_counts = (
        token_counts.select(explode_outer("lists").alias("lexicon"), "lists", "n")
        .groupBy("lexicon")
        .agg(
            F.sum("n").alias("removed"),
            F.sum(when(size("lists") == 1, col("n"))).alias("removed_alone"),
        )
    )
    entry_counts = stop_words.groupBy("lexicon").agg(
        count_distinct("word").alias("entries")
    )
    kept_count = zeroifnull(token_counts.agg(F.sum("n")).scalar()) - col("removed")
    summary = null_safe_join(entry_counts, removed_counts, ["lexicon"], "left").fillna(
        0
    )
    return summary.select(
        "lexicon", "entries", "removed", kept_count.alias("kept"), "removed_alone"
    )


def compare_frequencies(counts: DataFrame, by: str, baseline: str) -> DataFrame:
    """Return each word's ``proportion`` in each non-baseline group and its ``baseline_proportion``.

    A proportion is null where the word does not occur. The result has a row for every word and
    group, so with many groups prefer ``join_with_baseline``, which omits the nulls.
    """
    counts = materialize(counts)
    other_groups = counts.filter(col(by) != baseline).agg(collect_set(by)).scalar()
    proportions_by_group = map_from_entries(
        collect_list(struct(by, "proportion"))
    ).alias("shares")
    return (
        with_group_proportions(counts, [by], stored=True)
        .groupBy("word")
        .agg(proportions_by_group)
        .withColumn("others", other_groups)
        .withColumn(by, explode("others"))
        .select(
            "word",
            by,
            try_element_at("shares", by).alias("proportion"),
            try_element_at("shares", lit(baseline)).alias("baseline_proportion"),
        )
    )


def join_with_baseline(counts: DataFrame, by: str, baseline: str) -> DataFrame:
    """Inner join the other groups to the baseline on word, keeping both counts and proportions."""
    others_df = with_group_proportions(counts.filter(col(by) != baseline), [by])
    baseline_df = with_group_proportions(
        counts.filter(col(by) == baseline), [by]
    ).select(
        "word",
        col("n").alias("baseline_n"),
        col("proportion").alias("baseline_proportion"),
    )
    return null_safe_join(others_df, baseline_df, ["word"])


def frequency_gaps(shared: DataFrame) -> DataFrame:
    """Add scatter plot coordinates and the proportion ``gap`` to ``join_with_baseline`` output."""
    return shared.drop("n", "baseline_n").withColumns(
        {
            "gap": F.abs(col("proportion") - col("baseline_proportion")),
            "percent": 100 * col("proportion"),
            "log10_proportion": log10("proportion"),
            "log10_baseline": log10("baseline_proportion"),
        }
    )


def distinctive_words(
    shared: DataFrame, by: str, n: int = 10, threshold: float = 0.001
) -> DataFrame:
    """Return each group's top words by ratio to the baseline, among those common on either side."""
    common = shared.filter(greatest("proportion", "baseline_proportion") > threshold)
    top_by_ratio = top_n(common, n, col("n") / col("baseline_n"), [by])
    log_ratio = log2_ratio("proportion", "baseline_proportion").alias("log_ratio")
    return top_by_ratio.select(by, "word", "n", "baseline_n", log_ratio)


def baseline_correlation(counts: DataFrame, by: str, baseline: str) -> DataFrame:
    """Run a Pearson test of each other group's proportions against the baseline on shared words.

    Proportions are counts scaled by a constant, so the raw counts give the same correlation.
    """
    others_df = counts.filter(col(by) != baseline).withColumnRenamed("n", "own_n")
    paired = null_safe_join(
        others_df, _baseline_counts(counts, by, baseline), ["word"], "left"
    )
    return pearson_test(paired, "own_n", "baseline_n", [by])


def vocabulary_summary(counts: DataFrame, by: str, baseline: str) -> DataFrame:
    """Summarize each group's word counts, ``top_word`` and correlation with the baseline."""
    sort_key = when(col("word").isNotNull(), struct(-col("n"), "word"))
    paired = null_safe_join(
        counts, _baseline_counts(counts, by, baseline), ["word"], "left"
    )
    return paired.groupBy(by).agg(
        F.sum("n").alias("words"),
        count("*").alias("distinct_words"),
        F.min(sort_key)["word"].alias("top_word"),
        count("baseline_n").alias("shared_words"),
        correlation("n", "baseline_n").alias("r"),
    )


def correlation_matrix(counts: DataFrame, by: str) -> DataFrame:
    """Return the number of shared words and their count correlation for each pair of groups."""
    left_col, right_col = f"{by}_a", f"{by}_b"
    counts = materialize(counts)
    left = counts.select("word", col(by).alias(left_col), col("n").alias("n_a"))
    right = counts.select("word", col(by).alias(right_col), col("n").alias("n_b"))
    return (
        null_safe_join(left, right, ["word"])
        .filter(col(left_col) < col(right_col))
        .groupBy(left_col, right_col)
        .agg(count("*").alias("n"), correlation("n_a", "n_b").alias("r"))
    )


def count_known_and_unknown(tokens: DataFrame, by: str) -> tuple[DataFrame, DataFrame]:
    """Count words per group, and per ``work_id`` for works with a null group, in a single pass."""
    is_unknown = col(by).isNull()
    keyed_tokens = tokens.withColumn("work_id", when(is_unknown, col("work_id")))
    counts = materialize(count_words(keyed_tokens, ["work_id", by]))
    return counts.filter(~is_unknown).drop("work_id"), counts.filter(is_unknown).drop(
        by
    )


def find_most_correlated_group(
    counts: DataFrame, item_col: str, group_counts: DataFrame, by: str
) -> DataFrame:
    """For each item, return the group whose word counts correlate most with the item's."""
    group_profiles = group_counts.withColumnRenamed("n", "group_n")
    correlations = (
        null_safe_join(
            counts.withColumnRenamed("n", "item_n"), group_profiles, ["word"]
        )
        .groupBy(item_col, by)
        .agg(count("*").alias("n"), correlation("item_n", "group_n").alias("r"))
    )
    item_window = Window.partitionBy(item_col)
    return (
        correlations.withColumn("best", F.max("r").over(item_window))
        .filter(col("r") >= col("best") - _CORRELATION_TOLERANCE)
        .withColumn("place", row_number().over(item_window.orderBy(by)))
        .filter(col("place") == 1)
        .drop("best", "place")
    )


def _baseline_counts(counts: DataFrame, by: str, baseline: str) -> DataFrame:
    return counts.filter(col(by) == baseline).select(
        "word", col("n").alias("baseline_n")
    )
