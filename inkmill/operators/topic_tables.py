"""Analysis of a topic model's two output tables, whether it was fitted here or externally.

``beta`` has columns ``topic, term, beta``. ``gamma`` has ``title, chapter, topic, gamma``. When a
table contains several models, ``by`` lists the columns that identify a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from inkmill.functions.keys import CHAPTER_DIGITS, split_document_key
from inkmill.functions.numeric import log2_ratio
from inkmill.operators.joins import null_safe_join
from inkmill.operators.ranking import assign_chart_levels, top_n
from inkmill.operators.reshape import pivot_topics
from inkmill.operators.sizing import broadcast_if_small
from inkmill.operators.statistics import box_statistics


def top_terms(beta: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return each topic's most probable terms, with their ``rank``."""
    return top_n(beta, n, "beta", [*by, "topic"], rank="rank")


def top_terms_with_levels(
    beta: DataFrame, n: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``top_terms`` with ``level``, each term's axis position in its topic's bar chart."""
    level = row_number().over(Window.partitionBy(*by, "topic").orderBy("beta", "term"))
    return top_terms(beta, n, by).withColumn("level", level)


def top_terms_chart(beta: DataFrame, n: int = 10) -> DataFrame:
    """Return ``top_terms_with_levels`` sorted for display, with a ``panel`` per topic."""
    panel = col("topic").cast("string").alias("panel")
    chart = top_terms_with_levels(beta, n).select(*beta.columns, panel, "level")
    return chart.orderBy("topic", desc("beta"), "term")


def topic_labels(ranked_terms: DataFrame) -> DataFrame:
    """Collect ``top_terms_with_levels`` into per-topic ``terms`` and ``betas``, in chart order."""
    sorted_terms = sort_array(collect_list(struct("level", "term", "beta")))
    return ranked_terms.groupBy("topic").agg(
        sorted_terms.term.alias("terms"), sorted_terms.beta.alias("betas")
    )


def topic_log_ratio(
    beta: DataFrame,
    first_topic: int = 1,
    second_topic: int = 2,
    threshold: float = 0.001,
) -> DataFrame:
    """Compute log2(second beta / first beta) for terms above ``threshold`` in either topic."""
    first_col = f"topic{first_topic}"
    second_col = f"topic{second_topic}"
    wide = pivot_topics(beta, "beta", [first_topic, second_topic])
    return wide.filter(greatest(first_col, second_col) > threshold).withColumn(
        "log_ratio", log2_ratio(second_col, first_col)
    )


def chapter_gamma(doc_topics: DataFrame, digits: int = CHAPTER_DIGITS) -> DataFrame:
    """Build a ``gamma`` table from ``document`` keys, dropping malformed keys and null gammas."""
    other_cols = [
        column
        for column in doc_topics.columns
        if column not in ("document", "topic", "gamma")
    ]
    return (
        doc_topics.withColumns(split_document_key("document", digits))
        .filter(col("gamma").isNotNull() & col("chapter").isNotNull())
        .select(*other_cols, "title", "chapter", "topic", "gamma")
    )


def audit_documents(
    doc_topics: DataFrame, by: Sequence[str] = (), digits: int = CHAPTER_DIGITS
) -> DataFrame:
    """Return each document's parsed key and the count and sum of its non-null gammas."""
    totals = doc_topics.groupBy(*by, "document").agg(
        count("gamma").alias("topics"), F.sum("gamma").alias("gamma_sum")
    )
    parsed = totals.withColumns(split_document_key("document", digits))
    return parsed.select(*by, "document", "title", "chapter", "topics", "gamma_sum")


def topic_box_statistics(gamma: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute box-plot statistics per title and topic; ``level`` orders titles by dominant topic."""
    box_stats = box_statistics(gamma, "gamma", [*by, "title", "topic"])
    levels = assign_chart_levels(gamma, "title", col("gamma") * col("topic"), by)
    return null_safe_join(box_stats, levels, [*by, "title"]).withColumn(
        "level", col("level").cast("int")
    )


def classify_chapters(gamma: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each chapter's most probable topic, including ties."""
    return top_n(gamma, 1, "gamma", [*by, "title", "chapter"])


def consensus_topics(classified: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each title's most frequent chapter topics, with ``title`` renamed to ``consensus``."""
    topic_counts = classified.groupBy(*by, "title", "topic").agg(count("*").alias("n"))
    return top_n(topic_counts, 1, "n", [*by, "title"]).withColumnRenamed(
        "title", "consensus"
    )


def with_consensus(
    classified: DataFrame, by: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join each classified chapter to every ``consensus`` title for its topic."""
    consensus = consensus_topics(classified, by).drop("n")
    return null_safe_join(classified, consensus, [*by, "topic"], how)


def misclassified_chapters(classified: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return chapters assigned to another title's consensus topic, one row per such title."""
    return with_consensus(classified, by).filter(col("title") != col("consensus"))


def flag_consensus_agreement(
    classified: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Flag whether a chapter's topic is its own title's consensus, and whether it is another's.

    The flags are ``agrees`` and ``misclassified``. Other matching titles are counted in
    ``other_titles`` rather than listed, so the cost stays linear however many titles share a topic.
    """
    consensus = consensus_topics(classified, by).withColumnRenamed("consensus", "title")
    own_consensus = consensus.select(*by, "title", "topic", lit(1).alias("_own"))
    title_counts = consensus.groupBy(*by, "topic").agg(count("*").alias("_claims"))
    flagged = null_safe_join(classified, own_consensus, [*by, "title", "topic"], "left")
    return (
        null_safe_join(
            flagged, broadcast_if_small(title_counts), [*by, "topic"], "left"
        )
        .withColumn("agrees", col("_own").isNotNull())
        .withColumn("other_titles", zeroifnull("_claims") - zeroifnull("_own"))
        .withColumn("misclassified", col("other_titles") > 0)
        .drop("_own", "_claims")
    )


def topic_confusion(classified: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count chapters by actual and predicted title; a null ``consensus`` means no title matched.

    Chapters with the same top topics match the same titles, so they are aggregated before the join.
    """
    topics = sort_array(collect_set("topic")).alias("topics")
    chapters = classified.groupBy(*by, "title", "chapter").agg(topics)
    topic_set_counts = chapters.groupBy(*by, "title", "topics").agg(
        count("*").alias("n")
    )
    totals = topic_set_counts.groupBy(*by, "title").agg(F.sum("n").alias("total"))
    exploded = null_safe_join(topic_set_counts, totals, [*by, "title"]).withColumn(
        "topic", explode("topics")
    )
    consensus = consensus_topics(classified, by).drop("n")
    return (
        null_safe_join(exploded, consensus, [*by, "topic"], "left")
        .drop("topic")
        .distinct()
        .groupBy(*by, "title", "consensus")
        .agg(F.sum("n").alias("chapters"), (F.sum("n") / F.max("total")).alias("share"))
    )
