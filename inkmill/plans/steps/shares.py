"""Queries that reshape and compare the topic proportions (gamma) of stored studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log10

from inkmill import views
from inkmill.functions import numeric
from inkmill.functions.keys import topic_label
from inkmill.operators import topic_tables
from inkmill.operators.reshape import pivot_topics
from inkmill.plans import sql_parts as sql
from inkmill.plans.stored_topics import STUDY, classify_documents, consensus_topics
from inkmill.sources.library import Library

STUDY_TOPICS = (1, 2, 3, 4)

_DISTINCT_SHARES_SQL = "(SELECT DISTINCT * FROM study_shares)"


def separate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid topic proportions with each document key split into title and chapter."""
    return views.study_gamma(Library(spark, folder))


SEPARATE_KEY_SQL = f"WITH {sql.GAMMA} SELECT * FROM gammas"


def concat_label(spark: SparkSession, folder: str) -> DataFrame:
    """Add a topic ``label``, such as ``topic1``, to the topic proportions."""
    return views.study_shares(Library(spark, folder)).withColumn(
        "label", topic_label("topic")
    )


CONCAT_LABEL_SQL = f"SELECT *, 'topic' || topic AS label FROM {_DISTINCT_SHARES_SQL}"


def as_category(spark: SparkSession, folder: str) -> DataFrame:
    """Average gamma per study, title and topic, casting the topic to a string for plotting."""
    category = col("topic").cast("string").alias("category")
    grouped = separate_key(spark, folder).groupBy(*STUDY, "title", category)
    return grouped.agg(avg("gamma").alias("mean_gamma"))


AS_CATEGORY_SQL = f"""
    WITH {sql.GAMMA}
    SELECT study_id, title, topic::VARCHAR AS category, avg(gamma) AS mean_gamma
    FROM gammas GROUP BY ALL"""


def log10_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Add columns with each topic proportion as a percentage and on a log10 scale."""
    scaled_columns = {"percent": 100 * col("gamma"), "log10_gamma": log10("gamma")}
    return separate_key(spark, folder).withColumns(scaled_columns)


LOG10_PERCENT_SQL = f"""
    WITH {sql.GAMMA}
    SELECT *, 100 * gamma AS "percent", log10(nullif(gamma, 0)) AS log10_gamma FROM gammas"""


def pivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot to one row per document and one column per topic; missing proportions are null."""
    return pivot_topics(
        views.study_shares(Library(spark, folder)), "gamma", STUDY_TOPICS
    )


_TOPIC_COLUMNS = ", ".join(
    f"max(gamma) FILTER (topic = {t}) AS topic{t}" for t in STUDY_TOPICS
)
PIVOT_WIDE_SQL = f"""
    SELECT study_id, document, {_TOPIC_COLUMNS} FROM study_shares
    WHERE topic IN {STUDY_TOPICS} GROUP BY ALL"""


def unpivot_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the topic columns to long format, keeping missing proportions as nulls."""
    return pivot_wide(spark, folder).unpivot(
        [*STUDY, "document"], None, "label", "gamma"
    )


UNPIVOT_LONG_SQL = f"""
    SELECT * FROM ({PIVOT_WIDE_SQL})
    UNPIVOT INCLUDE NULLS (gamma FOR label IN (topic1, topic2, topic3, topic4))"""


def filter_or(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents where the proportion of topic 1 or topic 2 exceeds 0.001."""
    return pivot_wide(spark, folder).filter(
        (col("topic1") > 0.001) | (col("topic2") > 0.001)
    )


FILTER_OR_SQL = (
    f"SELECT * FROM ({PIVOT_WIDE_SQL}) WHERE topic1 > 0.001 OR topic2 > 0.001"
)


def abs_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the absolute difference between each document's topic 1 and topic 2 proportions."""
    abs_diff = F.abs(col("topic1") - col("topic2")).alias("gap")
    return pivot_wide(spark, folder).select(*STUDY, "document", abs_diff)


ABS_GAP_SQL = (
    f"SELECT study_id, document, abs(topic1 - topic2) AS gap FROM ({PIVOT_WIDE_SQL})"
)


def log2_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the log2 ratio of topic 2 to topic 1 for each document."""
    log_ratio = numeric.log2_ratio("topic2", "topic1").alias("log_ratio")
    return pivot_wide(spark, folder).select(*STUDY, "document", log_ratio)


LOG2_RATIO_SQL = f"""
    SELECT study_id, document, log2(nullif(topic2, 0) / nullif(topic1, 0)) AS log_ratio
    FROM ({PIVOT_WIDE_SQL})"""


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Return each study's mapping from consensus topic to ``book``."""
    return consensus_topics(spark, folder).select(
        *STUDY, "topic", col("consensus").alias("book")
    )


PROJECT_RENAME_SQL = (
    f"WITH {sql.CONSENSUS} SELECT study_id, topic, consensus AS book FROM claims"
)


def keyed_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each classified chapter to every book whose consensus topic matches its topic."""
    return topic_tables.with_consensus(classify_documents(spark, folder), STUDY)


KEYED_JOIN_SQL = f"""
    WITH {sql.CONSENSUS}
    SELECT classified.*, consensus FROM classified JOIN claims USING (study_id, topic)"""


def filter_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return chapters assigned to their own book's consensus topic."""
    return keyed_join(spark, folder).filter(col("title") == col("consensus"))


FILTER_COLUMNS_SQL = f"{KEYED_JOIN_SQL} WHERE title = consensus"
