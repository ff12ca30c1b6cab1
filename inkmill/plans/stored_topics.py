"""Queries over stored topic models: top terms and chapter-to-book classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkmill import views
from inkmill.operators import topic_tables
from inkmill.operators.statistics import box_outliers
from inkmill.plans import sql_parts as sql
from inkmill.sources.library import Library

STUDY = ["study_id"]


def top_topic_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most probable terms per topic in the imported model, in chart order."""
    return topic_tables.top_terms_chart(Library(spark, folder).table("model_terms"))


TOP_TOPIC_TERMS_SQL = """
    SELECT *, topic::VARCHAR AS panel,
        (row_number() OVER (PARTITION BY topic ORDER BY beta, term))::INT AS level
    FROM (SELECT * FROM model_terms
          QUALIFY rank() OVER (PARTITION BY topic ORDER BY beta DESC) <= 10)
    ORDER BY topic, beta DESC, term"""


def topic_log_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the log2 ratio of topic 2 to topic 1 for common terms in the imported model."""
    return topic_tables.topic_log_ratio(Library(spark, folder).table("model_terms"))


TOPIC_LOG_RATIO_SQL = """
    SELECT term, max(beta) FILTER (topic = 1) AS topic1, max(beta) FILTER (topic = 2) AS topic2,
        CASE WHEN topic1 > 0 AND topic2 > 0 THEN log2(topic2 / topic1) END AS log_ratio
    FROM model_terms GROUP BY term HAVING topic1 > 0.001 OR topic2 > 0.001"""


def separate_document_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Parse document keys into title and chapter, exposing malformed or incomplete documents."""
    proportions = views.study_shares(Library(spark, folder))
    return topic_tables.audit_documents(proportions, STUDY, views.STUDY_CHAPTER_DIGITS)


SEPARATE_DOCUMENT_KEYS_SQL = f"""
    WITH {sql.GAMMA}
    SELECT study_id, document, title, chapter, count(gamma) AS topics, sum(gamma) AS gamma_sum
    FROM keyed GROUP BY ALL"""

_BOXPLOT_CTES = f"{sql.GAMMA}, {sql.boxed('gammas', 'gamma', 'study_id, title, topic')}"


def topic_spread_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of gamma per title and topic, with each title's chart order."""
    return topic_tables.topic_box_statistics(
        views.study_gamma(Library(spark, folder)), STUDY
    )


TOPIC_SPREAD_BY_TITLE_SQL = f"""
    WITH {_BOXPLOT_CTES},
    levels AS (
        SELECT study_id, title, (row_number() OVER (
            PARTITION BY study_id
            ORDER BY avg(gamma * topic)::DECIMAL(18, 12), title))::INT AS level
        FROM gammas GROUP BY study_id, title)
    SELECT * FROM boxes JOIN levels USING (study_id, title)"""


def topic_outlier_chapters(spark: SparkSession, folder: str) -> DataFrame:
    """The chapters whose share of a topic is far from that of their book's other chapters."""
    gamma = views.study_gamma(Library(spark, folder))
    return box_outliers(gamma, "gamma", [*STUDY, "title", "topic"])


TOPIC_OUTLIER_CHAPTERS_SQL = f"""
    WITH {_BOXPLOT_CTES} SELECT * EXCLUDE (q1, median, q3) FROM boxed WHERE side IS NOT NULL"""


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each chapter in each stored study to its dominant topic."""
    return topic_tables.classify_chapters(
        views.study_gamma(Library(spark, folder)), STUDY
    )


CLASSIFY_DOCUMENTS_SQL = f"WITH {sql.CONSENSUS} SELECT * FROM classified"


def consensus_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic most frequently assigned to each book's chapters."""
    return topic_tables.consensus_topics(classify_documents(spark, folder), STUDY)


CONSENSUS_TOPICS_SQL = f"WITH {sql.CONSENSUS} SELECT * FROM claims"


def misclassified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return chapters assigned to another book's consensus topic."""
    return topic_tables.misclassified_chapters(classify_documents(spark, folder), STUDY)


MISCLASSIFIED_DOCUMENTS_SQL = f"""
    WITH {sql.CONSENSUS}
    SELECT classified.*, consensus FROM classified JOIN claims USING (study_id, topic)
    WHERE title <> consensus"""


def topic_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Build a confusion matrix of chapter counts by actual and predicted book."""
    return topic_tables.topic_confusion(classify_documents(spark, folder), STUDY)


TOPIC_CONFUSION_SQL = f"""
    WITH {sql.CONSENSUS},
    totals AS (SELECT study_id, title, count(DISTINCT chapter) AS total FROM gammas GROUP BY ALL)
    SELECT study_id, title, consensus, count(DISTINCT chapter) AS chapters,
        chapters / total AS share
    FROM classified JOIN totals USING (study_id, title) LEFT JOIN claims USING (study_id, topic)
    GROUP BY study_id, title, consensus, total"""
