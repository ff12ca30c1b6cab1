"""Queries for counts, proportions, rankings and chart ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from inkmill import views
from inkmill.operators.ranking import assign_chart_levels, top_n_salted
from inkmill.operators.statistics import box_statistics, with_group_proportions
from inkmill.operators.tokens import count_words, remove_stop_words
from inkmill.plans import sql_parts as sql
from inkmill.sources.library import Library


def count_by(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each non-stop word per work."""
    library = Library(spark, folder)
    content_words = remove_stop_words(
        views.book_tokens(library), library.table("stop_words")
    )
    return count_words(content_words, ["work_id"], name="uses")


COUNT_BY_SQL = f"""
    WITH {sql.CONTENT} SELECT work_id, word, count(*) AS uses FROM content GROUP BY ALL"""


def group_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count words per chapter, treating front matter as chapter 0."""
    chapters = views.annotated_tokens(Library(spark, folder)).groupBy(
        "work_id", "chapter"
    )
    return chapters.agg(count("*").alias("words"))


GROUP_SIZE_SQL = f"""
    WITH {sql.TOKENS} SELECT work_id, chapter, count(*) AS words FROM tokens GROUP BY ALL"""


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box-plot statistics of chapter length per shelf."""
    chapters = group_size(spark, folder).join(
        Library(spark, folder).catalog("shelf"), "work_id"
    )
    return box_statistics(chapters.filter(col("chapter") > 0), "words", ["shelf"])


BOX_STATS_SQL = f"""
    WITH lengths AS (
        SELECT shelf, words FROM ({GROUP_SIZE_SQL}) JOIN works USING (work_id)
        WHERE shelf IS NOT NULL AND chapter > 0),
    {sql.boxed("lengths", "words", "shelf")}
    SELECT * FROM boxes"""


def group_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each normalized word's count and proportion per shelf."""
    return with_group_proportions(
        views.shelf_vocabularies(Library(spark, folder)), ["shelf"]
    )


GROUP_SHARE_SQL = f"WITH {sql.word_share_ctes('shelf')} SELECT * FROM shares"


def dtm_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero cells of the news matrix, aggregated from the raw rows."""
    return views.news_cells(Library(spark, folder))


DTM_SCAN_SQL = f"WITH {sql.CELLS} SELECT * FROM cells"


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Replace news matrix counts with proportions to normalize for document length."""
    return with_group_proportions(dtm_scan(spark, folder), ["document"]).drop("n")


DROP_COLUMNS_SQL = f"""
    WITH {sql.CELLS}
    SELECT document, term, n / sum(n) OVER (PARTITION BY document) AS proportion FROM cells"""


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sort news matrix cells by document, descending count and term."""
    return dtm_scan(spark, folder).orderBy("document", desc("n"), "term")


SORT_ROWS_SQL = f"{DTM_SCAN_SQL} ORDER BY document, n DESC, term"


def top_n_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent terms per news document, including ties."""
    return top_n_salted(dtm_scan(spark, folder), 5, "n", ["document"])


TOP_N_WITH_TIES_SQL = f"""
    {DTM_SCAN_SQL} QUALIFY rank() OVER (PARTITION BY document ORDER BY n DESC) <= 5"""


def order_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Assign chart order to news terms by their mean count in the documents that contain them."""
    return assign_chart_levels(dtm_scan(spark, folder), "term", "n")


ORDER_LEVELS_SQL = f"""
    WITH {sql.CELLS}
    SELECT term, row_number() OVER (ORDER BY avg(n), term) AS level FROM cells GROUP BY term"""


def order_levels_within(spark: SparkSession, folder: str) -> DataFrame:
    """Assign chart order to normalized words separately for each shelf's facet."""
    return assign_chart_levels(
        views.shelf_vocabularies(Library(spark, folder)), "word", "n", ["shelf"]
    )


ORDER_LEVELS_WITHIN_SQL = f"""
    WITH {sql.word_share_ctes("shelf")}
    SELECT shelf, word, row_number() OVER (PARTITION BY shelf ORDER BY n, word NULLS FIRST) AS level
    FROM counts"""
