"""Queries that build, summarize and prune document-term matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inkmill import views
from inkmill.jobs.topic_studies import build_chapter_matrix
from inkmill.operators import matrix
from inkmill.operators.ranking import rank_counts
from inkmill.operators.skew import salted_join
from inkmill.plans import sql_parts as sql
from inkmill.sources.library import Library
from inkmill.sources.scratch import materialize, new_scratch_dir

INSPECTED_DOCUMENT = 6


def chapter_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-stop words per document, treating each chapter as a document."""
    return views.chapter_cells(Library(spark, folder)).withColumnRenamed("term", "word")


CHAPTER_WORD_COUNTS_SQL = f"WITH {sql.CHAPTER_COUNTS} SELECT * FROM chapter_counts"


def build_dtm(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sparse chapter matrix and its vocabulary, and return the matrix."""
    output_dir = new_scratch_dir(spark, "chapter-matrix")
    return build_chapter_matrix(Library(spark, folder), output_dir).read("matrix")


BUILD_DTM_SQL = f"""
    WITH {sql.CHAPTER_COUNTS},
    indexed AS (SELECT *, dense_rank() OVER (ORDER BY word) AS term_id FROM chapter_counts)
    SELECT document, list(term_id ORDER BY term_id) AS term_ids, list(n ORDER BY term_id) AS counts,
        (SELECT max(term_id) FROM indexed) AS vocabulary_size
    FROM indexed GROUP BY document"""


def indexed_chapter_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Add term IDs to chapter cells, using a salted join to handle skew from common terms."""
    cells = materialize(views.chapter_cells(Library(spark, folder)))
    return salted_join(cells, matrix.vocabulary(cells), ["term"])


INDEXED_CHAPTER_CELLS_SQL = f"""
    WITH {sql.CHAPTER_COUNTS}
    SELECT document, word AS term, n, dense_rank() OVER (ORDER BY word) AS term_id
    FROM chapter_counts"""


def dtm_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sparse chapter matrix and read it back as one row per non-zero cell."""
    outputs = build_chapter_matrix(
        Library(spark, folder), new_scratch_dir(spark, "chapter-matrix")
    )
    return matrix.sparse_rows_to_cells(
        outputs.read("matrix"), outputs.read("vocabulary")
    )


DTM_TO_ROWS_SQL = (
    f"WITH {sql.CHAPTER_COUNTS} SELECT document, word AS term, n FROM chapter_counts"
)


def dtm_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the news vocabulary with term IDs, document frequencies and total counts."""
    return matrix.assign_term_ids(
        matrix.term_usage(views.news_cells(Library(spark, folder)))
    )


DTM_TERMS_SQL = f"""
    WITH {sql.CELLS}
    SELECT row_number() OVER (ORDER BY term) AS term_id, term, count(*) AS documents,
        sum(n)::BIGINT AS n
    FROM cells GROUP BY term"""


def dtm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the news matrix's size, sparsity and maximum term length."""
    return matrix.summarize_matrix(views.news_cells(Library(spark, folder)))


DTM_SUMMARY_SQL = f"""
    WITH {sql.CELLS}
    SELECT count(DISTINCT document) AS documents, count(DISTINCT term) AS terms, count(*) AS cells,
        documents * terms - count(*) AS empty_cells,
        empty_cells / nullif(documents * terms, 0) AS sparsity,
        max(length(term))::INT AS longest_term
    FROM cells"""


def document_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the terms in each news document by descending count."""
    ranked = rank_counts(views.news_cells(Library(spark, folder)), "n", ["document"])
    return ranked.withColumn("rank", col("rank").cast("int"))


DOCUMENT_TERMS_SQL = f"""
    WITH {sql.CELLS}
    SELECT *, (rank() OVER (PARTITION BY document ORDER BY n DESC))::INT AS rank FROM cells"""


def prune_dtm(spark: SparkSession, folder: str) -> DataFrame:
    """Prune the news matrix to the 5,000 most frequent terms found in at least five documents."""
    cells = views.news_cells(Library(spark, folder))
    return matrix.index_cells(cells, matrix.pruned_vocabulary(cells))


PRUNE_DTM_SQL = f"""
    WITH {sql.CELLS},
    kept AS (
        SELECT term FROM cells GROUP BY term HAVING count(*) >= 5
        ORDER BY sum(n) DESC, term LIMIT 5000)
    SELECT document, dense_rank() OVER (ORDER BY term) AS term_id, term, n
    FROM cells JOIN kept USING (term)"""


def inspect_document(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terms of news document 6 by descending count, with corpus-wide frequencies."""
    return matrix.inspect_document(
        Library(spark, folder).table("news_terms"), INSPECTED_DOCUMENT
    )


INSPECT_DOCUMENT_SQL = f"""
    WITH {sql.CELLS}
    SELECT term, n, n / sum(n) OVER (PARTITION BY document) AS share,
        count(*) OVER (PARTITION BY term) AS documents,
        sum(n) OVER (PARTITION BY term) / sum(n) OVER () AS overall_share
    FROM cells QUALIFY document = {INSPECTED_DOCUMENT} ORDER BY n DESC, term"""
