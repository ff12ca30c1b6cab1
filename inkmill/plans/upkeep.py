"""Table ingestion and maintenance. Each query runs a job and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkmill.jobs import editions, ingest
from inkmill.operators.matrix import sparse_rows_to_cells
from inkmill.plans import sql_parts as sql
from inkmill.sources.library import Library
from inkmill.sources.scratch import new_scratch_dir


def token_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the token table with each word's line, chapter and position, excluding stop words."""
    output_dir = new_scratch_dir(spark, "token-table")
    return ingest.build_token_table(Library(spark, folder), output_dir).read("tokens")


TOKEN_TABLE_BUILD_SQL = f"""
    WITH {sql.CONTENT} SELECT work_id, linenumber, chapter, pos, word FROM content"""


def corpus_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest book files into a line table, quarantining failed deliveries."""
    return ingest.load_books(Library(spark, folder), new_scratch_dir(spark, "books"))


CORPUS_INGEST_SQL = rf"""
    SELECT file_id, work_id, ord, text FROM (
        SELECT file_id, work_id, len(items) AS last,
            {sql.numbered("items", "ord", "text", "BIGINT")}
        FROM (SELECT *,
                  regexp_split_to_array(
                      regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS items
              FROM book_files))
    WHERE ord < last OR text <> ''"""


def lexicon_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploaded dictionaries and return each line's parsed entry or validation error."""
    return ingest.load_lexicons(
        Library(spark, folder), new_scratch_dir(spark, "dictionaries")
    )


LEXICON_LOAD_SQL = f"WITH {sql.UPLOADS} SELECT * EXCLUDE (kind) FROM uploads"


def dtm_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw news rows as a sparse document-term matrix and read back its entries."""
    release = ingest.load_matrix(
        Library(spark, folder), new_scratch_dir(spark, "news-matrix")
    )
    return sparse_rows_to_cells(release.read("matrix"), release.read("vocabulary"))


DTM_LOAD_SQL = f"WITH {sql.CELLS} SELECT * FROM cells"


def corpus_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newer editions into the stored corpus and return the updated table."""
    return editions.update_corpus(
        Library(spark, folder), new_scratch_dir(spark, "corpus")
    )


CORPUS_UPSERT_SQL = f"""
    WITH {sql.LINES}, {sql.EDITIONS},
    winners AS (
        SELECT * FROM editions e WHERE NOT EXISTS (
            SELECT 1 FROM book_lines b WHERE b.work_id = e.work_id AND b.fetched_at > e.fetched_at))
    SELECT work_id, ord, text, file_id FROM ({CORPUS_INGEST_SQL}) SEMI JOIN winners USING (file_id)
    UNION ALL
    SELECT work_id, ord, text, NULL FROM lines ANTI JOIN winners USING (work_id)"""


def word_counts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return word counts before and after applying new editions, recounting only changed works."""
    return editions.update_word_counts(
        Library(spark, folder), new_scratch_dir(spark, "counts")
    )


WORD_COUNTS_REFRESH_SQL = f"""
    WITH states AS (
        SELECT DISTINCT work_id, ord, text, 'before' AS state FROM book_lines
        UNION ALL SELECT work_id, ord, text, 'after' FROM ({CORPUS_UPSERT_SQL}))
    SELECT word, count(*) FILTER (state = 'before') AS n_before,
        count(*) FILTER (state = 'after') AS n_after
    FROM (SELECT state, unnest({sql.split_words("text")}) AS word FROM states)
    ANTI JOIN stop_words USING (word) GROUP BY word"""
