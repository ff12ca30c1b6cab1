"""Queries that read stored text and dictionaries and produce numbered lines and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, count, length, lit, struct

from inkmill import views
from inkmill.functions.keys import document_key
from inkmill.functions.text import (
    PREFIXED_HEADING,
    split_lines,
    is_heading,
    extract_ascii_word,
    section_index,
    words,
)
from inkmill.operators import lines, tokens
from inkmill.operators.dictionaries import parse_lexicon_files
from inkmill.operators.reshape import stack
from inkmill.operators.sentiment import SECTION_LINES
from inkmill.plans import sql_parts as sql
from inkmill.sources.library import Library


def text_table(spark: SparkSession, folder: str) -> DataFrame:
    """Split each document into numbered lines, one per row."""
    documents = Library(spark, folder).table("documents").select("doc_id", "text")
    return tokens.explode_with_position(
        documents, "text", split_lines(col("text")), "text", "line"
    )


TEXT_TABLE_SQL = rf"""
    SELECT doc_id, line, text FROM (
        SELECT doc_id, len(items) AS last, {sql.numbered("items", "line", "text")}
        FROM (SELECT doc_id, regexp_split_to_array(text, '\r?\n') AS items FROM documents))
    WHERE line < last OR text <> ''"""


def corpus_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated corpus lines with their catalog title, where available."""
    library = Library(spark, folder)
    return lines.join_catalog(library.lines(), library.catalog("title"), "left")


CORPUS_SCAN_SQL = f"""
    WITH {sql.LINES} SELECT work_id, title, ord, text FROM lines LEFT JOIN works USING (work_id)"""


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct titles of works that have lines in the corpus."""
    library = Library(spark, folder)
    work_ids = library.lines().select("work_id").distinct()
    return library.catalog("title").join(work_ids, "work_id").select("title").distinct()


DISTINCT_VALUES_SQL = """
    SELECT DISTINCT title FROM works SEMI JOIN book_lines USING (work_id) WHERE title IS NOT NULL"""


def stop_word_table(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored and uploaded stop word lists."""
    library = Library(spark, folder)
    return stack(
        [
            library.table("stop_words"),
            _read_valid_uploads(library, "stop").select("word", "lexicon"),
        ]
    )


STOP_WORD_TABLE_SQL = f"""
    WITH {sql.UPLOADS}
    SELECT word, lexicon FROM stop_words UNION ALL
    SELECT word, 'upload ' || upload_id FROM uploads WHERE kind = 'stop' AND problem IS NULL"""


def lexicon_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored and uploaded sentiment lexicons, both labelled and scored."""
    library = Library(spark, folder)
    scores = library.table("word_scores").withColumn("lexicon", lit("scores"))
    uploaded = _read_valid_uploads(library, "labelled", "scored")
    return stack([uploaded, library.table("sentiment_words"), scores])


LEXICON_SCAN_SQL = f"""
    WITH {sql.UPLOADS}
    SELECT lexicon, word, sentiment, NULL::INT AS score FROM sentiment_words UNION ALL
    SELECT 'scores', word, NULL, score FROM word_scores UNION ALL
    SELECT 'upload ' || upload_id, word, sentiment, score FROM uploads
    WHERE kind IN ('labelled', 'scored') AND problem IS NULL"""


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the character and word counts of each line."""
    length_columns = {"characters": length("text"), "words": array_size(words("text"))}
    return (
        lines.deduplicate_lines(Library(spark, folder).lines())
        .withColumns(length_columns)
        .drop("text")
    )


DERIVE_COLUMNS_SQL = f"""
    WITH {sql.LINES}
    SELECT work_id, ord, length(text)::INT AS characters, len({sql.split_words("text")})::INT AS words
    FROM lines"""


def regex_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines that match the heading prefix, flagging those that also have a numeral."""
    headings = (
        Library(spark, folder).lines().filter(is_heading("text", PREFIXED_HEADING))
    )
    return headings.distinct().withColumn("numbered", is_heading("text"))


REGEX_DETECT_SQL = f"""
    WITH {sql.LINES} SELECT *, {sql.IS_NUMBERED_HEADING} AS numbered FROM lines WHERE {sql.HAS_CHAPTER_PREFIX}"""


def line_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Number the lines within each work without reading the ``text`` column."""
    return lines.number_lines(Library(spark, folder).lines().drop("text"))


LINE_NUMBERS_SQL = (
    f"WITH {sql.ANNOTATED} SELECT work_id, ord, linenumber FROM annotated"
)


def floor_divide(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's number and the index of its 80-line section."""
    section = section_index("linenumber", SECTION_LINES)
    return line_numbers(spark, folder).withColumn("index", section)


FLOOR_DIVIDE_SQL = f"SELECT *, linenumber // 80 AS index FROM ({LINE_NUMBERS_SQL})"


def nth_row(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first line of each work, which is usually its printed title."""
    first_line = F.min(struct("ord", "text")).alias("line")
    first_lines = Library(spark, folder).lines().groupBy("work_id").agg(first_line)
    return first_lines.select(
        "work_id", "line.*", lit(1).cast("bigint").alias("linenumber")
    )


NTH_ROW_SQL = f"WITH {sql.ANNOTATED} SELECT * EXCLUDE (chapter) FROM annotated WHERE linenumber = 1"


def running_chapters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign lines to chapters using the looser prefix pattern, which also matches "Chapter One"."""
    annotated = lines.annotate_lines(Library(spark, folder).lines(), PREFIXED_HEADING)
    return annotated.select("work_id", "ord", "chapter")


RUNNING_CHAPTERS_SQL = f"""
    WITH {sql.LINES}
    SELECT work_id, ord,
        (count_if({sql.HAS_CHAPTER_PREFIX}) OVER (PARTITION BY work_id ORDER BY ord))::BIGINT AS chapter
    FROM lines"""


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Return each work's numbered lines, excluding the front matter."""
    return lines.annotate_lines(Library(spark, folder).lines()).filter(
        col("chapter") > 0
    )


FILTER_COMPARE_SQL = f"WITH {sql.ANNOTATED} SELECT * FROM annotated WHERE chapter > 0"


def unite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines per document key, a composite of title and chapter number."""
    library = Library(spark, folder)
    chapter_lines = lines.assign_title_chapters(
        library.lines(), library.catalog("title")
    )
    document = document_key("title", "chapter").alias("document")
    return chapter_lines.groupBy(document).agg(count("*").alias("lines"))


UNITE_KEY_SQL = f"""
    WITH {sql.CHAPTER_LINES}
    SELECT title || '_' || chapter AS document, count(*) AS lines FROM chapter_lines GROUP BY ALL"""


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return book tokens with stop words removed."""
    library = Library(spark, folder)
    return tokens.remove_stop_words(
        views.book_tokens(library), library.table("stop_words")
    )


REMOVE_STOP_WORDS_SQL = (
    f"WITH {sql.CONTENT} SELECT work_id, ord, pos, word FROM content"
)


def regex_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return word counts, excluding stop words, with the ASCII form used to compare authors."""
    return views.word_counts(Library(spark, folder)).withColumn(
        "plain", extract_ascii_word("word")
    )


REGEX_EXTRACT_SQL = f"""
    WITH {sql.CONTENT}
    SELECT word, count(*) AS n, {sql.PLAIN_WORD} AS plain FROM content GROUP BY word"""


def _read_valid_uploads(library: Library, *kinds: str) -> DataFrame:
    entries = parse_lexicon_files(
        library.table("lexicon_files").filter(col("kind").isin(*kinds))
    )
    lexicon_name = concat(lit("upload "), "upload_id").alias("lexicon")
    return entries.filter(col("problem").isNull()).select(
        lexicon_name, "word", "sentiment", "score"
    )
