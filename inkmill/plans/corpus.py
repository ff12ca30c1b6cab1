"""Queries that select works, number their lines and split them into words, sentences and chapters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkmill import views
from inkmill.jobs.learning import split_sentences
from inkmill.operators import lines, passages, tokens
from inkmill.plans import sql_parts as sql
from inkmill.segmentation.abbreviations import learn_abbreviations
from inkmill.sources.library import Library
from inkmill.sources.scratch import new_scratch_dir


def corpus_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of works that match a reading list by id."""
    library = Library(spark, folder)
    return lines.select_works(library.lines(), library.table("reading_lists"))


CORPUS_BY_ID_SQL = (
    f"WITH {sql.LINES} SELECT * FROM lines SEMI JOIN reading_lists USING (work_id)"
)


def corpus_by_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of works that match a reading list by title, with a ``title`` column."""
    library = Library(spark, folder)
    selected = lines.select_works(
        library.lines(), views.listed_titles(library), attach=["title"]
    )
    return selected.select("work_id", "ord", "text", "title")


CORPUS_BY_METADATA_SQL = f"""
    WITH {sql.LINES}
    SELECT work_id, ord, text, title FROM lines JOIN works USING (work_id)
    WHERE title IN (SELECT title FROM reading_lists)"""


def corpus_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct, duplicate, null and blank lines for every work in the corpus or catalog."""
    library = Library(spark, folder)
    return lines.audit_corpus(library.lines(), library.table("works"))


CORPUS_INVENTORY_SQL = r"""
    SELECT work_id, title, works.work_id IS NOT NULL AS listed, count(DISTINCT ord) AS lines,
        count(ord) - count(DISTINCT ord) AS repeats,
        count(DISTINCT ord) FILTER (text IS NULL) AS null_lines,
        count(DISTINCT ord) FILTER (regexp_full_match(text, '[ \t]*')) AS blank_lines
    FROM works FULL JOIN book_lines USING (work_id) GROUP BY ALL"""


def annotate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate every line with its line number and chapter within its work."""
    return lines.annotate_lines(Library(spark, folder).lines())


ANNOTATE_LINES_SQL = f"WITH {sql.ANNOTATED} SELECT * FROM annotated"


def chapter_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Count the chapters each rule detects per work, to find ambiguous chapter boundaries."""
    return lines.compare_chapter_rules(Library(spark, folder).lines())


CHAPTER_RULE_COMPARISON_SQL = f"""
    WITH {sql.LINES}
    SELECT work_id, count_if({sql.IS_NUMBERED_HEADING})::BIGINT AS numbered,
        count_if({sql.HAS_CHAPTER_PREFIX})::BIGINT AS prefixed,
        coalesce(sum(len(regexp_extract_all(text, {sql.CHAPTER_DELIMITER}))), 0)::BIGINT AS anywhere,
        numbered = prefixed AND prefixed = anywhere AS agree
    FROM lines GROUP BY work_id"""


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per word of the document collection, with the document's metadata."""
    return tokens.tokenize_words(views.documents(Library(spark, folder)))


TOKENIZE_WORDS_SQL = f"""
    SELECT doc_id, lang, source, {sql.numbered("items", "pos", "word")}
    FROM (SELECT *, {sql.split_words("text")} AS items FROM documents)"""


def unicode_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize the books on Unicode word boundaries, keeping decimals and initials intact."""
    return tokens.tokenize_unicode_words(views.unique_lines(Library(spark, folder)))


def document_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per sentence of the document collection."""
    documents = views.documents(Library(spark, folder))
    return tokens.tokenize_sentences(documents.select("doc_id", "text"))


DOCUMENT_SENTENCES_SQL = f"""
    SELECT doc_id, {sql.numbered("items", "pos", "sentence")}
    FROM (SELECT doc_id, {sql.sentences_of("text")} AS items FROM documents)"""


def tokenize_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per sentence of every work; sentences can span line breaks."""
    return passages.work_sentences(Library(spark, folder).lines())


TOKENIZE_SENTENCES_SQL = f"WITH {sql.SENTENCES} SELECT * FROM sentences"


def learn_sentence_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Split works into sentences without breaking at abbreviations learned from the corpus."""
    output_dir = new_scratch_dir(spark, "sentences")
    return split_sentences(Library(spark, folder), output_dir).read("sentences")


def corpus_abbreviations(spark: SparkSession, folder: str) -> DataFrame:
    """Detect abbreviations from how consistently a word is followed by a period."""
    return learn_abbreviations(views.unique_lines(Library(spark, folder)))


CORPUS_ABBREVIATIONS_SQL = rf"""
    WITH {sql.LINES},
    usage AS (
        SELECT rtrim(use, '.') AS word, count(*) AS n,
            count(*) FILTER (use = rtrim(use, '.') || '.') AS stopped
        FROM (SELECT unnest(regexp_extract_all(
                  lower(text), '[\pL\pM\pN]+(?:[''’.][\pL\pM\pN]+)*\.*')) AS use FROM lines)
        GROUP BY word HAVING stopped > 0)
    SELECT word || '.' AS abbreviation, n, stopped,
        stopped * ln(0.99 / least(stopped / n, 0.5))
            + (n - stopped) * ln(0.01 / (1 - least(stopped / n, 0.5))) AS evidence
    FROM usage
    WHERE regexp_matches(word, '\pL') AND evidence >= 3 + length(string_split(word, '.')[-1])"""


def nth_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second and third sentences of every work."""
    return passages.work_sentences(Library(spark, folder).lines(), between=(2, 3))


NTH_SENTENCES_SQL = f"{TOKENIZE_SENTENCES_SQL} WHERE pos IN (2, 3)"


def tokenize_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Split the text of every work on chapter delimiters."""
    return passages.split_into_segments(Library(spark, folder).lines())


TOKENIZE_REGEX_SQL = f"""
    WITH {sql.LINES},
    texts AS (SELECT work_id, string_agg(text, chr(10) ORDER BY ord) AS text FROM lines GROUP BY 1)
    SELECT work_id, {sql.numbered("items", "pos", "segment", "BIGINT")}
    FROM (SELECT work_id,
              [lower(s) FOR s IN regexp_split_to_array(text, {sql.CHAPTER_DELIMITER}) IF s <> ''] AS items
          FROM texts)"""


def segments_per_book(spark: SparkSession, folder: str) -> DataFrame:
    """Count the delimited segments of every work, including front matter."""
    return passages.count_segments(Library(spark, folder).lines())


SEGMENTS_PER_BOOK_SQL = f"""
    SELECT work_id, count(*) AS chapters FROM ({TOKENIZE_REGEX_SQL}) GROUP BY ALL"""
