"""Derived library tables shared by multiple jobs and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from inkmill.operators import lines, matrix, tokens
from inkmill.operators.dictionaries import POLARITIES, filter_by_labels
from inkmill.operators.sentiment import sentiment_word_counts
from inkmill.operators.sizing import repartition_if_few_splits
from inkmill.operators.topic_tables import chapter_gamma
from inkmill.sources.library import Library

# In an imported study, a document key with a longer numeric suffix is treated as invalid.
STUDY_CHAPTER_DIGITS = 9


def documents(library: Library) -> DataFrame:
    """Return the documents table, repartitioned if needed for parallel text processing."""
    return repartition_if_few_splits(library.table("documents"), "doc_id")


def unique_lines(library: Library) -> DataFrame:
    """Return the deduplicated lines of the corpus."""
    return (
        library.lines().drop("block")
        if library.corpus
        else lines.deduplicate_lines(library.lines())
    )


def annotated_lines(library: Library) -> DataFrame:
    """Return the deduplicated lines with their ``linenumber`` and ``chapter``."""
    if library.corpus:
        return library.bucketed_lines().drop("block")
    return lines.annotate_lines(library.lines())


def book_tokens(library: Library) -> DataFrame:
    """Return the word tokens of all works, including stop words."""
    return tokens.tokenize_words(unique_lines(library))


def annotated_tokens(library: Library) -> DataFrame:
    """Return ``book_tokens`` with ``linenumber`` and ``chapter``; Spark prunes either if unused."""
    return tokens.tokenize_words(annotated_lines(library))


def book_token_counts(library: Library) -> DataFrame:
    """Return ``book_tokens`` as partial counts for corpus-wide aggregation."""
    return tokens.partial_word_counts(unique_lines(library))


def word_counts(library: Library) -> DataFrame:
    """Return ``word, n`` across all works, excluding stop words."""
    content_counts = tokens.remove_stop_words(
        book_token_counts(library), library.table("stop_words")
    )
    return tokens.sum_partial_counts(content_counts)


def content_words_by(library: Library, attribute: str) -> DataFrame:
    """Return non-stop words with the given catalog attribute, for works that have it."""
    catalog_lines = lines.join_catalog(library.lines(), library.catalog(attribute))
    return tokens.tokenize_content_words(catalog_lines, library.table("stop_words"))


def author_vocabularies(library: Library) -> DataFrame:
    """Return ``author, word, n`` for non-stop words, normalized to plain letters for comparison."""
    normalized_words = tokens.keep_plain_letters(content_words_by(library, "author"))
    return tokens.count_words(normalized_words, ["author"])


def shelf_vocabularies(library: Library) -> DataFrame:
    """Like ``author_vocabularies``, per ``shelf``. Pre-aggregates, as shelf cardinality is low."""
    shelf_lines = lines.join_catalog(library.lines(), library.catalog("shelf"))
    partial_counts = tokens.partial_word_counts(shelf_lines, ["shelf"])
    content_counts = tokens.remove_stop_words(
        partial_counts, library.table("stop_words")
    )
    return tokens.sum_partial_counts(
        tokens.keep_plain_letters(content_counts), ["shelf"]
    )


def polarity(library: Library) -> DataFrame:
    """Return the positive and negative words of the general-purpose lexicon."""
    return filter_by_labels(library.lexicon("polarity"), POLARITIES)


def polarity_counts(library: Library) -> DataFrame:
    """Return ``word, sentiment, n`` across all works, using the general-purpose lexicon."""
    return sentiment_word_counts(
        book_token_counts(library), polarity(library), weight="n"
    )


def sentiment_methods(library: Library) -> dict[str, DataFrame]:
    """Return the three lexicons used to score books, keyed by name."""
    return {
        "polarity": library.lexicon("polarity"),
        "emotion": library.lexicon("emotion"),
        "scores": library.table("word_scores"),
    }


def chapter_tokens(library: Library, titles: DataFrame | None = None) -> DataFrame:
    """Tokenize the chapters of the given ``work_id, title`` rows, or of the whole catalog."""
    titles = library.catalog("title") if titles is None else titles
    return tokens.tokenize_words(lines.assign_title_chapters(library.lines(), titles))


def chapter_cells(library: Library, titles: DataFrame | None = None) -> DataFrame:
    """Return the chapters as a ``document, term, n`` matrix, excluding stop words."""
    content_words = tokens.remove_stop_words(
        chapter_tokens(library, titles), library.table("stop_words")
    )
    return matrix.chapter_cells(content_words)


def listed_titles(library: Library) -> DataFrame:
    """Return ``work_id, title`` for works whose title appears in a reading list."""
    reading_list_titles = library.table("reading_lists").select("title").distinct()
    return library.catalog("title").join(reading_list_titles, "title", "left_semi")


def news_cells(library: Library) -> DataFrame:
    """Return the news corpus as a ``document, term, n`` matrix."""
    return matrix.aggregate_triplets(library.table("news_terms"))


def study_shares(library: Library) -> DataFrame:
    """Return the stored topic shares, deduplicated."""
    return library.table("study_shares").distinct()


def study_gamma(library: Library) -> DataFrame:
    """Return ``study_id, title, chapter, topic, gamma`` for valid rows of the stored studies."""
    return chapter_gamma(study_shares(library), STUDY_CHAPTER_DIGITS)
