"""Word frequency queries and vocabulary comparisons across authors and shelves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from inkmill import views
from inkmill.jobs.vocabulary_study import study_vocabularies
from inkmill.operators import dictionaries, frequency, sketches, tokens
from inkmill.operators.attribution import attribute_works
from inkmill.operators.lines import join_catalog
from inkmill.operators.ranking import rank_counts
from inkmill.operators.statistics import with_group_proportions
from inkmill.plans import sql_parts as sql
from inkmill.sources.library import Library
from inkmill.sources.scratch import new_scratch_dir

BASELINE_AUTHOR = "Orvella Thandrisk"
BASELINE_SHELF = "Manners"


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-stop words across all books, sorted by descending count."""
    return views.word_counts(Library(spark, folder)).orderBy(desc("n"), "word")


WORD_FREQUENCIES_SQL = f"""
    WITH {sql.CONTENT}
    SELECT word, count(*) AS n FROM content GROUP BY word ORDER BY n DESC, word"""


def document_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count and rank non-stop words per language in the document collection."""
    library = Library(spark, folder)
    partial_counts = tokens.partial_word_counts(views.documents(library), ["lang"])
    content_counts = tokens.remove_stop_words(
        partial_counts, library.table("stop_words")
    )
    return rank_counts(
        tokens.sum_partial_counts(content_counts, ["lang"]), "n", ["lang"]
    )


DOCUMENT_WORD_FREQUENCIES_SQL = f"""
    SELECT lang, word, count(*) AS n, rank() OVER (PARTITION BY lang ORDER BY count(*) DESC) AS rank
    FROM (SELECT lang, unnest({sql.split_words("text")}) AS word FROM documents)
    ANTI JOIN stop_words USING (word) GROUP BY lang, word"""


def frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return words that occur more than 600 times, with their chart order."""
    return frequency.frequent_words(views.word_counts(Library(spark, folder)))


FREQUENT_WORDS_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY n, word) AS level
    FROM ({WORD_FREQUENCIES_SQL}) WHERE n > 600"""


def cloud_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute relative word cloud weights for the top 100 words in the corpus."""
    return frequency.cloud_weights(views.word_counts(Library(spark, folder)))


CLOUD_WEIGHTS_SQL = f"""
    SELECT *, n / max(n) OVER () AS weight FROM ({WORD_FREQUENCIES_SQL})
    WHERE n >= 3 ORDER BY n DESC, word LIMIT 100"""


def extend_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stop-word table plus a custom entry for the ambiguous honorific "miss"."""
    stop_words = Library(spark, folder).table("stop_words")
    return dictionaries.extend_stop_words(stop_words, dictionaries.MISLEADING_WORDS)


EXTEND_STOP_WORDS_SQL = (
    "SELECT word, lexicon FROM stop_words UNION ALL SELECT 'miss', 'custom'"
)


def stop_list_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stop lists by the number of corpus tokens each removes."""
    library = Library(spark, folder)
    return frequency.stop_list_effect(
        views.book_token_counts(library), library.table("stop_words")
    )


STOP_LIST_EFFECT_SQL = f"""
    WITH {sql.TOKENS},
    entries AS (
        SELECT *, count(*) OVER (PARTITION BY word) AS lists
        FROM (SELECT DISTINCT * FROM stop_words))
    SELECT lexicon, count(DISTINCT word) AS entries, count(pos) AS removed,
        (SELECT count(*) FROM tokens) - count(pos) AS kept,
        count(pos) FILTER (lists = 1) AS removed_alone
    FROM entries LEFT JOIN tokens USING (word) GROUP BY lexicon"""


def author_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's top ten words and how many authors have each in their top ten."""
    content_words = views.content_words_by(Library(spark, folder), "author")
    return frequency.top_words(
        tokens.count_words(content_words, ["author"]), "author", shared="authors"
    )


AUTHOR_TOP_WORDS_SQL = f"""
    WITH {sql.CONTENT}
    SELECT *, count(*) OVER (PARTITION BY word) AS authors FROM (
        SELECT author, word, count(*) AS n,
            (rank() OVER (PARTITION BY author ORDER BY count(*) DESC))::INT AS rank
        FROM content JOIN works USING (work_id) WHERE author IS NOT NULL GROUP BY author, word)
    WHERE rank <= 10"""


def author_word_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute word proportions per author after stripping emphasis marks and digits."""
    return with_group_proportions(
        views.author_vocabularies(Library(spark, folder)), ["author"]
    )


AUTHOR_WORD_SHARES_SQL = f"WITH {sql.word_share_ctes('author')} SELECT * FROM shares"


def compare_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each shelf's word proportions to the baseline shelf, with nulls for absent words."""
    counts = views.shelf_vocabularies(Library(spark, folder))
    return frequency.compare_frequencies(counts, "shelf", BASELINE_SHELF)


COMPARE_FREQUENCIES_SQL = f"""
    WITH {sql.word_share_ctes("shelf")}
    SELECT w.word, s.shelf, own.proportion, base.proportion AS baseline_proportion
    FROM (SELECT DISTINCT word FROM shares) w
    JOIN (SELECT DISTINCT shelf FROM shares) s ON s.shelf <> '{BASELINE_SHELF}'
    LEFT JOIN shares own ON own.shelf = s.shelf AND own.word IS NOT DISTINCT FROM w.word
    LEFT JOIN shares base
        ON base.shelf = '{BASELINE_SHELF}' AND base.word IS NOT DISTINCT FROM w.word"""

_BASELINE_PAIRS_SQL = f"""{sql.word_share_ctes("author")},
    paired AS (
        SELECT own.*, base.n AS baseline_n, base.proportion AS baseline_proportion
        FROM shares own LEFT JOIN (SELECT * FROM shares WHERE author = '{BASELINE_AUTHOR}') base
        ON own.word IS NOT DISTINCT FROM base.word),
    shared AS (SELECT * FROM paired WHERE baseline_n > 0 AND author <> '{BASELINE_AUTHOR}')"""


def frequency_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute proportion differences and chart coordinates for words shared with the baseline."""
    return frequency.frequency_gaps(_join_with_baseline(spark, folder))


FREQUENCY_GAPS_SQL = f"""
    WITH {_BASELINE_PAIRS_SQL}
    SELECT author, word, proportion, baseline_proportion,
        abs(proportion - baseline_proportion) AS gap, 100 * proportion AS "percent",
        log10(proportion) AS log10_proportion, log10(baseline_proportion) AS log10_baseline
    FROM shared"""


def author_distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's top ten common words by frequency ratio to the baseline author."""
    return frequency.distinctive_words(_join_with_baseline(spark, folder), "author")


AUTHOR_DISTINCTIVE_WORDS_SQL = f"""
    WITH {_BASELINE_PAIRS_SQL}
    SELECT author, word, n, baseline_n, log2(proportion / baseline_proportion) AS log_ratio
    FROM shared WHERE proportion > 0.001 OR baseline_proportion > 0.001
    QUALIFY rank() OVER (PARTITION BY author ORDER BY n / baseline_n DESC) <= 10"""


def author_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Run a Pearson correlation test of each author's word proportions against the baseline."""
    counts = views.author_vocabularies(Library(spark, folder))
    return frequency.baseline_correlation(counts, "author", BASELINE_AUTHOR)


AUTHOR_CORRELATION_SQL = f"""
    WITH {_BASELINE_PAIRS_SQL},
    moments AS (
        SELECT author, count(baseline_n) AS n,
            {sql.pearson("proportion", "baseline_proportion")} AS r
        FROM paired WHERE author <> '{BASELINE_AUTHOR}' GROUP BY author)
    {sql.pearson_test_query("moments")}"""


def author_vocabulary_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the vocabulary study and return its per-author summary."""
    output_dir = new_scratch_dir(spark, "vocabulary-study")
    return study_vocabularies(Library(spark, folder), output_dir, BASELINE_AUTHOR).read(
        "summary"
    )


AUTHOR_VOCABULARY_STUDY_SQL = f"""
    WITH {_BASELINE_PAIRS_SQL}
    SELECT author, sum(n)::BIGINT AS words, count(*) AS distinct_words,
        first(word ORDER BY n DESC, word) FILTER (word IS NOT NULL) AS top_word,
        count(baseline_n) AS shared_words, {sql.pearson("proportion", "baseline_proportion")} AS r
    FROM paired GROUP BY author"""


def shelf_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise word frequency correlations between shelves."""
    counts = views.shelf_vocabularies(Library(spark, folder))
    return frequency.correlation_matrix(counts, "shelf")


SHELF_CORRELATION_MATRIX_SQL = f"""
    WITH {sql.word_share_ctes("shelf")}
    SELECT a.shelf AS shelf_a, b.shelf AS shelf_b, count(*) AS n,
        {sql.pearson("a.proportion", "b.proportion")} AS r
    FROM shares a JOIN shares b ON a.word IS NOT DISTINCT FROM b.word AND a.shelf < b.shelf
    GROUP BY 1, 2"""


def closest_shelf(spark: SparkSession, folder: str) -> DataFrame:
    """Match each work without a shelf to the shelf with the most correlated word frequencies."""
    library = Library(spark, folder)
    lines_with_shelf = join_catalog(
        library.lines(), library.table("works").select("work_id", "shelf")
    )
    normalized_tokens = tokens.keep_plain_letters(
        tokens.tokenize_content_words(lines_with_shelf, library.table("stop_words"))
    )
    shelf_counts, work_counts = frequency.count_known_and_unknown(
        normalized_tokens, "shelf"
    )
    return frequency.find_most_correlated_group(
        work_counts, "work_id", shelf_counts, "shelf"
    )


CLOSEST_SHELF_SQL = f"""
    WITH {sql.word_share_ctes("shelf")},
    unshelved AS (
        SELECT work_id, {sql.PLAIN_WORD} AS word, count(*) AS uses
        FROM content JOIN works USING (work_id) WHERE shelf IS NULL GROUP BY 1, 2),
    fits AS (
        SELECT work_id, shelf, count(*) AS n, {sql.pearson("uses", "proportion")} AS r
        FROM unshelved JOIN shares ON unshelved.word IS NOT DISTINCT FROM shares.word GROUP BY 1, 2)
    SELECT * FROM (SELECT * FROM fits QUALIFY r >= max(r) OVER (PARTITION BY work_id) - 1e-9)
    QUALIFY shelf = min(shelf) OVER (PARTITION BY work_id)"""


def attribute_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the author of each anonymous work and of one held-out test work per author."""
    library = Library(spark, folder)
    authors = library.table("works").select("work_id", "author")
    return attribute_works(library.lines(), authors).drop("guessed")


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each author's distinct word count, using fixed memory per author."""
    content_words = views.content_words_by(Library(spark, folder), "author")
    return sketches.vocabulary_sizes(content_words, "author")


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find each shelf's frequent words (0.2% support) without counting its full vocabulary."""
    return sketches.approximate_frequent_words(
        views.content_words_by(Library(spark, folder), "shelf"), "shelf"
    )


def _join_with_baseline(spark: SparkSession, folder: str) -> DataFrame:
    counts = views.author_vocabularies(Library(spark, folder))
    return frequency.join_with_baseline(counts, "author", BASELINE_AUTHOR)


def work_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TF-IDF for each word in each work."""
    counts = tokens.count_words(views.book_tokens(Library(spark, folder)), ["work_id"])
    return frequency.tf_idf(counts, "work_id")


WORK_TF_IDF_SQL = f"""
    WITH {sql.TOKENS}, counts AS (SELECT work_id, word, count(*) AS n FROM tokens GROUP BY ALL)
    SELECT *, n / sum(n) OVER (PARTITION BY work_id) AS tf,
        ln(count(DISTINCT work_id) OVER () / count(*) OVER (PARTITION BY word)) AS idf,
        tf * idf AS tf_idf
    FROM counts"""
