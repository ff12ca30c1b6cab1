"""Queries for book and news sentiment analysis and lexicon evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from inkmill import views
from inkmill.jobs.chosen_books import study_chosen_books
from inkmill.jobs.learning import study_lexicon_expansion
from inkmill.jobs.lexicon_study import study_uploaded_lexicons
from inkmill.jobs.phrase_study import study_phrases
from inkmill.jobs.sentiment_study import study_sentiment
from inkmill.operators import dictionaries, sentiment
from inkmill.operators.matrix import filter_valid_triplets
from inkmill.operators.passages import work_sentences
from inkmill.operators.ranking import top_n
from inkmill.operators.sequences import concordance
from inkmill.operators.sketches import approximate_quartiles
from inkmill.operators.tokens import sum_partial_counts
from inkmill.plans import sql_parts as sql
from inkmill.sources.library import Library
from inkmill.sources.scratch import materialize, new_scratch_dir


def emotion_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each word labelled "joy" per work."""
    library = Library(spark, folder)
    joy_lexicon = dictionaries.filter_by_labels(library.lexicon("emotion"), ["joy"])
    counts = sentiment.sentiment_word_counts(
        views.book_tokens(library), joy_lexicon, ["work_id"]
    )
    return counts.drop("sentiment")


EMOTION_WORDS_SQL = f"""
    WITH {sql.TOKENS}
    SELECT work_id, word, count(*) AS n FROM tokens JOIN sentiment_words USING (word)
    WHERE lexicon = 'emotion' AND sentiment = 'joy' GROUP BY ALL"""


def sentiment_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net sentiment (positive minus negative words) per 80-line section of each work."""
    library = Library(spark, folder)
    return sentiment.sentiment_trajectory(
        views.annotated_tokens(library), views.polarity(library)
    )


SENTIMENT_TRAJECTORY_SQL = f"""
    WITH {sql.TRAJECTORIES} SELECT * EXCLUDE (method) FROM trajectories WHERE method = 'polarity'"""


def scored_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Sum word scores per 80-line section of each work."""
    library = Library(spark, folder)
    scores = library.table("word_scores")
    return sentiment.scored_trajectory(views.annotated_tokens(library), scores)


SCORED_TRAJECTORY_SQL = f"""
    WITH {sql.TRAJECTORIES}
    SELECT work_id, index, sentiment FROM trajectories WHERE method = 'scores'"""


def phrase_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each work's sentiment trajectory from word, phrase and emoticon scores."""
    output_dir = new_scratch_dir(spark, "phrase-study")
    return study_phrases(Library(spark, folder), output_dir).read("sections")


PHRASE_TRAJECTORY_SQL = f"""
    WITH RECURSIVE {sql.ANNOTATED}, {sql.phrase_match_ctes("text", "word_scores")}
    SELECT work_id, linenumber // 80 AS index, sum(score)::BIGINT AS sentiment,
        count(*) FILTER (len(path) > 1) AS phrases,
        sum(if(len(path) > 1, score, 0))::BIGINT AS phrase_sentiment
    FROM taken JOIN entries USING (path) JOIN tokens USING (work_id, place)
    JOIN annotated USING (work_id, ord) GROUP BY ALL"""


def compare_lexicons(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each work's per-section sentiment across three lexicons."""
    library = Library(spark, folder)
    methods = views.sentiment_methods(library)
    return sentiment.compare_lexicons(views.annotated_tokens(library), methods)


COMPARE_LEXICONS_SQL = f"WITH {sql.TRAJECTORIES} SELECT * FROM trajectories"


def lexicon_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure pairwise agreement between the lexicons' sentiment trajectories for each work."""
    library = Library(spark, folder)
    methods = views.sentiment_methods(library)
    trajectories = sentiment.compare_lexicons(views.annotated_tokens(library), methods)
    return sentiment.lexicon_agreement(trajectories, list(methods))


LEXICON_AGREEMENT_SQL = f"""
    WITH {sql.TRAJECTORIES}
    SELECT work_id, a.method AS method_a, b.method AS method_b, count(*) AS sections,
        count(*) FILTER (sign(a.sentiment) = sign(b.sentiment)) AS same_sign,
        {sql.pearson("a.sentiment", "b.sentiment")} AS r
    FROM trajectories a JOIN trajectories b USING (work_id, index)
    WHERE a.method < b.method GROUP BY 1, 2, 3"""


def lexicon_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count positive and negative entries per lexicon to help explain differences in scores."""
    return dictionaries.count_lexicon_labels(
        Library(spark, folder).table("sentiment_words")
    )


LEXICON_BALANCE_SQL = f"""
    SELECT lexicon, sentiment, count(*) AS n FROM sentiment_words WHERE {sql.HAS_POLARITY} GROUP BY ALL"""


def lexicon_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find corpus words labelled both positive and negative, as stop-word candidates."""
    library = Library(spark, folder)
    lexicons = library.table("sentiment_words")
    scores = library.table("word_scores")
    conflicts = dictionaries.find_conflicting_words(lexicons, scores)
    conflict_counts = sentiment.look_up(
        views.book_token_counts(library), conflicts, "left_semi"
    )
    return sentiment.look_up(sum_partial_counts(conflict_counts), conflicts)


LEXICON_CONFLICTS_SQL = f"""
    WITH {sql.TOKENS},
    entries AS (
        SELECT word, sentiment, lexicon FROM sentiment_words UNION
        SELECT word, if(score > 0, 'positive', 'negative'), 'scores'
        FROM word_scores WHERE score <> 0)
    SELECT word, n, list(lexicon ORDER BY lexicon) FILTER (sentiment = 'positive') AS positive_in,
        list(lexicon ORDER BY lexicon) FILTER (sentiment = 'negative') AS negative_in
    FROM (SELECT word, count(*) AS n FROM tokens GROUP BY word) JOIN entries USING (word)
    GROUP BY word, n HAVING len(positive_in) > 0 AND len(negative_in) > 0"""


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of each work's tokens matched by each lexicon."""
    library = Library(spark, folder)
    return sentiment.lexicon_coverage(
        views.book_tokens(library), library.table("sentiment_words")
    )


LEXICON_COVERAGE_SQL = f"""
    WITH {sql.TOKENS},
    entries AS (SELECT DISTINCT lexicon, word, word AS known FROM sentiment_words),
    tried AS (
        SELECT work_id, word, unnest((SELECT list(DISTINCT lexicon) FROM entries)) AS lexicon
        FROM tokens)
    SELECT work_id, lexicon, count(*) AS words, count(known) AS matched,
        count(DISTINCT known) AS matched_distinct, count(known) / count(*) AS coverage
    FROM tried LEFT JOIN entries USING (lexicon, word) GROUP BY 1, 2"""


def sentiment_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each positive and negative word, sorted by descending count."""
    return views.polarity_counts(Library(spark, folder)).orderBy(
        desc("n"), "word", "sentiment"
    )


SENTIMENT_WORD_COUNTS_SQL = f"""
    WITH {sql.LABELLED}
    SELECT word, sentiment, count(*) AS n FROM labelled GROUP BY ALL
    ORDER BY n DESC, word, sentiment"""


def top_sentiment_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent words per sentiment, with their chart order."""
    return sentiment.top_sentiment_words(views.polarity_counts(Library(spark, folder)))


TOP_SENTIMENT_WORDS_SQL = f"""
    WITH leaders AS (
        SELECT * FROM ({SENTIMENT_WORD_COUNTS_SQL})
        QUALIFY rank() OVER (PARTITION BY sentiment ORDER BY n DESC) <= 10)
    SELECT word, sentiment, n, (dense_rank() OVER (ORDER BY mean, word))::INT AS level
    FROM (SELECT *, avg(n) OVER (PARTITION BY word) AS mean FROM leaders)"""


def comparison_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 comparison cloud words, each with its weight and dominant sentiment."""
    counts = views.polarity_counts(Library(spark, folder))
    return sentiment.comparison_weights(sentiment.sentiment_matrix(counts))


COMPARISON_WEIGHTS_SQL = f"""
    WITH {sql.LABELLED},
    rates AS (
        SELECT *, negative / greatest(sum(negative) OVER (), 1) AS dark,
            positive / greatest(sum(positive) OVER (), 1) AS light
        FROM (SELECT word, {sql.POLARITY_COUNTS} FROM labelled GROUP BY word))
    SELECT word, negative, positive, if(dark >= light, 'negative', 'positive') AS sentiment,
        abs(dark - light) / 2 AS weight
    FROM rates ORDER BY weight DESC, word LIMIT 100"""


def most_negative_chapter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chapter with the highest proportion of negative words in each work."""
    library = Library(spark, folder)
    tokens = views.annotated_tokens(library)
    return sentiment.most_negative_chapters(tokens, views.polarity(library))


MOST_NEGATIVE_CHAPTER_SQL = f"""
    WITH {sql.LABELLED},
    dark AS (SELECT DISTINCT word, sentiment FROM polarity WHERE sentiment = 'negative')
    SELECT work_id, chapter, count(sentiment) AS negativewords, count(*) AS words,
        negativewords / words AS ratio
    FROM tokens LEFT JOIN dark USING (word) WHERE chapter > 0 GROUP BY 1, 2 HAVING negativewords > 0
    QUALIFY ratio = max(ratio) OVER (PARTITION BY work_id)"""


def chapter_emotion_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rate of each emotion per chapter and flag the most frequent emotion."""
    library = Library(spark, folder)
    return sentiment.chapter_emotions(
        views.annotated_tokens(library), library.lexicon("emotion")
    )


CHAPTER_EMOTION_PROFILE_SQL = f"""
    WITH {sql.TOKENS},
    lengths AS (SELECT work_id, chapter, count(*) AS words FROM tokens GROUP BY ALL),
    felt AS (
        SELECT work_id, chapter, sentiment AS emotion, count(*) AS n
        FROM tokens JOIN sentiment_words USING (word)
        WHERE chapter > 0 AND lexicon = 'emotion' AND NOT {sql.HAS_POLARITY} GROUP BY ALL)
    SELECT felt.*, n / words AS ratio, n = max(n) OVER (PARTITION BY work_id, chapter) AS strongest
    FROM felt JOIN lengths USING (work_id, chapter)"""


def custom_stop_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each work's sentiment with and without stop words and the honorific "miss"."""
    library = Library(spark, folder)
    base_stop_words = library.table("stop_words")
    stop_words = dictionaries.extend_stop_words(
        base_stop_words, dictionaries.MISLEADING_WORDS
    )
    tokens = views.book_tokens(library)
    return sentiment.stop_word_sentiment_impact(
        tokens, views.polarity(library), stop_words
    )


CUSTOM_STOP_SENTIMENT_SQL = f"""
    WITH {sql.LABELLED},
    signed AS (
        SELECT work_id, if(sentiment = 'positive', 1, -1) AS sign,
            word = 'miss' OR word IN (SELECT word FROM stop_words WHERE word IS NOT NULL) AS stopped
        FROM labelled)
    SELECT work_id, sum(sign)::BIGINT AS net_before, sum(if(stopped, 0, sign))::BIGINT AS net_after,
        count(*) FILTER (stopped) AS removed
    FROM signed GROUP BY work_id"""


def extreme_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most positive and most negative sentences in each work."""
    library = Library(spark, folder)
    sentences = work_sentences(library.lines())
    return sentiment.extreme_sentences(sentences, library.table("word_scores"))


EXTREME_SENTENCES_SQL = f"""
    WITH {sql.SENTENCES}
    SELECT * FROM (
        SELECT work_id, pos, sentence, sum(score)::BIGINT AS score
        FROM (SELECT *, unnest({sql.split_words("sentence")}) AS word FROM sentences)
        JOIN word_scores USING (word) GROUP BY ALL)
    WINDOW w AS (PARTITION BY work_id)
    QUALIFY score > 0 AND score = max(score) OVER w OR score < 0 AND score = min(score) OVER w"""


def news_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each news document's term counts by finance lexicon label."""
    library = Library(spark, folder)
    counts = filter_valid_triplets(library.table("news_terms"))
    return sentiment.document_sentiment(
        counts, library.lexicon("finance"), dictionaries.FINANCE_LABELS
    )


_FINANCE_LABEL_SUMS = ", ".join(
    f"sum(if(f.sentiment = '{label}', n, 0))::BIGINT AS {label}"
    for label in dictionaries.FINANCE_LABELS
)
NEWS_TONE_SQL = f"""
    WITH {sql.CELLS}
    SELECT document, words, {_FINANCE_LABEL_SUMS}, positive - negative AS sentiment
    FROM (SELECT *, (sum(n) OVER (PARTITION BY document))::BIGINT AS words FROM cells)
    LEFT JOIN sentiment_words f ON word = term AND lexicon = 'finance' GROUP BY 1, 2"""


def approx_sentiment_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles of the per-chapter negative word ratio for each shelf."""
    library = Library(spark, folder)
    tokens = views.annotated_tokens(library)
    chapters = sentiment.chapter_negativity(tokens, views.polarity(library))
    chapters_with_shelf = chapters.join(library.catalog("shelf"), "work_id")
    return approximate_quartiles(
        chapters_with_shelf, "ratio", "shelf"
    ).withColumnRenamed("n", "chapters")


def sentiment_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Build a concordance of the top ten sentiment words, with five context words on each side."""
    library = Library(spark, folder)
    partial_counts = views.book_token_counts(library)
    lexicon = library.lexicon("polarity")
    counts = sum_partial_counts(sentiment.look_up(partial_counts, lexicon, "left_semi"))
    keywords = materialize(top_n(counts, 10, "n", []))
    return concordance(library.lines(), keywords)


SENTIMENT_CONCORDANCE_SQL = f"""
    WITH {sql.TOKENS},
    keywords AS (
        SELECT word FROM tokens
        WHERE word IN (SELECT word FROM sentiment_words WHERE lexicon = 'polarity')
        GROUP BY word QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 10)
    SELECT work_id, ord, pos, word,
        coalesce(string_agg(word, ' ') OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '')
            AS words_before,
        coalesce(string_agg(word, ' ') OVER (w ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '')
            AS words_after
    FROM tokens WINDOW w AS (PARTITION BY work_id ORDER BY ord, pos)
    QUALIFY word IN (FROM keywords)"""


def lexicon_expansion_study(spark: SparkSession, folder: str) -> DataFrame:
    """Predict labels for corpus words from their context, evaluating on held-out entries."""
    output_dir = new_scratch_dir(spark, "expansion")
    return study_lexicon_expansion(Library(spark, folder), output_dir).read("words")


def book_sentiment_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sentiment study and return its per-work summary."""
    output_dir = new_scratch_dir(spark, "sentiment-study")
    return study_sentiment(Library(spark, folder), output_dir).read("summary")


BOOK_SENTIMENT_STUDY_SQL = f"""
    WITH {sql.TRAJECTORIES},
    sizes AS (
        SELECT work_id, count(*) AS lines,
            coalesce(sum(len({sql.split_words("text")})), 0)::BIGINT AS words,
            count_if({sql.IS_NUMBERED_HEADING})::BIGINT AS chapters
        FROM lines GROUP BY work_id)
    SELECT sizes.*, sum(if(method = 'polarity', sentiment, 0))::BIGINT AS net_polarity,
        sum(if(method = 'emotion', sentiment, 0))::BIGINT AS net_emotion,
        sum(if(method = 'scores', sentiment, 0))::BIGINT AS net_score,
        first(index ORDER BY sentiment, index) FILTER (method = 'polarity') AS darkest_index
    FROM sizes LEFT JOIN trajectories USING (work_id) GROUP BY ALL"""


def chosen_book_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score each section of reading-list books with three lexicons and summarize its joy words."""
    output_dir = new_scratch_dir(spark, "chosen-books")
    return study_chosen_books(Library(spark, folder), output_dir).read("sections")


CHOSEN_BOOK_SENTIMENT_SQL = f"""
    WITH {sql.TRAJECTORIES},
    chosen AS (
        SELECT work_id FROM reading_lists
        UNION SELECT work_id FROM works SEMI JOIN reading_lists USING (title)),
    nets AS (
        SELECT work_id, index, max(sentiment) FILTER (method = 'polarity') AS net_polarity,
            max(sentiment) FILTER (method = 'emotion') AS net_emotion,
            max(sentiment) FILTER (method = 'scores') AS net_score
        FROM trajectories GROUP BY ALL),
    joys AS (
        SELECT work_id, index, sum(n)::BIGINT AS joy, first(word ORDER BY n DESC, word) AS joy_word
        FROM (SELECT work_id, index, word, count(*) AS n
              FROM tokens JOIN sentiment_words USING (word)
              WHERE lexicon = 'emotion' AND sentiment = 'joy' GROUP BY ALL)
        GROUP BY ALL)
    SELECT * REPLACE (coalesce(joy, 0) AS joy)
    FROM (SELECT DISTINCT work_id, linenumber // 80 AS index
          FROM annotated SEMI JOIN chosen USING (work_id))
    LEFT JOIN nets USING (work_id, index) LEFT JOIN joys USING (work_id, index)"""


def uploaded_lexicon_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compute coverage and net sentiment per shelf for each uploaded lexicon."""
    output_dir = new_scratch_dir(spark, "uploaded-lexicons")
    return study_uploaded_lexicons(Library(spark, folder), output_dir).read("shelves")


UPLOADED_LEXICON_STUDY_SQL = f"""
    WITH {sql.TOKENS}, {sql.UPLOADS},
    counts AS (
        SELECT shelf, word, count(*) AS n, sum(count(*)) OVER (PARTITION BY shelf) AS total
        FROM tokens LEFT JOIN works USING (work_id) GROUP BY shelf, word),
    entries AS (
        SELECT upload_id, word,
            sum(coalesce(score, (sentiment = 'positive')::INT - (sentiment = 'negative')::INT)) AS v
        FROM uploads GROUP BY ALL)
    SELECT upload_id, shelf, sum(n)::BIGINT AS matched, sum(n) / max(total) AS coverage,
        sum(n * v)::BIGINT AS sentiment
    FROM entries JOIN counts USING (word) GROUP BY ALL"""
