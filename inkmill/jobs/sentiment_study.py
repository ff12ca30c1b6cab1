"""Compute sentiment by section, word and chapter from book lines and three lexicons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, explode, struct, when

from inkmill import views
from inkmill.functions.text import words
from inkmill.operators import sentiment
from inkmill.operators.dictionaries import filter_by_labels
from inkmill.operators.frequency import cloud_weights
from inkmill.operators.lines import annotate_lines
from inkmill.operators.tokens import count_words, remove_stop_words
from inkmill.sources.library import Library
from inkmill.sources.outputs import Release, new_release


def study_sentiment(
    library: Library, output: str, section_lines: int = sentiment.SECTION_LINES
) -> Release:
    """Score every work's sections, words and chapters with three lexicons.

    Lines are numbered and tokenized once and written to ``line_words``. The other tables are
    derived from it: ``sections``, ``joy_words`` and ``most_negative_chapters`` per work,
    ``word_contributions`` with its ``word_matrix`` and ``top_words``, the ``word_cloud`` and
    ``comparison_cloud`` weights, and a ``summary`` per work.
    """
    polarity_lexicon = views.polarity(library)
    joy_lexicon = filter_by_labels(library.lexicon("emotion"), ["joy"])
    methods = views.sentiment_methods(library)
    line_words = annotate_lines(library.lines()).select(
        "work_id", "linenumber", "chapter", words("text").alias("words")
    )
    with new_release(library.spark, output) as release:
        line_words = release.write("line_words", line_words)
        tokens = line_words.withColumn("word", explode("words")).drop("words")
        content_tokens = remove_stop_words(tokens, library.table("stop_words"))
        joy_words = sentiment.sentiment_word_counts(tokens, joy_lexicon, ["work_id"])
        sections, contributions, *_ = release.write_all(
            {
                "sections": sentiment.compare_lexicons(tokens, methods, section_lines),
                "word_contributions": sentiment.sentiment_word_counts(
                    tokens, polarity_lexicon
                ),
                "joy_words": joy_words.drop("sentiment"),
                "most_negative_chapters": sentiment.most_negative_chapters(
                    tokens, polarity_lexicon
                ),
                "word_cloud": cloud_weights(count_words(content_tokens)),
            }
        )
        matrix = sentiment.sentiment_matrix(contributions)
        release.write_all(
            {
                "top_words": sentiment.top_sentiment_words(contributions),
                "word_matrix": matrix,
                "comparison_cloud": sentiment.comparison_weights(matrix),
                "summary": _summarize_works(line_words, sections),
            }
        )
    return release


def _summarize_works(line_words: DataFrame, sections: DataFrame) -> DataFrame:
    def when_method(method: str, value: Column) -> Column:
        return when(col("method") == method, value)

    net_columns = {
        "net_polarity": "polarity",
        "net_emotion": "emotion",
        "net_score": "scores",
    }
    size_stats = line_words.groupBy("work_id").agg(
        count("*").alias("lines"),
        F.sum(array_size("words")).alias("words"),
        F.max("chapter").alias("chapters"),
    )
    sentiment_stats = sections.groupBy("work_id").agg(
        *(
            F.sum(when_method(method, col("sentiment"))).alias(name)
            for name, method in net_columns.items()
        ),
        F.min(when_method("polarity", struct("sentiment", "index")))["index"].alias(
            "darkest_index"
        ),
    )
    return size_stats.join(sentiment_stats, "work_id", "left").fillna(
        0, ["words", *net_columns]
    )
