"""Jobs that learn a dictionary from the corpus and write it alongside their results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from inkmill import views
from inkmill.operators import expansion
from inkmill.operators.passages import work_sentences
from inkmill.operators.reshape import stack
from inkmill.operators.sequences import word_sections
from inkmill.operators.sizing import broadcast_if_small
from inkmill.operators.tokens import partial_word_counts, tokenize_words
from inkmill.segmentation.abbreviations import learn_abbreviations
from inkmill.segmentation.vocabulary import (
    VocabularySettings,
    learn_vocabulary,
    split_words,
)
from inkmill.sources.library import Library
from inkmill.sources.outputs import Release, new_release
from inkmill.sources.scratch import materialize


def segment_texts(
    texts: DataFrame,
    output: str,
    text_col: str = "text",
    settings: VocabularySettings = VocabularySettings(),
) -> Release:
    """Learn a ``vocabulary`` from unspaced text, and write ``texts`` segmented into ``pieces``."""
    with new_release(texts.sparkSession, output) as release:
        vocabulary = release.write(
            "vocabulary", learn_vocabulary(texts, text_col, settings)
        )
        release.write("texts", split_words(texts, vocabulary, text_col, settings))
    return release


def segment_books(library: Library, output: str, max_length: int = 20) -> Release:
    """Segment books into words with a learned vocabulary, for scripts written without spaces."""
    unsegmented = tokenize_words(views.unique_lines(library)).withColumnRenamed(
        "word", "text"
    )
    return segment_texts(
        unsegmented, output, settings=VocabularySettings(max_length=max_length)
    )


def split_sentences(library: Library, output: str) -> Release:
    """Learn the corpus's ``abbreviations``, and write ``sentences`` without splitting on them."""
    with new_release(library.spark, output) as release:
        abbreviations = release.write(
            "abbreviations", learn_abbreviations(views.unique_lines(library))
        )
        release.write(
            "sentences", work_sentences(library.lines(), abbreviations=abbreviations)
        )
    return release


def expand_lexicon(
    lines: DataFrame,
    lexicon: DataFrame,
    output: str,
    min_count: int = 20,
    hold_out_every: int = 5,
) -> Release:
    """Infer word polarities from co-occurrence with seed words in a ``word, sentiment`` lexicon.

    Some labelled words are held out as a test set. ``words`` scores each non-seed word that occurs
    at least ``min_count`` times, with its ``known`` label if held out. ``accuracy`` summarizes the
    test results. In the expanded ``lexicon``, ``origin`` is either ``given`` or ``learned``.
    """
    base_lexicon = materialize(expansion.unambiguous_polarities(lexicon))
    matched_words = (
        partial_word_counts(lines)
        .join(broadcast_if_small(base_lexicon), "word")
        .select(*base_lexicon.columns)
    )
    labelled = expansion.mark_held_out(
        materialize(matched_words.distinct()), hold_out_every
    )
    seeds = labelled.filter(~col("held_out")).drop("held_out")
    test_labels = labelled.filter("held_out").select(
        "word", col("sentiment").alias("known")
    )
    scored = expansion.score_by_cooccurrence(
        word_sections(lines, expansion.SECTION_WORDS), seeds
    )
    scored = scored.filter(col("n") >= min_count).join(test_labels, "word", "left")
    with new_release(lines.sparkSession, output) as release:
        words = release.write(
            "words", scored.select("word", "n", "known", "score", "sentiment")
        )
        learned_lexicon = words.filter(col("known").isNull()).select(
            "word", "sentiment", "score"
        )
        lexicons_by_origin = {"given": base_lexicon, "learned": learned_lexicon}
        expanded_lexicon = stack(
            df.withColumn("origin", lit(origin))
            for origin, df in lexicons_by_origin.items()
        )
        release.write_all(
            {
                "lexicon": expanded_lexicon,
                "accuracy": expansion.held_out_accuracy(words),
            }
        )
    return release


def study_lexicon_expansion(
    library: Library, output: str, lexicon: str = "polarity"
) -> Release:
    """Expand one of the library's lexicons to the corpus vocabulary, and evaluate the result."""
    return expand_lexicon(library.lines(), library.lexicon(lexicon), output)
