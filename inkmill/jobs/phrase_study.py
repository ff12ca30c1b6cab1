"""Sentiment analysis with a scored lexicon of words, phrases and emoticons."""

from __future__ import annotations

from inkmill.operators import phrases
from inkmill.operators.sentiment import SECTION_LINES
from inkmill.sources.library import Library
from inkmill.sources.outputs import Release, new_release


def study_phrases(
    library: Library, output: str, section_lines: int = SECTION_LINES
) -> Release:
    """Match the scored lexicon against all works, longest entry first, and aggregate sentiment.

    Matching runs once. ``matches`` holds every occurrence of an entry with its position,
    ``sections`` the sentiment per section of each work, and ``contributions`` each entry's
    contribution to each work's score.
    """
    lines = library.lines()
    with new_release(library.spark, output) as release:
        entries = release.write(
            "entries", phrases.normalize_phrase_entries(library.table("word_scores"))
        )
        matches = release.write("matches", phrases.locate_phrases(lines, entries))
        release.write_all(
            {
                "sections": phrases.phrase_sentiment_by_section(
                    matches, entries, lines, section_lines
                ),
                "contributions": phrases.contributions(matches, entries),
            }
        )
    return release
