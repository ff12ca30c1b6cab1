"""Compare each author's word frequencies with those of a baseline author."""

from __future__ import annotations

from pyspark.sql.functions import col

from inkmill import views
from inkmill.operators import frequency
from inkmill.sources.library import Library
from inkmill.sources.outputs import Release, new_release


def study_vocabularies(library: Library, output: str, baseline: str) -> Release:
    """Test how closely each author's word frequencies correlate with a baseline author's.

    The text is scanned once to compute ``word_counts`` per author. The other tables are derived
    from it: the baseline's ``frequent_words``, the paired word proportions in ``frequency_gaps``,
    a correlation test per author in ``correlations``, and a ``summary`` per author.
    """
    with new_release(library.spark, output) as release:
        counts = release.write("word_counts", views.author_vocabularies(library))
        baseline_counts = counts.filter(col("author") == baseline).drop("author")
        paired_frequencies = frequency.join_with_baseline(counts, "author", baseline)
        release.write_all(
            {
                "frequent_words": frequency.frequent_words(baseline_counts),
                "frequency_gaps": frequency.frequency_gaps(paired_frequencies),
                "correlations": frequency.baseline_correlation(
                    counts, "author", baseline
                ),
                "summary": frequency.vocabulary_summary(counts, "author", baseline),
            }
        )
    return release
