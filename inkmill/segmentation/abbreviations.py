"""Unsupervised abbreviation detection based on how often a word has a trailing period.

Abbreviations almost always end in a period, while even words that commonly end sentences often
appear without one. Words are classified by the log-likelihood ratio of these two hypotheses, with
a length penalty because abbreviations are short (based on Kiss and Strunk 2006). No word list is
used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    least,
    length,
    lit,
    ln,
    rtrim,
    substring_index,
    when,
)

from inkmill.functions.text import WORD_WITH_PERIODS
from inkmill.operators.tokens import partial_word_counts


@dataclass(frozen=True)
class AbbreviationSettings:
    """Hypothesis parameters and log-likelihood ratio threshold (in nats) for abbreviations.

    An abbreviation has a trailing period with probability ``abbreviation_rate``. For any other
    word, the probability is its maximum likelihood estimate, capped at ``word_rate``.
    """

    abbreviation_rate: float = 0.99
    word_rate: float = 0.5
    min_evidence: float = 3.0
    evidence_per_letter: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.word_rate < self.abbreviation_rate < 1:
            raise ValueError(
                "the rates must lie between 0 and 1, with the word's the lower"
            )


def learn_abbreviations(
    texts: DataFrame, settings: AbbreviationSettings = AbbreviationSettings()
) -> DataFrame:
    """Detect abbreviations in the ``text`` column and return ``abbreviation, n, stopped, evidence``.

    Abbreviations are lowercase and include the trailing period, like ``mr.`` or ``i.e.``. ``n``
    counts all occurrences and ``stopped`` counts those followed by a single period (not an
    ellipsis). ``evidence`` is the log-likelihood ratio. Numbers are excluded.
    """
    word = col("word")
    n = col("n")
    n_with_period = col("stopped")
    has_period = word.endswith(".") & ~word.endswith("..")
    word_counts = (
        partial_word_counts(texts, pattern=WORD_WITH_PERIODS)
        .groupBy(rtrim(word, lit(".")).alias("word"))
        .agg(F.sum(n).alias("n"), F.sum(when(has_period, n)).alias("stopped"))
    )
    p_abbrev = settings.abbreviation_rate
    p_word = least(n_with_period / n, lit(settings.word_rate))
    llr = n_with_period * ln(p_abbrev / p_word) + (n - n_with_period) * ln(
        (1 - p_abbrev) / (1 - p_word)
    )
    last_segment_length = length(substring_index(word, ".", -1))
    threshold = (
        settings.min_evidence + settings.evidence_per_letter * last_segment_length
    )
    return word_counts.filter((llr >= threshold) & word.rlike(r"\p{L}")).select(
        concat(word, lit(".")).alias("abbreviation"),
        n,
        n_with_period,
        llr.alias("evidence"),
    )
