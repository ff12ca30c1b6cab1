"""Inference with an externally trained model, available only as a ``topic, term, beta`` table.

Its priors are unknown, so mixtures are estimated by plain EM: each word occurrence is allocated
across topics in proportion to the document's topic share times the word's beta.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    lit,
    transform,
    when,
)

from inkmill.functions.numeric import flush_to_zero
from inkmill.operators.sizing import broadcast_if_small
from inkmill.topics.batches import Inference
from inkmill.topics.betas import Betas, normalize, explode_topics, sum_by_topic
from inkmill.topics.corpus import Corpus

NEGLIGIBLE_PROBABILITY = 1e-100
_TIE_TOLERANCE = 1e-9


class ImportedModel:
    """A model backed by a beta table. Missing betas are 0; *known* terms have a positive beta."""

    def __init__(self, beta: DataFrame):
        self.numbers = sorted(
            row.topic for row in beta.select("topic").distinct().collect()
        )
        topic = col("topic")
        topic_betas = (
            F.max(when(topic == n, col("beta")).otherwise(0)) for n in self.numbers
        )
        by_term = beta.filter(col("beta") > 0).groupBy("term")
        terms = by_term.agg(
            array(*topic_betas).cast("array<double>").alias("beta"),
            F.sum("beta").alias("total"),
        )
        # Only the ratios of a term's betas matter, so normalize them to sum to 1 to avoid underflow.
        normalized = transform("beta", lambda value: value / col("total"))
        self.terms = terms.select("term", normalized.alias("beta"))

    def word_shares(self, tokens: DataFrame, by: Sequence[str]) -> DataFrame:
        """Approximate each group's topic ``share`` by allocating words using only their betas."""
        word_weights = self.terms.toDF("word", "counts")
        sums = (
            tokens.join(broadcast_if_small(word_weights), "word")
            .groupBy(*by)
            .agg(
                F.count("*").alias("known_words"),
                sum_by_topic(len(self.numbers)).alias("parts"),
            )
        )
        share = (col("parts") / col("known_words")).alias("share")
        shares = explode_topics(sums, "parts", self.numbers)
        return shares.select(*by, "topic", "known_words", share)

    def infer(self, cells: DataFrame, steps: int = 20) -> DataFrame:
        """Infer ``document, topic, gamma`` with fixed betas. All steps run in a single pass."""
        mixtures = self._corpus(cells).mixtures(Inference(0, steps), self._betas())
        gamma = flush_to_zero(col("gamma"), NEGLIGIBLE_PROBABILITY).alias("gamma")
        return explode_topics(mixtures, "gamma", self.numbers).select(
            "document", "topic", gamma
        )

    def assign_words(self, cells: DataFrame, steps: int = 20) -> DataFrame:
        """Return each cell's most likely ``topic`` (the first if tied) and its ``probability``."""
        cell_counts = self._corpus(cells).cell_counts(
            Inference(0, steps), self._betas()
        )
        n = col("n")
        max_probability = col("probability")
        is_max = transform(
            "counts", lambda count: count / n >= max_probability - _TIE_TOLERANCE
        )
        topic = lit(self.numbers).cast("array<int>")[array_position(is_max, True) - 1]
        assigned = cell_counts.withColumn("probability", array_max("counts") / n)
        return assigned.select(
            "document", "term", "n", topic.alias("topic"), "probability"
        )

    def refine(self, cells: DataFrame, steps: int = 10) -> DataFrame:
        """Return ``topic, term, beta`` adapted to a corpus by jointly updating shares and betas.

        Each step scans the corpus once, using the current betas and a narrow table of the shares.
        """
        if steps < 1:
            raise ValueError("refining takes at least one step")
        corpus = self._corpus(cells)
        num_topics = len(self.numbers)
        betas, uses = self._betas(), None
        for remaining_steps in reversed(range(steps)):
            counts, uses = corpus.em_step(betas, uses)
            betas.release()
            if remaining_steps:
                # These terms are a subset of the model's, so collecting is safe if it was broadcast.
                local_counts = counts.toArrow() if betas.broadcast else None
                betas = Betas.from_counts(counts, num_topics, 0.0, local_counts)
        beta = flush_to_zero(col("beta"), NEGLIGIBLE_PROBABILITY).alias("beta")
        refined = normalize(counts, num_topics, smoothing=0.0)
        return explode_topics(refined, "beta", self.numbers).select(
            "topic", "term", beta
        )

    def _corpus(self, cells: DataFrame) -> Corpus:
        known_terms = broadcast_if_small(self.terms.select("term"))
        return Corpus.from_cells(cells.join(known_terms, "term", "left_semi"))

    def _betas(self) -> Betas:
        return Betas.as_given(self.terms.withColumn("model", lit(0)), len(self.numbers))
