"""A topic model trained incrementally on a stream of ``document, term, n`` rows."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, transform

from inkmill.operators.joins import build_pushdown_filter
from inkmill.operators.matrix import filter_valid_triplets, aggregate_triplets
from inkmill.operators.reshape import stack
from inkmill.operators.sizing import broadcast_if_small
from inkmill.sources.outputs import (
    StoredTable,
    latest_release,
    new_release,
    list_releases,
)
from inkmill.sources.scratch import materialize
from inkmill.streaming.runner import StreamJob
from inkmill.topics.betas import sum_by_topic
from inkmill.topics.corpus import Corpus
from inkmill.topics.evaluation import match_topics
from inkmill.topics.lda import LdaSettings, TopicModel, fit_topics

REFIT_GROWTH = 2.0

_LEDGER_SCHEMA = "document bigint, term string, n bigint, counts array<double>"


def load_current_model(spark: SparkSession, output: str) -> TopicModel:
    """Load the latest model saved by ``learn_topics``."""
    return TopicModel.load(latest_release(spark, f"{output}/model"))


def learn_topics(
    triplets: DataFrame,
    output: str,
    settings: LdaSettings,
    refit_growth: float = REFIT_GROWTH,
) -> StreamJob:
    """Build a job that trains a topic model on rows in any order; its result is the beta table.

    Each batch reruns inference on the affected documents in full and replaces their counts.
    Whenever the total word count crosses a power of ``refit_growth``, the model is refitted from
    scratch, preserving topic IDs, to recover from a poor initial fit. At 2, all refits together
    cost about twice the last one. At 1 every batch runs a full fit, and at infinity only the first.
    """
    if not refit_growth >= 1:
        raise ValueError(f"refit_growth must be at least 1, not {refit_growth}")
    spark = triplets.sparkSession
    ledger = StoredTable(spark, f"{output}/cells", _LEDGER_SCHEMA, ["document"])
    learner = _IncrementalTopicLearner(
        ledger, f"{output}/model", settings, refit_growth
    )

    def read_beta() -> DataFrame:
        if not list_releases(spark, learner.folder):
            return spark.createDataFrame([], "topic int, term string, beta double")
        return load_current_model(spark, output).beta()

    return StreamJob(filter_valid_triplets(triplets), output, learner.learn, read_beta)


def is_refit_due(words_before: int, words_after: int, growth: float) -> bool:
    """Return whether this is the first batch or the word count crosses a power of ``growth``."""
    if not words_before or growth == 1:
        return True
    before, after = (
        math.log2(words) // math.log2(growth) for words in (words_before, words_after)
    )
    return after > before


@dataclass(frozen=True)
class _IncrementalTopicLearner:
    """Maintains the model in ``folder`` as the sum of the per-cell topic counts in ``ledger``."""

    ledger: StoredTable
    folder: str
    settings: LdaSettings
    refit_growth: float

    def learn(self, batch_df: DataFrame, number: int) -> None:
        """Update the ledger, then the model. A replayed batch reads the same ledger snapshot."""
        spark = self.ledger.spark
        releases = list_releases(spark, self.folder)
        new_words = batch_df.agg(F.sum("n")).first()[0]
        if (releases and releases[-1].number >= number) or not new_words:
            return
        model = TopicModel.load(releases[-1]) if releases else None
        word_count = _words(model) if model else 0
        should_refit = is_refit_due(
            word_count, word_count + new_words, self.refit_growth
        )
        prev_df = self.ledger.read(as_of=number - 1)
        if not should_refit:
            affected_docs = materialize(batch_df.select("document").distinct())
            prev_df = prev_df.filter(build_pushdown_filter(affected_docs, "document"))
            prev_df = prev_df.join(
                broadcast_if_small(affected_docs), "document", "left_semi"
            )
        corpus = Corpus.from_cells(aggregate_triplets(stack([prev_df, batch_df])))
        inference_model = self._refitted(corpus, model) if should_refit else model
        count_dfs = [materialize(inference_model.cell_counts(corpus))]
        self.ledger.write(count_dfs[0], number=number)
        if not should_refit:
            retractions = prev_df.withColumn(
                "counts", transform("counts", lambda count: -count)
            )
            count_dfs += [model.counts, retractions]
        topic_sums = sum_by_topic(self.settings.topics).alias("counts")
        counts = (
            stack(count_dfs).groupBy("term").agg(topic_sums).withColumn("model", lit(0))
        )
        with new_release(spark, self.folder, number) as release:
            TopicModel(counts, self.settings).save(release)

    def _refitted(self, corpus: Corpus, prev_model: TopicModel | None) -> TopicModel:
        model = fit_topics(corpus, self.settings)
        if prev_model is None:
            return model
        joined = model.beta().join(
            prev_model.beta().toDF("was", "term", "old_beta"), "term"
        )
        overlaps = (
            joined.groupBy("topic", "was")
            .agg(F.sum(least("beta", "old_beta")))
            .collect()
        )
        old_ids = match_topics(
            {(new, old): n for new, old, n in overlaps}, self.settings.topics
        )
        renumbered = array(
            *(col("counts")[old_ids.index(old)] for old in sorted(old_ids))
        )
        return TopicModel(model.counts.withColumn("counts", renumbered), self.settings)


def _words(model: TopicModel) -> int:
    return round(
        model.counts.select(explode("counts").alias("n")).agg(F.sum("n")).first()[0]
    )
