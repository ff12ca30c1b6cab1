"""Topic model evaluation: goodness of fit, topic count selection and stability across seeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    exp,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from inkmill.functions.numeric import deterministic_random
from inkmill.operators.reshape import stack
from inkmill.session import run_concurrently
from inkmill.sources.scratch import materialize
from inkmill.topics.corpus import Corpus
from inkmill.topics.lda import LdaSettings, TopicModel, fit_topics, strongest_topics
from inkmill.topics.prior import fit_with_prior


def fit_report(model: TopicModel, corpus: Corpus) -> DataFrame:
    """Return one row with the corpus size, the model's perplexity and a single-topic baseline."""
    term_totals = corpus.cells().groupBy("term").agg(F.sum("n").alias("n"))
    entropy = log(F.sum("n")) - F.sum(col("n") * log("n")) / F.sum("n")
    return stack([term_totals, model.mixtures(corpus)]).agg(
        lit(model.settings.topics).alias("topics"),
        count("words").alias("documents"),
        count("term").alias("terms"),
        zeroifnull(F.sum("n")).alias("occurrences"),
        exp(entropy).alias("base_perplexity"),
        _perplexity().alias("perplexity"),
    )


def compare_topic_counts(
    corpus: Corpus,
    candidates: Sequence[int] = (1, 2, 3, 5),
    seed: int = 1234,
    held_out: float = 0.2,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit a model per candidate topic count and return its perplexity on ``held_out`` documents.

    The ``recommended`` count is the smallest with perplexity within a relative ``tolerance`` of
    the best. Out-of-vocabulary words cannot be scored and are counted in ``unknown_words``.
    """
    train_corpus, test_corpus = _train_test_split(corpus, held_out, seed)

    def fit_and_score(num_topics: int) -> DataFrame:
        model = fit_topics(train_corpus, LdaSettings(num_topics, seed))
        return model.mixtures(test_corpus, blind=True).agg(
            lit(num_topics).alias("topics"),
            count("*").alias("held_out_documents"),
            zeroifnull(F.sum("words")).alias("scored_words"),
            zeroifnull(F.sum("unknown_words")).alias("unknown_words"),
            _perplexity().alias("perplexity"),
        )

    scores = materialize(
        stack(
            run_concurrently(corpus.documents.sparkSession, fit_and_score, candidates)
        )
    )
    min_perplexity = scores.agg(F.min("perplexity")).scalar()
    within_tolerance = scores.filter(
        col("perplexity") <= min_perplexity * (1 + tolerance)
    )
    recommended_count = within_tolerance.agg(F.min("topics")).scalar()
    return scores.withColumn("recommended", col("topics").eqNullSafe(recommended_count))


def compare_priors(
    corpus: Corpus, settings: LdaSettings, held_out: float = 0.2
) -> DataFrame:
    """Return ``alpha``, ``eta`` and held-out perplexity for ``fixed`` and ``estimated`` priors."""
    train_corpus, test_corpus = _train_test_split(corpus, held_out, settings.seed)
    models = {
        "fixed": fit_topics(train_corpus, settings),
        "estimated": fit_with_prior(train_corpus, settings).model,
    }
    return stack(
        model.mixtures(test_corpus, blind=True).agg(
            lit(name).alias("prior"),
            lit(model.settings.alpha).alias("alpha"),
            lit(model.settings.eta).alias("eta"),
            count("*").alias("held_out_documents"),
            _perplexity().alias("perplexity"),
        )
        for name, model in models.items()
    )


def seed_stability(corpus: Corpus, settings: LdaSettings, other_seed: int) -> DataFrame:
    """Return each document's dominant topic from two same-seed fits and one with ``other_seed``.

    Topic IDs are arbitrary, so those from ``other_seed`` are aligned with the first fit.
    """
    seeds = {
        "topic": settings.seed,
        "topic_again": settings.seed,
        "topic_other": other_seed,
    }

    def fit_and_assign(column: str) -> DataFrame:
        model = fit_topics(corpus, replace(settings, seed=seeds[column]))
        dominant_topics = strongest_topics(model.mixtures(corpus))
        return dominant_topics.select("document", col("topic").alias(column))

    fits = stack(run_concurrently(corpus.documents.sparkSession, fit_and_assign, seeds))
    assignments = materialize(
        fits.groupBy("document").agg(*(F.max(name).alias(name) for name in seeds))
    )
    pair_counts = assignments.groupBy("topic_other", "topic").count().collect()
    topic_mapping = lit(
        match_topics(
            {(other, first): n for other, first, n in pair_counts}, settings.topics
        )
    )
    return assignments.withColumn(
        "topic_other", element_at(topic_mapping, col("topic_other"))
    )


def match_topics(
    pair_scores: Mapping[tuple[int, int], float], num_topics: int
) -> list[int]:
    """Map another fit's topic IDs to the first fit's, given ``(other, first)`` agreement scores."""

    def score_mapping(mapping: Sequence[int]) -> int:
        return sum(pair_scores.get(pair, 0) for pair in enumerate(mapping, start=1))

    mapping = list(range(1, num_topics + 1))
    while True:
        swaps = (
            [
                b if topic_id == a else a if topic_id == b else topic_id
                for topic_id in mapping
            ]
            for a in mapping
            for b in mapping
        )
        best = max(swaps, key=score_mapping)
        if score_mapping(best) <= score_mapping(mapping):
            return mapping
        mapping = best


def _train_test_split(
    corpus: Corpus, test_fraction: float, seed: int
) -> tuple[Corpus, Corpus]:
    """Split the documents into a training corpus and a test corpus."""
    random_value = deterministic_random(lit("held out"), "document", lit(seed))
    # A small corpus may have no value below the threshold, so always hold out the lowest one.
    is_held_out = random_value <= max(
        test_fraction, corpus.documents.agg(F.min(random_value)).first()[0] or 0
    )
    train_corpus = replace(corpus, documents=corpus.documents.filter(~is_held_out))
    return train_corpus, replace(corpus, documents=corpus.documents.filter(is_held_out))


def _perplexity() -> Column:
    return exp(-try_divide(F.sum("log_likelihood"), F.sum("words")))
