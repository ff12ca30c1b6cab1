"""Tests for per-topic prior estimation, using documents sampled from known priors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from inkmill.plans import topic_models
from inkmill.sources.outputs import new_release
from inkmill.topics.batches import topic_prior_slopes
from inkmill.topics.corpus import Corpus
from tests.helpers import rows, sample_library_path

TRUE_PRIORS = (0.1, 0.4, 1.2)


def generate_corpus(spark, num_docs: int, words_per_doc: int, seed: int) -> Corpus:
    """Sample a corpus from three disjoint 20-term topics with Dirichlet prior ``TRUE_PRIORS``."""
    rng = np.random.default_rng(seed)
    beta = np.kron(np.eye(3), np.full(20, 1 / 20))
    counts = rng.multinomial(words_per_doc, rng.dirichlet(TRUE_PRIORS, num_docs) @ beta)
    cells = [(int(d), f"t{t}", int(counts[d, t])) for d, t in np.argwhere(counts)]
    return Corpus.from_cells(
        spark.createDataFrame(cells, "document bigint, term string, n bigint")
    )


def log_likelihood(topic_counts: np.ndarray, alphas: np.ndarray) -> float:
    log_norm = math.lgamma(alphas.sum()) - math.lgamma(
        alphas.sum() + topic_counts.sum()
    )
    return log_norm + sum(
        math.lgamma(a + n) - math.lgamma(a) for a, n in zip(alphas, topic_counts)
    )


def test_log_likelihood_gradient_and_hessian_match_finite_differences():
    topic_counts = np.array([0.0, 2.5, 40.0])
    alphas = np.array(TRUE_PRIORS)
    eps = 1e-3
    steps = eps * np.eye(3)
    proportions = alphas / alphas.sum()

    def approx_grad(point: np.ndarray) -> np.ndarray:
        values = [
            [log_likelihood(topic_counts, point * np.exp(s)) for s in offsets]
            for offsets in (steps, -steps)
        ]
        return np.subtract(*values) / (2 * eps)

    expected_hessian = [
        (approx_grad(alphas * np.exp(s)) - approx_grad(alphas * np.exp(-s))) / (2 * eps)
        for s in steps
    ]
    derivatives = topic_prior_slopes(topic_counts[:, None], TRUE_PRIORS)[:, 0]
    assert derivatives[:3] == pytest.approx(approx_grad(alphas), abs=1e-5)
    hessian = np.diag(derivatives[3:6]) + derivatives[6] * np.outer(
        proportions, proportions
    )
    assert hessian == pytest.approx(np.array(expected_hessian), abs=1e-5)


def test_prevalence_approximates_mean_topic_proportions(spark):
    report = topic_models.topic_prevalence(
        spark, sample_library_path("sf0.01")
    ).collect()
    assert sorted(row.topic for row in report) == [1, 2, 3, 4]
    assert sum(row.prevalence for row in report) == pytest.approx(1)
    assert all(abs(row.prevalence - row.mean_share) < 0.1 for row in report)
