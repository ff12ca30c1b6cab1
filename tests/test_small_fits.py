"""Tests for fitting topic models on small corpora."""

from __future__ import annotations

import pytest

from inkmill.operators.sizing import SINGLE_TASK_SETTING, estimated_bytes
from inkmill.sources.scratch import materialize
from inkmill.topics.betas import normalize
from tests.helpers import rows


def test_model_size_estimate_does_not_square_each_iteration(spark):
    counts = spark.createDataFrame(
        [(0, "oak", [1.0])], "model int, term string, c array<double>"
    )
    for _ in range(6):
        counts = materialize(normalize(counts.toDF("model", "term", "counts"), 1, 0.01))
    assert estimated_bytes(counts).bit_length() < 200
