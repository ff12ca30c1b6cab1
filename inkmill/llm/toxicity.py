"""Toxicity scores from a bidirectional GRU with attention over word and character inputs.

The network is trained on a bounded sample of the labelled documents. This also bounds the model
size, so the model is broadcast and the corpus is scored without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from inkmill.llm.arrays import slice_text_batches
from inkmill.llm.text_network import TextNetwork, train
from inkmill.llm.workspace import workspace


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for sampling and training.

    The sample holds whole texts, up to ``documents_per_class`` and ``bytes_per_class``.

    A sampled text is skipped if at least ``copied_share`` of its five-word shingles occur in
    earlier texts of either class, since incidental words in near-duplicates would look predictive.
    Set it to None to train on every sampled text; do so if toxic examples are edits of clean ones.
    """

    documents_per_class: int = 2000
    bytes_per_class: int = 4 << 20
    copied_share: float | None = 0.5
    steps: int = 450
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Wraps a trained ``network``. If it is None for lack of examples, all texts score 0."""

    network: TextNetwork | None

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the toxicity probability, from 0 to 1, of each ``text``'s highest-scoring window.

        All windows are scored, regardless of text length. A text that is null or has no words
        scores 0, duplicate rows get the same score, and an existing ``output_col`` is replaced.
        Empty input returns no rows.
        """
        return docs.withColumn(output_col, self._scores(docs.sparkSession))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        return docs.filter(self._scores(docs.sparkSession) < threshold)

    def _scores(self, spark: SparkSession) -> Column:
        if self.network is None:
            return lit(0.0)
        broadcast_params = spark.sparkContext.broadcast(vars(self.network))

        @arrow_udf("double")
        def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            network = TextNetwork(**broadcast_params.value)
            return (
                pa.array(network.scores(texts)) for texts in slice_text_batches(batches)
            )

        return toxicity_udf.asNondeterministic()(make_valid_utf8("text"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train on ``doc_id, text`` with ``labels`` of ``doc_id, toxic``, where nonzero means toxic.

    Sampling is by text hash, so duplicates count once and the result is independent of
    partitioning. A text is toxic if any of its labels is. Rows without an id, a label or words are
    excluded from training, and other columns are ignored. The class prior is computed over all
    labelled texts, so the sample limits in ``TrainingSettings`` don't affect score calibration. If
    either class has no examples, as with empty input, the model scores every text 0.
    """
    texts = docs.filter(col("text").isNotNull()).select(
        "doc_id", "text", xxhash64(lit(settings.seed), "text").alias("draw")
    )
    with workspace(docs.sparkSession) as store:
        candidates = store(_get_sample_candidates(texts, labels))
        class_sizes = dict(candidates.groupBy("toxic").count().collect())
        sample_keys = docs.sparkSession.createDataFrame(
            _select_sample(candidates, settings),
            "doc_id bigint, draw bigint, toxic boolean",
        )
    sample = texts.join(broadcast(sample_keys), ["doc_id", "draw"]).distinct()
    sample = (
        sample.withColumn("text", make_valid_utf8("text")).toArrow().sort_by("draw")
    )
    examples = sample["text"].combine_chunks(), sample["toxic"].to_numpy()
    network = train(
        *examples, class_sizes, settings.steps, settings.seed, settings.copied_share
    )
    return ToxicityModel(network)


def _get_sample_candidates(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``draw, bytes, doc_id, toxic`` per distinct labelled text, without shuffling text."""
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    return (
        texts.select(
            col("doc_id").cast("bigint"), "draw", octet_length("text").alias("bytes")
        )
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("draw", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )


def _select_sample(candidates: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Return ``doc_id, draw, toxic`` for a sample within the per-class document and byte limits."""
    toxic, clean = (
        candidates.filter(condition).orderBy("draw").limit(settings.documents_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sample = toxic.union(clean).toArrow().sort_by("draw")
    remaining_bytes = dict.fromkeys((True, False), settings.bytes_per_class)
    within_budget = []
    for label, size in zip(sample["toxic"].to_pylist(), sample["bytes"].to_pylist()):
        within_budget.append(size <= remaining_bytes[label])
        remaining_bytes[label] -= size * within_budget[-1]
    return sample.filter(pa.array(within_budget, pa.bool_())).select(
        ["doc_id", "draw", "toxic"]
    )
