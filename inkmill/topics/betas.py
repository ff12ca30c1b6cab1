"""Tables with a row per term and an array of topics in each, and when they may be broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    octet_length,
    transform,
    try_divide,
    zeroifnull,
    zip_with,
)

from inkmill.operators.joins import null_safe_join
from inkmill.operators.sizing import (
    MODEL_BROADCAST_SETTING,
    broadcast_if_small,
    get_byte_limit,
)
from inkmill.sources.scratch import materialize_small
from inkmill.topics.batches import TERM_KEY, build_term_table


@dataclass(frozen=True)
class Betas:
    """Topic probabilities on their way to the tasks.

    A small model travels as a ``broadcast``. Any other stays a ``table`` of ``model, term, beta``
    with an array of topics per row.
    """

    topics: int
    table: DataFrame | None = None
    broadcast: Broadcast | None = None

    @classmethod
    def as_given(cls, table: DataFrame, topics: int) -> Betas:
        """Probabilities that are used as they are."""
        if not is_broadcastable(table, topics):
            return cls(topics, table=table)
        local = build_term_table(table.toArrow(), "beta", topics)
        return cls(topics, broadcast=table.sparkSession.sparkContext.broadcast(local))

    @classmethod
    def from_counts(
        cls, counts: DataFrame, topics: int, smoothing: float, local: pa.Table | None
    ) -> Betas:
        """Each term's share of its topic's smoothed ``counts``; ``local`` is a small one's copy."""
        if local is None:
            return cls(topics, table=normalize(counts, topics, smoothing))
        terms, plain = build_term_table(local, "counts", topics)
        smoothed = plain + smoothing
        model = pc.dictionary_encode(local["model"].combine_chunks()).indices.to_numpy()
        totals = np.array([np.bincount(model, topic)[model] for topic in smoothed])
        beta = smoothed / np.where(totals, totals, 1)
        return cls(
            topics, broadcast=counts.sparkSession.sparkContext.broadcast((terms, beta))
        )

    def release(self) -> None:
        """Free the executors' copies. They would be sent again if they were still needed."""
        if self.broadcast:
            self.broadcast.unpersist()


def is_broadcastable(terms: DataFrame, topics: int, passes: int = 1) -> bool:
    """Measure whether a table of terms and their topics may be collected and broadcast.

    A fit does that anew in each of its ``passes``, so they share the limit.
    """
    size = terms.agg(F.sum(octet_length("term") + 8 * (topics + 3))).first()[0] or 0
    return size * passes <= get_byte_limit(terms.sparkSession, MODEL_BROADCAST_SETTING)


def sum_by_topic(topics: int, column: str = "counts") -> Column:
    """Aggregate: the element-wise sum of an array column."""
    sums = (F.sum(col(column)[topic]) for topic in range(topics))
    return array(*sums).cast("array<double>")


def normalize(counts: DataFrame, topics: int, smoothing: float) -> DataFrame:
    """``model, term, beta`` from ``model, term, counts``. A topic without counts is all zeros."""
    smoothed = counts.withColumn(
        "counts", transform("counts", lambda count: count + smoothing)
    )
    # The plain counts add up exactly, in whatever order they arrive.
    sums = (
        F.sum(col("counts")[topic]) + smoothing * F.count("*")
        for topic in range(topics)
    )
    sums = array(*sums).cast("array<double>").alias("totals")
    totals = materialize_small(counts.groupBy("model").agg(sums))
    beta = zip_with(
        "counts", "totals", lambda n, total: zeroifnull(try_divide(n, total))
    )
    with_totals = null_safe_join(smoothed, broadcast_if_small(totals), ["model"])
    return with_totals.select(*TERM_KEY, beta.alias("beta"))


def explode_topics(table: DataFrame, column: str, numbers: Sequence[int]) -> DataFrame:
    """Unpack an array column into ``topic`` and its value."""
    kept = [other for other in table.columns if other != column]
    entries = inline(arrays_zip(lit(list(numbers)).cast("array<int>"), column))
    return table.select(*kept, entries.alias("topic", column))
