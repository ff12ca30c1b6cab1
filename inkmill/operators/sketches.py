"""Approximate aggregations in fixed memory per group. Sketches are mergeable, so tolerate skew."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
)

from inkmill.operators.statistics import QUARTILES

# The error of a frequent-items sketch that tracks m words is at most this factor times total / m.
_FREQUENT_ITEMS_ERROR = 3.5


def vocabulary_sizes(tokens: DataFrame, by: str, precision_bits: int = 14) -> DataFrame:
    """Compute each group's exact ``words`` count and approximate ``distinct_words`` count.

    The default HyperLogLog precision has a standard error of 0.8% and uses at most 16 KB.
    """
    sketch = hll_sketch_agg("word", precision_bits)
    return tokens.groupBy(by).agg(
        count("*").alias("words"), hll_sketch_estimate(sketch).alias("distinct_words")
    )


def approximate_frequent_words(
    tokens: DataFrame, by: str, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find all words with at least ``share`` of their group's ``total``, with an estimated ``n``.

    Each estimate is within ``error`` times the total, so no word with a true share below
    ``share - 2 * error`` is returned.
    """
    if not 0 < error < share / 2:
        raise ValueError("error must be above 0 and below half of share")
    k = math.ceil(1 / (share - 2 * error))
    max_items_tracked = max(k, math.ceil(_FREQUENT_ITEMS_ERROR / error))
    top_words = call_function(
        "approx_top_k", col("word"), lit(k), lit(max_items_tracked)
    )
    return (
        tokens.groupBy(by)
        .agg(top_words.alias("leaders"), count("*").alias("total"))
        .select(by, inline("leaders").alias("word", "n"), "total")
        .filter(col("n") >= (share - error) * col("total"))
    )


def approximate_quartiles(
    df: DataFrame, value: str, by: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute each group's count ``n`` and quartiles, accurate to ``rank_error * n`` ranks."""
    estimates = percentile_approx(
        value, list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    quartiles = (estimates[index].alias(name) for index, name in enumerate(QUARTILES))
    return df.groupBy(by).agg(count(value).alias("n"), *quartiles)
