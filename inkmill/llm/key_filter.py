"""Selective joins that avoid shuffling the majority of rows, which have no matching key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from inkmill.llm.workspace import keep
from inkmill.operators.sizing import BROADCAST_SETTING, get_byte_limit, estimated_bytes

# Maximum size of the broadcast Bloom filter, in 64-bit words. It stays selective up to about 50
# million keys. Beyond that, false positives increase the shuffle size but do not affect the result.
MAX_WORDS = 1 << 22

_KEYS_PER_WORD = 4
_PROBES = 3


def broadcast_or_bloom_join(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join the narrow ``stored`` table if it is small, else use ``bloom_filter_join``."""
    if estimated_bytes(stored) <= get_byte_limit(rows.sparkSession, BROADCAST_SETTING):
        return rows.join(broadcast(stored), list(keys), how)
    return bloom_filter_join(rows, stored, keys, how)


def bloom_filter_join(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide ``rows`` to the materialized ``stored`` table, prefiltering with a Bloom filter.

    Supports inner, left, semi and anti joins. Join keys must have the same types on both sides.
    A Bloom filter of the keys in ``stored`` is broadcast, and only rows that pass it are shuffled.
    Left and anti joins scan ``rows`` twice.
    """
    key_hash = xxhash64(*keys)
    num_words = min(stored.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    word_idx = pmod(shiftright(key_hash, 6 * _PROBES), lit(num_words))
    mask = reduce(
        Column.bitwiseOR,
        (_bit_mask(shiftright(key_hash, 6 * i)) for i in range(_PROBES)),
    )
    bloom_filter = keep(
        stored.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = rows.join(broadcast(bloom_filter), word_idx == col("_word"), "left")
    is_candidate = zeroifnull("_bits").bitwiseAND(mask) == mask
    candidates, unmatched = (
        probed.filter(condition).drop("_word", "_bits")
        for condition in (is_candidate, ~is_candidate)
    )
    joined = candidates.join(stored, list(keys), how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _bit_mask(number: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )
