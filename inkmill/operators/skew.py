"""Key salting for skewed joins, independent of adaptive query execution (AQE).

AQE splits a skewed partition only after the shuffle has been written, only above a fixed size
threshold, and not for every join. This module detects skewed keys up front from a sample. Each gets
a number of salt values proportional to its row count, and all other keys stay unsplit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from inkmill.operators.joins import null_safe_join
from inkmill.operators.reshape import stack
from inkmill.operators.sizing import fits_broadcast
from inkmill.sources.scratch import materialize

SALT_COLUMN = "_part"

# Salted keys are hash-partitioned, so each task needs many small ones for the load to balance.
SALTS_PER_TASK = 16

# A key is skewed only if it has more than one salt's share of the rows. There are therefore fewer
# skewed keys than this limit, and their table, at 16 bytes per key, can always be broadcast.
MAX_SALTS = 1 << 20

TILE_ROWS = 256

_SAMPLE_ONE_IN = 16


@dataclass(frozen=True)
class SkewedKeys:
    """Hashes of a table's skewed ``keys``, with the number of salt values each one needs."""

    keys: Sequence[str]
    sizes: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
        """Detect skewed keys from a sample, which affects only load balance, never results."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample = df.filter(pmod(_row_hash(df, "sample"), lit(_SAMPLE_ONE_IN)) == 0)
        counts = materialize(sample.groupBy(_key_hash(keys).alias("_key")).count())
        fraction = col("count") / counts.agg(F.sum("count")).scalar()
        num_salts = ceil(
            fraction * min(SALTS_PER_TASK * num_partitions, MAX_SALTS)
        ).alias("_parts")
        return cls(
            keys,
            materialize(counts.select("_key", num_salts).filter(col("_parts") > 1)),
        )

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values in ``SALT_COLUMN``.

        The salt is a hash of the row's values, so it is deterministic across task retries. Exact
        duplicates therefore get the same salt; pre-aggregate them first.
        """
        salt = pmod(_row_hash(df, "part"), coalesce("_parts", lit(1)))
        return self._sized(df).withColumn(SALT_COLUMN, salt).drop("_parts")

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key, stored in ``SALT_COLUMN``."""
        salts = sequence(lit(0), coalesce("_parts", lit(1)) - 1)
        return self._sized(df).withColumn(SALT_COLUMN, explode(salts)).drop("_parts")

    def _sized(self, df: DataFrame) -> DataFrame:
        join_condition = _key_hash(self.keys) == col("_key")
        return df.join(broadcast(self.sizes), join_condition, "left").drop("_key")


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``null_safe_join`` on salted keys to balance tasks when ``facts`` is skewed.

    Reads ``facts`` twice and replicates the few ``lookup`` rows of a skewed key once per salt.
    """
    if facts.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError(
            f"the keys {list(keys)} must have the same types on both sides"
        )
    skewed = SkewedKeys.of(facts, keys)
    return null_safe_join(
        skewed.split(facts), skewed.repeat(lookup), [*keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def broadcast_or_salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast the ``lookup`` table if it is small enough, and use ``salted_join`` otherwise."""
    if fits_broadcast(lookup):
        return null_safe_join(facts, broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join on keys that may be skewed on both sides, in tiles of bounded output size.

    On each side, a key's rows are split into blocks of about ``tile_rows``, and each pair of left
    and right blocks is joined once. Both tables are read twice.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = {"_row": left, "_column": right}
    tagged_keys = stack(
        side.select(*keys, lit(True).alias(name)) for name, side in sides.items()
    )
    num_blocks = {name: col(f"{name}s") for name in sides}
    block_counts = tagged_keys.groupBy(*keys).agg(
        *(ceil(count(name) / tile_rows).alias(f"{name}s") for name in sides)
    )
    block_counts = materialize(
        block_counts.filter(num_blocks["_row"] * num_blocks["_column"] > 0)
    )

    def assign_tiles(axis: str, other_axis: str) -> DataFrame:
        block_id = pmod(_row_hash(sides[axis], "block"), num_blocks[axis])
        other_block_ids = explode(sequence(lit(0), num_blocks[other_axis] - 1))
        replicated = broadcast_or_salted_join(sides[axis], block_counts, keys).select(
            *sides[axis].columns,
            block_id.alias(axis),
            other_block_ids.alias(other_axis),
        )
        # The join multiplies rows, so its partitions must not be coalesced based on input size.
        return replicated.repartition(num_partitions, *keys, *sides)

    joined = assign_tiles("_row", "_column").join(
        assign_tiles("_column", "_row").hint("merge"), [*keys, *sides]
    )
    return joined.drop(*sides)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit("key"), *keys)


def _row_hash(df: DataFrame, seed: str) -> Column:
    return xxhash64(lit(seed), *(col(f"`{name}`") for name in df.columns))
