"""Null-safe joins, and pushdown filters that reduce the data scanned for a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

# Pushdown filter limits: total key values, and how many of them get their own range predicate.
MAX_FILTER_VALUES = 10_000
MAX_FILTER_RANGES = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys match. Keys come from ``left``.

    Also use this to join group aggregates back to their rows. A plain equi-join would reuse the
    aggregation's shuffle, which prevents adaptive query execution from splitting skewed partitions.
    """
    if not keys:
        raise ValueError("a join needs at least one key")
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def build_pushdown_filter(
    keys_df: DataFrame, column: str, since: str | None = None
) -> str:
    """Build a SQL predicate matching at least the rows whose ``column`` value is in ``keys_df``.

    Parquet can skip row groups based on a predicate, but not a join. The join is still required,
    because the predicate matches all rows if there are too many keys or they are not integers. If
    ``since`` names an integer column, rows below its minimum for their key may be filtered out.
    """
    min_per_key = (
        keys_df.dropna(subset=column).groupBy(column).agg(F.min(since or lit(None)))
    )
    lower_bounds = dict(min_per_key.take(MAX_FILTER_VALUES + 1))
    if len(lower_bounds) > MAX_FILTER_VALUES or not all(
        isinstance(key, int) for key in lower_bounds
    ):
        return "true"
    bounded_keys = (key for key in lower_bounds if lower_bounds[key] is not None)
    range_keys = sorted(bounded_keys, key=lower_bounds.get)[-MAX_FILTER_RANGES:]
    range_predicates = [
        f"({column} = {key} AND {since} >= {lower_bounds[key]:d})" for key in range_keys
    ]
    in_list = (
        ", ".join(str(key) for key in lower_bounds if key not in range_keys) or "NULL"
    )
    return " OR ".join([f"{column} IN ({in_list})", *range_predicates])
