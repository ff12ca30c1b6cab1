"""Ratios, correlation and significance. Undefined results are null, never NaN or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    java_method,
    lit,
    log2,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

# Correlations this close to -1, 0 or 1 differ from it only by floating-point noise.
_EPSILON = 1e-12
_MIN_P_VALUE = 1e-300


def log2_ratio(numerator: str, denominator: str) -> Column:
    """Return the base-2 logarithm of a ratio, or null unless both operands are positive.

    Logarithms are subtracted because the ratio itself overflows for a tiny denominator.
    """
    return log2(numerator) - log2(denominator)


def flush_to_zero(value: Column, threshold: float) -> Column:
    """Replace values whose magnitude is below ``threshold`` with 0."""
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def deterministic_random(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number from 0 to 1 that is stable across retries."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def correlation(x: str, y: str) -> Column:
    """Aggregate Pearson's r over non-null pairs; null for under 3 pairs or a constant column."""
    both_not_null = col(x).isNotNull() & col(y).isNotNull()

    def has_variance(column: str) -> Column:
        value = when(both_not_null, col(column))
        return F.min(value) < F.max(value)

    r = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x)))
    rounded_r = when(F.abs(r) >= 1 - _EPSILON, signum(r)).otherwise(
        flush_to_zero(r, _EPSILON)
    )
    return when((regr_count(y, x) >= 3) & has_variance(x) & has_variance(y), rounded_r)


def correlation_p_value(r: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of a correlation under Student's t distribution.

    Uses the regularised incomplete beta function from the Commons Math bundled with Spark.
    """
    p_value = java_method(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        (1 - r) * (1 + r),
        degrees_of_freedom / 2,
        lit(0.5),
    )
    return when(r.isNotNull(), flush_to_zero(p_value.cast("double"), _MIN_P_VALUE))
