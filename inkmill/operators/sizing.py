"""Size checks for choosing between a small-table fast path and the fully distributed path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, zeroifnull

BROADCAST_SETTING = "spark.inkmill.broadcastBytes"
SINGLE_TASK_SETTING = "spark.inkmill.singleTaskBytes"
MODEL_BROADCAST_SETTING = "spark.inkmill.modelBroadcastBytes"

_DEFAULT_BYTES = {
    BROADCAST_SETTING: 8 << 20,
    SINGLE_TASK_SETTING: 128 << 20,
    MODEL_BROADCAST_SETTING: 128 << 20,
}


def get_byte_limit(spark: SparkSession, config_key: str) -> int:
    """Read one of the byte limits above from the session config, falling back to its default."""
    return int(spark.conf.get(config_key, str(_DEFAULT_BYTES[config_key])))


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without running a job. It is very large if size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast.

    If the estimate exceeds the limit, a job measures the data. This is worthwhile because the other
    side of the join is large: AQE would write its whole shuffle before detecting the small side.
    """
    limit = get_byte_limit(df.sparkSession, BROADCAST_SETTING)
    return limit >= 0 and (estimated_bytes(df) <= limit or _measure_bytes(df) <= limit)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the input limit for a single task."""
    return estimated_bytes(df) <= get_byte_limit(df.sparkSession, SINGLE_TASK_SETTING)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table or key list if it fits; otherwise it is shuffled."""
    return broadcast(df) if fits_broadcast(df) else df


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by its unique key if it has fewer input splits than there are cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def _measure_bytes(df: DataFrame) -> int:
    lengths = (octet_length(df[name].cast("string")) for name in df.columns)
    return (
        df.agg(F.sum(sum(8 + zeroifnull(length) for length in lengths))).first()[0] or 0
    )
