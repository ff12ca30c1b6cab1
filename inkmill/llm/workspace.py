"""Materialize intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from inkmill.sources.scratch import new_scratch_dir

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner
    size statistics.
    """
    return _materialize(df, new_scratch_dir(df.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``keep`` that writes to a temporary directory, deleted on exit."""
    scratch_dir = new_scratch_dir(spark, "work")
    table_ids = count()
    try:
        yield lambda df: _materialize(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    # Upstream shuffle files are never read again after the write, so delete them immediately.
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)
